"""Personal data and credentials in texts, found by expanding anchors.

One Aho-Corasick pass per text finds at-signs, plus signs, digits, address
schemes and identifier cues.  At each anchor a local parser expands to the
boundaries of the item and validates it.  Texts are read once, in one stage,
without a shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hydrospark.llm.words import text_slices
from hydrospark.session import ship_package

#: Kinds in the order in which spans of one start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "iban", "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN_URL = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s\"'<>]+")
IBAN = re.compile(r"[^A-Za-z0-9]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
COUNTRY = re.compile(r"[^A-Za-z0-9]{0,3}([A-Z]{2})[0-9]{2}")
#: Length of an account number by the country code that it begins with.
IBAN_LENGTHS = {code: length for length, codes in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for code in codes.split()}
IBAN_OF_LENGTH = {length: re.compile(rf"[^A-Za-z0-9]{{0,3}}([A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}})(?![A-Za-z0-9])")
                  for length in set(IBAN_LENGTHS.values())}
ASSIGNED = re.compile(r"[\"']?\s?[=:]\s?[\"']?([A-Za-z0-9+/_.~-]{8,})")
ACCESS_KEY = re.compile(r"([A-Z0-9]{16})(?![A-Za-z0-9])")
#: Words that announce a credential when a value is assigned to them.
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey")
SCHEMES = ("http", "https", "ftp", "ssh", "postgres", "mysql", "mongodb", "redis", "amqp")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _email(text: str, at: int, done: int) -> tuple[int, Span | None]:
    start = at
    while start > done and text[start - 1] in LOCAL:
        start -= 1
    found = EMAIL.match(text, start) if start < at else None
    return (found.end(), (start, found.end(), "email")) if found else (done, None)


def _ip(text: str, at: int, done: int) -> tuple[int, Span | None]:
    if at > done and text[at - 1] in "0123456789":
        return done, None  # inside a number that was tried from its start
    found = IP.match(text, at)
    if not found:
        return done, None
    parts = [part.lstrip("0") or "0" for part in found[0].split(".")]
    fits = all(len(part) < 4 and int(part) < 256 for part in parts)
    return found.end(), (at, found.end(), "ip") if fits else None


def _card(text: str, at: int, done: int) -> tuple[int, Span | None]:
    found = CARD.match(text, at)
    if not found:
        return done, None
    digits = found[0].replace(" ", "").replace("-", "")
    return found.end(), (at, found.end(), "card") if 14 <= len(digits) <= 19 and luhn(digits) else None


def _phone(text: str, at: int, done: int) -> tuple[int, Span | None]:
    found = PHONE.match(text, at)
    if not found:
        return done, None
    digits = sum(char in "0123456789" for char in found[0])
    return found.end(), (at, found.end(), "phone") if 10 <= digits <= 15 else None


def _url(text: str, at: int, done: int) -> tuple[int, Span | None]:
    found = LOGIN_URL.match(text, at)
    if not found:
        return done, None
    start = at
    while start > done and text[start - 1].isalnum():
        start -= 1
    known = text[start:at].lower() in SCHEMES
    return found.end(), (start, found.end(), "url") if known else None


def _iban(text: str, at: int, done: int) -> tuple[int, Span | None]:
    country = COUNTRY.match(text, at + 1)
    if not country:
        return done, None
    # What follows the number may look like more of it. A country without a known length takes all.
    found = IBAN_OF_LENGTH.get(IBAN_LENGTHS.get(country[1]), IBAN).match(text, at + 1)
    if not found:
        return done, None
    code = found[1].replace(" ", "")
    fits = int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1
    return found.end(), (*found.span(1), "iban") if fits else None


def _assigned(text: str, at: int, done: int) -> tuple[int, Span | None]:
    found = ASSIGNED.match(text, at + 1)
    if not found or found.start(1) < done:
        return done, None
    return found.end(), (*found.span(1), "secret") if any(char.isdigit() for char in found[1]) else None


def _access_key(text: str, at: int, done: int) -> tuple[int, Span | None]:
    found = ACCESS_KEY.match(text, at + 1)
    return (found.end(), (at - 3, found.end(), "secret")) if found and at - 3 >= done else (done, None)


Parser = Callable[[str, int, int], tuple[int, "Span | None"]]


@lru_cache(1)
def anchors() -> ahocorasick.Automaton:
    """Automaton from each anchor to the parsers to try where it ends."""
    automaton = ahocorasick.Automaton()
    found: dict[str, list[tuple[str, Parser]]] = {"@": [("email", _email)], "+": [("phone", _phone)],
                                                  ":": [("url", _url)], "AKIA": [("secret", _access_key)]}
    found |= {digit: [("ip", _ip), ("card", _card)] for digit in "0123456789"}
    found |= {word: [("iban", _iban)] for word in ("IBAN", "Iban", "iban")}
    found |= {form: [("secret", _assigned)] for cue in SECRET_CUES for form in (cue, cue.upper(), cue.title())}
    for anchor, parsers in found.items():
        automaton.add_word(anchor, parsers)
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """(start, end, kind) of every item, in code points, by start and then kind.

    Matches of a kind never overlap; one that fails its check is dropped and
    the search for its kind goes on behind it.
    """
    done = dict.fromkeys(KINDS, 0)
    spans = []
    for at, parsers in anchors().iter(text):
        for kind, parse in parsers:
            if at >= done[kind]:
                done[kind], span = parse(text, at, done[kind])
                if span:
                    spans.append(span)
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row with the personal data in its whole text.

    Returns the key column, a count for each base kind, ``base_sha256`` (of the
    base spans as ``kind:start:end``, comma-joined) and ``spans`` (all spans,
    credentials and account numbers included).  A null text counts as empty;
    other columns are not read; repeated rows are each searched.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    kind = rows.schema[key].dataType.simpleString()
    counts = ", ".join(f"n_{name} long" for name in BASE_KINDS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [find_spans(text or "") for text in batch.column(1).to_pylist()]
            base = [[span for span in spans if span[2] in BASE_KINDS] for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 *(pa.array([sum(span[2] == name for span in spans) for spans in base], pa.int64()) for name in BASE_KINDS),
                 pa.array([hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in base], pa.string()),
                 pa.array([_listed(spans) for spans in found], pa.string())],
                [key, *(f"n_{name}" for name in BASE_KINDS), "base_sha256", "spans"])

    return rows.mapInArrow(search, f"`{key}` {kind}, {counts}, base_sha256 string, spans string")


def redact(text: str) -> str:
    """The text with every item replaced by its kind in angle brackets; of overlapping items the first counts."""
    parts, done = [], 0
    for start, end, kind in find_spans(text):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
            done = end
    return "".join([*parts, text[done:]])
