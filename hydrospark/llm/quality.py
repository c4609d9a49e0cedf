"""Rule-based quality filter for documents.

A table of measures and bounds is compiled into one projection of built-in
column functions, so documents are judged where they are read: no shuffle and
no user functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

WHITE = " \t\n\u000b\f\r"
#: Consecutive words that make a repetition when found twice in a text.
RUN = 8
#: Languages whose commonest words are listed.  Texts in others, or in another script than theirs, aren't judged by such words.
LANGUAGES = ("en", "fr", "de", "es")
#: Texts in Latin letters have fewer bytes than this for each character.
OTHER_SCRIPT = 1.5
#: The commonest words of English, French, German and Spanish.
STOP_WORDS = (
    "a", "and", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "au", "dans", "de", "des", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "con", "del", "el", "es", "las", "lo", "los", "no", "para", "por", "se", "su", "una", "y",
)


class Rule(NamedTuple):
    """A text passes if ``least <= measure / per <= most``."""

    name: str
    measure: str
    per: str
    least: float
    most: float


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.06, 1.0),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def _joined(hashes: str, reach: int) -> Column:
    """Each hash combined with the one ``reach`` places on."""
    return F.transform(hashes, lambda one, at: F.xxhash64(one, F.get(hashes, at + reach)))


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str | None = None) -> DataFrame:
    """The key column and the counts that rules are made of, one row per input row.

    A null text has no words and no lines.  ``language`` names a column of
    language codes; a null code may be any of ``LANGUAGES``.  In a text without
    a list of stop words each word counts as one.  Other columns are not read.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.trim(whole, F.lit(WHITE))
    listed = F.octet_length(whole) <= OTHER_SCRIPT * F.length(whole)
    if language:
        listed &= F.coalesce(F.lower(language).isin(*LANGUAGES), F.lit(True))
    # Each array is used more than once below it, so that the optimizer keeps the steps apart.
    steps = (docs.select(
        F.col(key), whole.alias("_text"), listed.alias("_listed"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+")).alias("_words"),
        F.filter(F.split(whole, "\n"), lambda line: F.trim(line, F.lit(WHITE)) != "").alias("_lines"))
        .withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
        # Hashes of 2, then 4, then all 8 words from each place on; the last places have no whole run.
        .withColumn("_pairs", _joined("_hashes", RUN // 8))
        .withColumn("_fours", _joined("_pairs", RUN // 4))
        .withColumn("_runs", F.when(F.size("_fours") > RUN, F.slice(_joined("_fours", RUN // 2), F.lit(1), F.size("_fours") - (RUN - 1))))
        # Sorted by hash, equal runs are neighbours; most texts have none and skip this.
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(
            F.transform("_runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))))
        .withColumn("_repeats", F.sort_array(F.transform(
            F.filter(F.transform("_sorted", lambda one, i: F.struct(
                one["at"].alias("at"),
                (one["run"].eqNullSafe(F.get("_sorted", i - 1)["run"]) | one["run"].eqNullSafe(F.get("_sorted", i + 1)["run"])).alias("twice"))),
                lambda one: one["twice"]),
            lambda one: one["at"]))))
    covered = F.aggregate(
        F.transform("_repeats", lambda at, i: F.least(F.lit(RUN), F.coalesce(F.get("_repeats", i + 1) - at, F.lit(RUN)))),
        F.lit(0), lambda total, width: total + width)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.concat_ws("", "_words")),
        "n_symbols": F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_stop_words": F.when(F.col("_listed"), F.size(F.filter("_words", lambda word: word.isin(
            *STOP_WORDS, *(stop.capitalize() for stop in STOP_WORDS))))).otherwise(F.size("_words")),
        "n_lines": F.size("_lines"),
    }
    return steps.select(key, *(count.cast("long").alias(name) for name, count in counts.items()))


def passes(rules: Iterable[Rule] = RULES) -> Column:
    """One condition over the columns of :func:`measure` that holds where every rule does."""
    return reduce(and_, (F.coalesce(F.try_divide(rule.measure, rule.per), F.lit(0.0)).between(rule.least, rule.most) for rule in rules))


def judge(docs: DataFrame, rules: Iterable[Rule] = RULES, key: str = "doc_id", text: str = "text", language: str | None = None) -> DataFrame:
    """:func:`measure` with ``base_failed`` (too short or mostly repetition) and ``kept`` (no rule is broken either)."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # The row number, always true here, keeps a filter on ``kept`` above this step. Below it the filter
    # would spell out all steps of the measures within each other, which takes time without end.
    kept = ~F.col("base_failed") & passes(rules) & (F.monotonically_increasing_id() >= 0)
    return measure(docs, key, text, language).withColumn("base_failed", failed).withColumn("kept", kept)


def keep_good(docs: DataFrame, rules: Iterable[Rule] = RULES, text: str = "text", language: str | None = None) -> DataFrame:
    """The rows that pass, with all their columns.

    A null text has too few words to pass.  Repeated rows pass or go together.
    """
    code = F.col(language) if language else F.lit(None).cast("string")
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), code.alias("language"))
    return judge(rows, rules, key="row", language="language").filter("kept").select("row.*")
