"""Token counts of whole texts under a SentencePiece BPE model, without their token ids.

A text is cut into pre-tokens that no piece of the vocabulary reaches across, so
its count is the sum over its pre-tokens.  Pieces are counted once for each
distinct pre-token; documents contribute how often they hold each one.  All of
it happens where a document is read, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import mul

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from hydrospark.llm.words import text_slices
from hydrospark.session import ship_package

#: The sign that stands for a space in pieces; in a text it is read as a space too.
SPACE = "▁"
#: A pre-token ends before each space that follows another character.
CUT = re.compile("(?<=[^ ]) ")
#: Memory for counted pre-tokens, in bytes; the store is emptied when it is full.
KEPT_BYTES = 128 << 20


def check_model(model: bytes) -> None:
    """Raises ValueError unless counts of pre-tokens add up under this model."""
    parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = parsed.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError("the model must take texts as they are, with a space put before them")
    if any(SPACE in piece.piece.lstrip(SPACE) or piece.type == piece.USER_DEFINED for piece in parsed.pieces):
        raise ValueError("the model has pieces that reach across words")


def pre_tokens(text: str) -> list[str]:
    """The parts of a text, each without the one space that stands before it."""
    text = text.replace(SPACE, " ")
    return CUT.split(text) if text.startswith(" ") or "  " in text else text.split(" ")


class PieceCounter:
    """Counts pieces of texts, keeping the counts of the pre-tokens it has met."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.kept: dict[str, int] = {}
        self.size = 0

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if self.size > KEPT_BYTES:
            self.kept, self.size = {}, 0
        frequencies = [Counter(pre_tokens(text)) if text else {} for text in texts]
        new = [*set().union(*frequencies).difference(self.kept)]
        self.kept.update(zip(new, map(len, self.model.encode(new, num_threads=1)), strict=True))
        self.kept[""] = 1  # a space at the end of a text; the model gives no piece for an empty text
        self.size += sum(map(len, new)) + 100 * len(new)
        return [sum(map(mul, map(self.kept.__getitem__, found), found.values())) for found in frequencies]


@lru_cache(1)
def counter(model: bytes) -> PieceCounter:
    """The counter of this process, which a worker keeps from task to task."""
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key column, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``model`` is the content of a SentencePiece model file.  Counts equal the
    library's for the whole text, without begin and end tokens.  A null text
    counts as empty and has no tokens.  Keys may be null or repeat; other
    columns are not read.
    """
    check_model(model)
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # one model file, whose size does not follow the data
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(shared.value)
        for batch in text_slices(batches):
            found = pieces.count(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()), pa.array(found, pa.int64())],
                                             ["key", "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(count, f"key {rows.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
