"""Content-selected places in texts: the same words select the same places wherever they stand."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hydrospark.llm.words import Words, run_hashes, sliding, split_words, word_hashes

#: Words of a passage that counts as repeated.
WINDOW = 50
#: Words hashed at an anchor. Anchors of one text are at most SPREAD words apart, so they leave no word between them uncovered.
GRAM = 26
SPREAD = WINDOW - GRAM + 1


class Anchored(NamedTuple):
    """Several texts with the hash of the ``GRAM`` words from each word on.

    ``lowest`` has the lowest of these hashes within the window from each word
    on, and 0 where the text ends before the window does.
    """

    words: Words
    hashes: np.ndarray
    grams: np.ndarray
    lowest: np.ndarray

    def places(self) -> np.ndarray:
        """Words at which the lowest hash of some window stands."""
        if not len(self.lowest):
            return np.zeros(0, np.int64)
        rim = np.zeros(SPREAD - 1, np.uint64)
        highest = sliding(np.concatenate([rim, self.lowest, rim]), SPREAD, np.maximum)
        return np.flatnonzero((highest == self.grams) & (highest > 0))


def anchor(texts: pa.Array) -> Anchored:
    words = split_words(texts)
    rows, hashes = words.rows(), word_hashes(words)
    grams = run_hashes(hashes, GRAM) | np.uint64(1)
    lowest = sliding(grams, SPREAD, np.minimum)
    if len(lowest):
        lowest = np.where(rows[: len(lowest)] == rows[WINDOW - 1 :], lowest, np.uint64(0))
    return Anchored(words, hashes, grams, lowest)
