"""Reading measures that arrive as free text.

The source API sends every measure as text: thousands separators, padding,
blanks, dashes and words all occur.  A value is a number only when, after
trimming spaces and removing every comma, it is a plain decimal: an optional
leading minus, digits, and optionally a point followed by digits.  Anything
else becomes NULL rather than raising (ANSI casts would raise) or turning into
NaN (which a plain cast accepts for the text ``NaN``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional leading '-', digits, optional '.' followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cleaned_text(c: Column | str) -> Column:
    """Trimmed text with every comma removed."""
    return F.replace(F.trim(_col(c)), F.lit(","), F.lit(""))


def is_plain_decimal(c: Column | str) -> Column:
    """True when the trimmed text (commas kept) is a plain decimal."""
    return F.trim(_col(c)).rlike(PLAIN_DECIMAL)


def parse_number(c: Column | str) -> Column:
    """Text to DOUBLE with thousands commas removed; junk becomes NULL."""
    text = cleaned_text(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))


def comma_in(c: Column | str) -> Column:
    """True when the raw text holds a comma; NULL text counts as false."""
    return F.coalesce(F.instr(_col(c), ",") > 0, F.lit(False))
