"""Column expressions shared by every operator.

All of them are native Catalyst expressions, so they stay inside whole-stage
code generation; none of them evaluates Python per row.
"""

from hydrospark.functions.numbers import comma_in, is_plain_decimal, parse_number
from hydrospark.functions.time import (
    EPOCH,
    gauge_stamp,
    hour_index,
    in_flood_season,
)
from hydrospark.functions.curves import (
    curve_eval,
    curve_inverse,
    interp,
    level_at,
    storage_at,
    with_curve_lookup,
)

__all__ = [
    "EPOCH",
    "comma_in",
    "curve_eval",
    "curve_inverse",
    "gauge_stamp",
    "hour_index",
    "in_flood_season",
    "interp",
    "is_plain_decimal",
    "level_at",
    "parse_number",
    "storage_at",
    "with_curve_lookup",
]
