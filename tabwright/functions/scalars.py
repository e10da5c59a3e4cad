"""Row-level expressions for feature engineering and prediction post-processing."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    concat,
    dayofmonth,
    expm1,
    format_string,
    lit,
    log1p,
    month,
    raise_error,
    when,
    year,
)

ColumnOrName = Column | str

# Matches strings like 2024-02-29T23:30:00Z: a four-digit year (0001 or later) and one or two digits in other fields.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?Z\z"

# Strings that, like null, represent a missing value in a numeric field.
FALSY_STRINGS = ("", "false")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def parse_timestamp(col: ColumnOrName, strict: bool = True) -> Column:
    """The zoneless timestamp written like ``2024-02-29T23:30:00Z``; the Z is only a letter.

    Other text and impossible dates fail the job, or give null if ``strict`` is off.
    """
    value = as_column(col)
    parsed = when(value.rlike(TIMESTAMP_PATTERN), value.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return coalesce(parsed, raise_error(format_string("not a timestamp: %s", value)))


def date_parts(col: ColumnOrName, prefix: str = "") -> dict[str, Column]:
    """Extract the year, month and day of a date or ``timestamp_ntz`` column as a mapping for ``withColumns``."""
    return {
        f"{prefix}year": year(col),
        f"{prefix}month": month(col),
        f"{prefix}day": dayofmonth(col),
    }


def cross_key(cols: Sequence[ColumnOrName], sep: str = "_") -> Column:
    """Concatenate categorical columns in order. Empty strings keep their separator, and any null makes the key null."""
    separator = lit(sep)
    return concat(cols[0], *(part for col in cols[1:] for part in (separator, col)))


def is_valid_slot_prefix(
    slots: Sequence[ColumnOrName], empty_value: str = ""
) -> Column:
    """Check that no filled slot follows an empty one."""
    is_empty = [as_column(slot) == empty_value for slot in slots]
    return reduce(
        operator.and_, (prev <= curr for prev, curr in pairwise(is_empty)), lit(True)
    )


def falsy_to_zero(col: ColumnOrName) -> Column:
    """Cast a string to double, mapping null, ``''`` and ``'false'`` to 0. Other non-numeric strings become null."""
    value = coalesce(col, lit(""))
    return when(value.isin(*FALSY_STRINGS), 0.0).otherwise(value.try_cast("double"))


def interaction_features(pairs: Mapping[str, tuple[str, str]]) -> dict[str, Column]:
    """Multiply each named pair of columns, casting to double to avoid integer overflow."""
    factors = {
        col: F.col(col).cast("double")
        for col in {col for pair in pairs.values() for col in pair}
    }
    return {
        feature: factors[left] * factors[right]
        for feature, (left, right) in pairs.items()
    }


def square_features(cols: Mapping[str, str]) -> dict[str, Column]:
    """Square each column. ``cols`` maps output feature names to input column names."""
    return interaction_features({feature: (col, col) for feature, col in cols.items()})


def sum_feature(cols: Sequence[ColumnOrName]) -> Column:
    """Sum the columns as doubles. The result is null if any input is null."""
    return reduce(operator.add, (as_column(col).cast("double") for col in cols))


def log_transform_target(col: ColumnOrName) -> Column:
    """Compute ln(1 + value) to reduce the skew of a long-tailed label."""
    return log1p(col)


def inverse_log_transform(col: ColumnOrName) -> Column:
    """Invert :func:`log_transform_target`, returning infinity on overflow."""
    return expm1(col)


def clamp_min(col: ColumnOrName, min_value: float = 1.0) -> Column:
    """Clamp values to at least ``min_value``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(col)
    return when(value < min_value, min_value).otherwise(value)


def argmax_class(logits: ColumnOrName) -> Column:
    """Return the 0-based index of the largest logit, choosing the first on ties."""
    return array_position(logits, array_max(logits)) - 1
