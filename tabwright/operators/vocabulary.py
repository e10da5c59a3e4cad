"""Label encoding with predefined vocabularies: codes depend on the allowed values, not the observed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.functions import sqltext
from tabwright.functions.scalars import cross_key
from tabwright.operators.bounded import join_lookup
from tabwright.operators.ranking import with_row_index

_KEYS_PER_TASK = 1_000_000


def build_combination_vocabulary(
    main_df: DataFrame, slot_names: Sequence[str], num_slots: int = 3
) -> DataFrame:
    """Build every ``category`` that combines a value in ``main_df``'s only column with ``num_slots`` slots.

    Empty slots come last. Keys are expanded one slot at a time, and only an empty slot can follow an empty
    one, so invalid combinations are never generated.
    """
    choices = sqltext.array(
        map(sqltext.text, dict.fromkeys(["", *slot_names])), "STRING"
    )
    keys_df, key_cols = main_df.toDF("main"), ["main"]
    for slot in range(num_slots):
        if (len(slot_names) + 1) ** (num_slots - slot) > _KEYS_PER_TASK:
            keys_df = keys_df.repartition(*key_cols)
        allowed = f"if({key_cols[-1]} = '', array(''), {choices})" if slot else choices
        key_cols.append(f"slot_{slot}")
        keys_df = keys_df.selectExpr("*", f"explode({allowed}) AS {key_cols[-1]}")
    return keys_df.select(cross_key(key_cols).alias("category"))


def fit_label_codes(values: DataFrame) -> DataFrame:
    """Assign a 0-based ``code``, in sorted order, to each distinct non-null ``category`` in a one-column DataFrame."""
    return with_row_index(
        values.toDF("category").dropna().distinct(), ["category"], "code"
    )


def label_encode(
    df: DataFrame,
    col: str,
    codes: DataFrame,
    output: str | None = None,
    codes_bytes: int | None = None,
) -> DataFrame:
    """Add the code for each value of ``col``, or null if unknown. ``codes_bytes`` bounds the size of ``codes``."""
    return join_lookup(
        df,
        codes.select("category", "code").toDF(col, output or f"{col}_code"),
        col,
        codes_bytes,
    )


def find_unknown_categories(
    df: DataFrame, allowed: dict[str, Sequence[str]], order_by: str = "row_id"
) -> DataFrame:
    """Find the values that are not ``allowed`` in their column. Nulls are always reported.

    Returns one row per ``field`` and ``category``, with its ``row_count`` and the lowest ``order_by`` as ``first_row``.
    """
    check_exprs = ", ".join(
        f"struct({sqltext.text(col)} AS field, {sqltext.name(col)} AS category, "
        f"{sqltext.isin_expr(sqltext.name(col), values)} AS known)"
        for col, values in allowed.items()
    )
    checked = df.selectExpr(
        f"{sqltext.name(order_by)} AS place", f"inline(array({check_exprs}))"
    )
    unknown = checked.filter("known IS NOT TRUE")
    return unknown.groupBy("field", "category").agg(
        expr("count(*) AS row_count"), expr("min(place) AS first_row")
    )
