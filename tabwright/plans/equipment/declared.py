"""Allowed equipment attribute names and the vocabularies derived from them.

A piece of equipment has one main attribute and three slots. Its *combination* is these four values joined by ``_``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.scalars import cross_key
from tabwright.operators.bounded import collect_bounded, create_small_df
from tabwright.operators.vocabulary import (
    build_combination_vocabulary,
    fit_label_codes,
    label_encode,
    find_unknown_categories,
)
from tabwright.session import run_concurrently
from tabwright.sources.storage import child, resolve_output_folder, write_table
from tabwright.sources.tables import read_table

MAIN_ATTR_COLUMN = "main_attrs"
SLOT_COLUMNS = ("agg_added_first", "agg_added_second", "agg_added_third")
COMBINATION_COLUMN = "combination"
CATEGORICAL_COLUMNS = (MAIN_ATTR_COLUMN, COMBINATION_COLUMN)

DECLARED_COLUMNS = {"role": "STRING", "attr": "STRING"}
MAX_NAMES = 10_000
_BYTES_PER_CODE = 64


@dataclass(frozen=True)
class Declared:
    """The allowed names for the main attribute and the slots."""

    main_names: tuple[str, ...]
    slot_names: tuple[str, ...]

    @classmethod
    def from_ranges(cls, main_ranges: DataFrame, slot_ranges: DataFrame) -> Declared:
        """Build an instance from the distinct ``attr`` values of the two attribute range tables."""
        main_df = main_ranges.selectExpr("'main' AS role", "attr")
        slots_df = slot_ranges.selectExpr("'slot'", "attr")
        return cls.from_table(main_df.union(slots_df))

    @classmethod
    def from_table(cls, df: DataFrame) -> Declared:
        rows = sorted(
            collect_bounded(
                df.dropna().distinct(), MAX_NAMES, "declared attribute names"
            )
        )
        return cls(
            *(
                tuple(attr for role, attr in rows if role == target_role)
                for target_role in ("main", "slot")
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            *(("main", name) for name in self.main_names),
            *(("slot", name) for name in self.slot_names),
        ]
        return create_small_df(spark, rows, DECLARED_COLUMNS)

    def codes(self, spark: SparkSession, field: str) -> DataFrame:
        """Return the ``category`` and ``code`` of every allowed value of a field in :data:`CATEGORICAL_COLUMNS`."""
        main_df = create_small_df(spark, zip(self.main_names), {"category": "STRING"})
        return fit_label_codes(
            main_df
            if field == MAIN_ATTR_COLUMN
            else build_combination_vocabulary(
                main_df, self.slot_names, len(SLOT_COLUMNS)
            )
        )

    def codes_bytes(self, field: str) -> int:
        """Return an upper bound on the size of :meth:`codes` in bytes, used to decide whether to broadcast it."""
        num_slots = 0 if field == MAIN_ATTR_COLUMN else len(SLOT_COLUMNS)
        max_name_bytes = max(
            (len(name.encode()) for name in (*self.main_names, *self.slot_names)),
            default=0,
        )
        return (
            len(self.main_names)
            * (len(self.slot_names) + 1) ** num_slots
            * ((num_slots + 1) * max_name_bytes + _BYTES_PER_CODE)
        )


def read_declared_attributes(spark: SparkSession, data_dir: str) -> Declared:
    return Declared.from_ranges(
        *(
            read_table(spark, data_dir, f"{kind}_attr_ranges")
            for kind in ("main", "assist")
        )
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "equip_sales")


def with_combination(equipment: DataFrame) -> DataFrame:
    """Add the ``combination`` column, which is null if any of its components is null."""
    return equipment.withColumn(
        COMBINATION_COLUMN, cross_key([MAIN_ATTR_COLUMN, *SLOT_COLUMNS])
    )


def _build_label_codes(spark: SparkSession, declared: Declared) -> dict[str, DataFrame]:
    codes = run_concurrently(
        spark,
        lambda: declared.codes(spark, MAIN_ATTR_COLUMN),
        lambda: declared.codes(spark, COMBINATION_COLUMN),
    )
    return dict(zip(CATEGORICAL_COLUMNS, codes))


def equip_declared_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``vocabularies``: every allowed main attribute and combination, label-encoded in sorted order."""
    main_vocab, combination_vocab = (
        codes.selectExpr(f"'{field}' AS vocabulary", "category", "code")
        for field, codes in _build_label_codes(
            spark, read_declared_attributes(spark, data_dir)
        ).items()
    )
    return write_table(
        main_vocab.union(combination_vocab),
        child(resolve_output_folder(spark, output), "vocabularies"),
    )


def equip_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the main attribute and combination of each sale. Undeclared values get a null code."""
    declared = read_declared_attributes(spark, data_dir)
    sales = with_combination(read_sales(spark, data_dir))
    for (field, codes), code_column in zip(
        _build_label_codes(spark, declared).items(), ("main_code", "combination_code")
    ):
        sales = label_encode(
            sales, field, codes, code_column, declared.codes_bytes(field)
        )
    return sales.select("row_id", COMBINATION_COLUMN, "main_code", "combination_code")


def equip_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the undeclared attribute names in the sales, with the count and first row ID of each."""
    declared = read_declared_attributes(spark, data_dir)
    allowed_values = {
        MAIN_ATTR_COLUMN: declared.main_names,
        **dict.fromkeys(SLOT_COLUMNS, ("", *declared.slot_names)),
    }
    unknown_df = find_unknown_categories(read_sales(spark, data_dir), allowed_values)
    return unknown_df.selectExpr(
        "field", "first_row AS first_row_id", "category", "row_count AS sale_count"
    )
