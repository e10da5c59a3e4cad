"""Test column functions and DataFrame operators on small worked examples and against pandas."""

import math
import statistics
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tabwright.functions import scalars, sqltext
from tabwright.operators import bounded, encoding, frames, scaling, vocabulary
from tabwright.operators.bounded import create_small_df
from tabwright.operators.features import Features, transform_features
from tests.support import collect_as_pandas, get_physical_plan


@pytest.fixture(scope="module")
def table(spark):
    def create_df(schema, *rows):
        columns = dict(column.split() for column in schema.split(", "))
        return create_small_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], columns
        ).coalesce(1)

    return create_df


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    strings = [
        "",
        "plain",
        "it's",
        "a\\b",
        "${env:HOME}",
        "line\nbreak",
        "𠮷",
        "--",
        None,
    ]
    numbers = [0.1, -1e-300, 1 / 3, math.inf, None]
    row = (
        spark.range(1)
        .selectExpr(*map(sqltext.text, strings), *map(sqltext.number, numbers))
        .first()
    )
    assert list(row) == [*strings, *numbers]
    assert spark.range(1).selectExpr(f"1 AS {sqltext.name('1st.`x`')}").columns == [
        "1st.`x`"
    ]


def test_timestamps_are_parsed_as_written(table):
    dates_df = table("t STRING", "2024-02-29T23:30:00Z", "2024-2-9T3:04:05Z")
    parsed = scalars.parse_timestamp("t")
    assert values(dates_df, parsed) == [
        datetime(2024, 2, 29, 23, 30),
        datetime(2024, 2, 9, 3, 4, 5),
    ]
    assert dates_df.select(*scalars.date_parts(parsed).values()).collect() == [
        (2024, 2, 29),
        (2024, 2, 9),
    ]
    with pytest.raises(Exception, match="not a timestamp: 2023-02-29"):
        values(table("t STRING", "2023-02-29T00:00:00Z"), parsed)


def test_cross_keys_slot_validation_and_falsy_coercion(table):
    slots_df = table(
        "a STRING, b STRING, c STRING",
        ("", "", ""),
        ("x", "x", "x"),
        ("x", "", "y"),
        ("x", None, ""),
    )
    assert values(slots_df, scalars.cross_key(["a", "b", "c"])) == [
        "__",
        "x_x_x",
        "x__y",
        None,
    ]
    assert values(slots_df, scalars.is_valid_slot_prefix(["a", "b", "c"]))[:3] == [
        True,
        True,
        False,
    ]
    strings_df = table("v STRING", None, "", "false", "0", "7", "x")
    assert values(strings_df, scalars.falsy_to_zero("v")) == [0, 0, 0, 0, 7, None]


def test_derived_numeric_columns(spark, table):
    df = table("a BIGINT, b BIGINT", (2**62, 4), (-5, None))
    assert values(df, scalars.square_features({"sq": "a"})["sq"]) == [2.0**124, 25]
    assert values(df, scalars.interaction_features({"ab": ("a", "b")})["ab"]) == [
        2.0**64,
        None,
    ]
    assert values(df, scalars.sum_feature(["a", "a", "b"])) == [2.0**63, None]
    assert values(
        df, scalars.inverse_log_transform(scalars.log_transform_target("b"))
    ) == [pytest.approx(4), None]
    assert df.select(scalars.clamp_min("a"), scalars.clamp_min("b")).collect()[1] == (
        1,
        None,
    )
    assert values(
        spark.sql("VALUES (array(1D, 1D)), (array(1D, 2D)) t(z)"),
        scalars.argmax_class("z"),
    ) == [0, 1]


def test_column_selection_and_casting(table):
    df = table(
        "row_id BIGINT, 1st.floor DOUBLE, flag BOOLEAN, name STRING, y BIGINT",
        (1, 2.5, True, "a", 7),
    )
    assert frames.select_by_position(df, slice(1, -1)).columns == [
        "1st.floor",
        "flag",
        "name",
    ]
    assert frames.select_by_position(df, [0, -1]).columns == ["row_id", "y"]
    assert frames.select_numeric(df).columns == ["row_id", "1st.floor", "flag", "y"]
    assert (
        dict(frames.cast_columns(df, {"1st.floor": "FLOAT"}).dtypes)["1st.floor"]
        == "float"
    )
    assert values(frames.assemble_features(df, ["flag", "1st.floor"]), "features") == [
        [1, 2.5]
    ]
    features_df, labels_df = frames.feature_label_split(df, "y")
    assert "y" not in features_df.columns
    assert (
        frames.attach_predictions(features_df, labels_df, "row_id").collect()
        == df.collect()
    )


def test_union_matches_columns_by_name(table):
    train_df = table("a BIGINT, b STRING, y DOUBLE", (1, "x", 9.0))
    test_df = table("b BIGINT, a DOUBLE", (5, 2.5))
    splits = frames.split_by_origin(frames.union_with_origin(train_df, test_df))
    assert [split_df.collect() for split_df in splits] == [
        [(1, "x", 9)],
        [(2.5, "5", None)],
    ]


@pytest.mark.parametrize(
    ("start", "stop"),
    [(0, 3), (2, 5), (-4, -1), (-2, None), (None, -5), (5, 2), (-50, 50)],
)
def test_slice_rows_matches_python_slicing(spark, start, stop):
    df = spark.range(7).selectExpr("id * 10 AS key")
    assert (
        frames.slice_rows(df, start, stop, ["key"]).collect()
        == [(n, 10 * n) for n in range(7)][start:stop]
    )


def test_value_counts(table):
    df = table("v STRING", "b", "c", None, "c", "a")
    assert frames.value_counts(df, "v").collect() == [("c", 2), ("a", 1), ("b", 1)]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(-3, 11),
            st.sampled_from([None, "a", "b", "", "é"]),
            st.none() | st.integers(0, 99),
        ),
        min_size=8,
        max_size=40,
    )
)
def test_preprocessing_matches_pandas(table, cells):
    indexed_rows = ((i, *row) for i, row in enumerate(cells))
    df = table("row_id BIGINT, code BIGINT, text STRING, number BIGINT", *indexed_rows)
    pandas_df = pd.DataFrame(cells, columns=["code", "text", "number"]).astype(
        {"code": "Int64", "number": float}
    )
    deduped_df = frames.dedup_keep_first(df.repartition(3), ["code", "text"], "row_id")
    assert sorted(deduped_df.collect()) == [
        (i, *cells[i]) for i in pandas_df.drop_duplicates(["code", "text"]).index
    ]
    scaled_df = frames.fill_missing(scaling.zscore_sample(df, ["number"]), ["number"])
    expected_zscores = (
        pandas_df.number - pandas_df.number.mean()
    ) / pandas_df.number.std()
    np.testing.assert_allclose(values(scaled_df, "number"), expected_zscores.fillna(0))
    for encoded_df, expected in (
        (
            encoding.onehot_drop_first(df, ["code"]),
            pd.get_dummies(pandas_df, columns=["code"], drop_first=True),
        ),
        (
            encoding.onehot_with_missing(df),
            pd.get_dummies(pandas_df, columns=["text"], dummy_na=True),
        ),
    ):
        assert collect_as_pandas(encoded_df).iloc[:, 3:].to_dict(
            "split"
        ) == expected.iloc[:, 2:].astype(int).to_dict("split")


def test_constant_columns_have_zero_stddev_across_partitions(spark):
    df = spark.range(0, 1001, numPartitions=7).selectExpr(
        "0.1D AS flat", "1e9 + id % 7 AS far"
    )
    assert dict(
        scaling.column_moments(df, ["flat", "far"]).select("feature", "std").collect()
    ) == {
        "flat": 0,
        "far": pytest.approx(2),
    }
    assert set(values(scaling.zscore_population(df, ["flat"]), "flat")) == {0}
    assert set(values(scaling.zscore_sample(df, ["flat"]), "flat")) == {None}


def test_stddev_is_unaffected_by_large_offsets(spark):
    offsets = {
        f"plus_{i}": offset for i, offset in enumerate((0, 10**6, 10**12, -(10**15)))
    }
    df = spark.range(0, 100_000, 1, 2).selectExpr(
        *(f"id % 5 + {offset} AS {col}" for col, offset in offsets.items())
    )
    for moments in scaling.column_moments(df, list(offsets)).collect():
        assert (moments.mean - offsets[moments.feature], moments.std) == pytest.approx(
            (2, math.sqrt(2)), rel=1e-9
        )


@pytest.mark.parametrize("huge", [1e200, -1.7e308])
def test_extreme_values_have_finite_moments(spark, huge):
    numbers = [huge, huge / 2, 0.0, 5.0, 1e80]
    df = create_small_df(spark, enumerate(numbers), {"id": "BIGINT", "x": "DOUBLE"})
    merged_df = scaling.with_stddev(
        scaling.merge_moments(scaling.partial_moments(df, ["x"], ["id"])), ddof=1
    )
    expected = statistics.mean(numbers), statistics.stdev(numbers)
    for moments_df in (scaling.column_moments(df, ["x"], ddof=1), merged_df):
        assert tuple(moments_df.select("mean", "std").first()) == pytest.approx(
            expected
        )
    assert statistics.stdev(
        values(scaling.zscore_sample(df, ["x"]), "x")
    ) == pytest.approx(1)


def test_fitted_pipeline_encodes_new_rows(table):
    train_df = table("x DOUBLE, c STRING", (1.0, "a"), (3.0, "b"))
    new_df = table("x DOUBLE, c STRING", (4.0, "b"), (2.0, "z"))
    pipeline = Features(
        scaling.Scaler.fit_population(train_df, ["x"]),
        encoding.Encoder.fit(train_df, ["c"]),
    )
    assert pipeline.names == ["x", "c_a", "c_b"]
    assert values(transform_features(pipeline, new_df), "features") == [
        [2, 0, 1],
        [0, 0, 0],
    ]
    assert values(
        encoding.onehot_strict(train_df, ["c"]), encoding.index_column_name("c")
    ) == [0, 1]
    with pytest.raises(Exception, match="unseen level of c: z"):
        encoding.onehot_strict(new_df, ["c"], pipeline.encoder).collect()


def test_onehot_column_names_do_not_collide(table):
    encoded_df = encoding.onehot_with_missing(table("c STRING", "A", "a", "nan"))
    assert encoded_df.columns == ["c_A", "c_a_", "c_nan", "c_nan_"]


def test_encoder_raises_instead_of_truncating_excess_levels(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 9)
    with pytest.raises(bounded.TooLargeError):
        encoding.Encoder.fit(spark.range(10), ["id"])


def test_encoder_raises_when_levels_exceed_byte_limit(spark, monkeypatch):
    df = spark.range(10).selectExpr("id", "repeat('é', 5) || id AS long")
    monkeypatch.setattr(encoding, "MAX_FIELD_BYTES", 110)
    assert len(encoding.Encoder.fit(df, df.columns).levels) == 20
    monkeypatch.setattr(encoding, "MAX_FIELD_BYTES", 109)
    with pytest.raises(bounded.TooLargeError, match="levels of long"):
        encoding.Encoder.fit(df, df.columns)


def test_lookup_too_large_to_broadcast_uses_salted_join(spark):
    df = spark.range(0, 900, numPartitions=6).select(
        "id", expr("string(if(id % 3 = 0, 0, id)) AS value")
    )
    codes_df = vocabulary.fit_label_codes(spark.range(500).selectExpr("string(id)"))
    broadcast_df, salted_df = (
        vocabulary.label_encode(df, "value", codes_df, codes_bytes=size)
        for size in (1, 2**40)
    )
    assert sorted(broadcast_df.collect()) == sorted(salted_df.collect())
    assert "_salt" in get_physical_plan(salted_df) and "_salt" not in get_physical_plan(
        broadcast_df
    )
