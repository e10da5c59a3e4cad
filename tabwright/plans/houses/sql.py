"""DuckDB reference queries for the house jobs. Tests compare job output against them."""

from tabwright.sources.tables import HOUSE_COLUMNS, TABLES

_STRING_COLUMNS = [
    column for column, sql_type in HOUSE_COLUMNS.items() if sql_type == "STRING"
]
_NUMERIC_COLUMNS = [
    column
    for column in [*HOUSE_COLUMNS, "total_sf"]
    if column not in ("house_id", *_STRING_COLUMNS)
]
_FINITE_EXPRS = ", ".join(
    f"if(isfinite({column}), {column}, NULL) AS {column}"
    for column, sql_type in TABLES["house_train"].items()
    if sql_type == "DOUBLE"
)

_UNION_SQL = "SELECT 'train' AS origin, * FROM house_train UNION ALL BY NAME SELECT 'test' AS origin, * FROM house_test"

_HOUSES_SQL = f"""
SELECT *, total_bsmt_sf + first_flr_sf + second_flr_sf AS total_sf FROM (SELECT * REPLACE ({_FINITE_EXPRS}) FROM ({_UNION_SQL}))
"""

_UNPIVOT_NUMERIC_SQL = f"""
SELECT origin, house_id, unnest({_NUMERIC_COLUMNS}) AS feature, unnest(range({len(_NUMERIC_COLUMNS)}))::INT AS feature_index,
       unnest([{", ".join(_NUMERIC_COLUMNS)}]::DOUBLE[]) AS value
FROM ({_HOUSES_SQL})
"""

_UNPIVOT_STRING_SQL = f"""
SELECT origin, house_id, unnest({_STRING_COLUMNS}) AS field, unnest([{", ".join(_STRING_COLUMNS)}]) AS category FROM ({_HOUSES_SQL})
"""

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {index} AS column_no,
               '{dict(house_id="id", sale_price="label").get(column, "feature")}' AS column_role,
               '{"text" if sql_type == "STRING" else "numeric"}' AS column_kind,
               count(*) AS row_count, {len(TABLES[table])} AS column_count,
               count(*) - count({column}) FILTER ({f"isfinite({column})" if sql_type == "DOUBLE" else "true"})
                   AS missing_count
        FROM {table}"""
    for table in ("house_train", "house_test")
    for index, (column, sql_type) in enumerate(TABLES[table].items())
)

UNION_FEATURES_SQL = f"SELECT * EXCLUDE (sale_price) FROM ({_HOUSES_SQL})"

COLUMN_MOMENTS_SQL = f"""
SELECT feature, feature_index, count(value) AS present_count, count(house_id) - count(value) AS missing_count,
       avg(value) AS mean, stddev_samp(value) AS std
FROM (SELECT unnest({_NUMERIC_COLUMNS}) AS feature, unnest(range({len(_NUMERIC_COLUMNS)}))::INT AS feature_index)
LEFT JOIN ({_UNPIVOT_NUMERIC_SQL}) USING (feature, feature_index) GROUP BY feature, feature_index
"""


def _layout(fit_condition: str) -> str:
    return f"""
    SELECT ({len(_NUMERIC_COLUMNS) - 1} + row_number() OVER (ORDER BY list_position({_STRING_COLUMNS}, field), category NULLS LAST))::INT
               AS feature_index,
           field, category, field || '_' || coalesce(category, 'nan') AS indicator_name,
           count(*) FILTER (origin = 'train') AS train_count, count(*) FILTER (origin = 'test') AS test_count
    FROM (SELECT * FROM ({_UNPIVOT_STRING_SQL}) WHERE {fit_condition} UNION ALL BY NAME SELECT unnest({_STRING_COLUMNS}) AS field)
    GROUP BY field, category
    """


def _build_encoding_sql(fit_condition: str) -> str:
    return f"""
    WITH layout AS MATERIALIZED ({_layout(fit_condition)}),
    scaled AS (
        SELECT *, (value - avg(value) FILTER ({fit_condition}) OVER same)
                  / nullif(stddev_samp(value) FILTER ({fit_condition}) OVER same, 0) AS z
        FROM ({_UNPIVOT_NUMERIC_SQL}) WINDOW same AS (PARTITION BY feature)
    ),
    numbers AS (SELECT origin, house_id, list(coalesce(z, 0) ORDER BY feature_index) AS z FROM scaled GROUP BY ALL),
    hits AS (
        SELECT origin, house_id, list(feature_index) AS places, (count(*) - count(feature_index))::INT AS unseen_levels
        FROM ({_UNPIVOT_STRING_SQL}) cell
        LEFT JOIN layout ON cell.field = layout.field AND cell.category IS NOT DISTINCT FROM layout.category
        GROUP BY origin, house_id
    )
    SELECT *, list_concat(z, [list_contains(places, place)::DOUBLE FOR place IN all_places])::FLOAT[] AS features
    FROM (SELECT *, (SELECT list(feature_index ORDER BY feature_index) FROM layout) AS all_places FROM hits)
    JOIN numbers USING (origin, house_id)
    """


ONEHOT_LAYOUT_SQL = _layout("true")

FEATURE_MATRIX_SQL = f"""
SELECT origin, house_id, features, sale_price FROM ({_build_encoding_sql("true")}) JOIN ({_HOUSES_SQL}) USING (origin, house_id)
"""

TRAIN_FITTED_FEATURES_SQL = f"""
SELECT house_id, features, unseen_levels FROM ({_build_encoding_sql("origin = 'train'")}) WHERE origin = 'test'
"""

CONTIGUOUS_FOLDS_SQL = """
WITH priced AS (
    SELECT house_id, row_number() OVER (ORDER BY house_id) - 1 AS row_index, count(*) OVER () // 5 AS size
    FROM house_train WHERE isfinite(sale_price) AND sale_price > 0
)
SELECT house_id, row_index, if(row_index < 5 * size, row_index // size, NULL)::INT AS fold FROM priced
"""

FOLD_STATISTICS_SQL = f"""
WITH cells AS (
    SELECT feature, value, fold AS own, unnest([0, 1, 2, 3, 4]) AS held_out
    FROM ({_UNPIVOT_NUMERIC_SQL}) JOIN ({CONTIGUOUS_FOLDS_SQL}) USING (house_id) WHERE origin = 'train' AND fold IS NOT NULL
)
SELECT held_out AS fold, feature,
       count(value) FILTER (own != held_out) AS train_count, count(value) FILTER (own = held_out) AS valid_count,
       avg(value) FILTER (own != held_out) AS train_mean, stddev_samp(value) FILTER (own != held_out) AS train_std,
       avg(value) FILTER (own = held_out) AS valid_mean
FROM cells GROUP BY held_out, feature
"""

PREVIEW_ROWS_SQL = f"""
WITH stack AS (
    SELECT row_number() OVER (ORDER BY origin DESC, house_id) - 1 AS row_index, origin,
           house_id, dwelling_class, zoning, lot_frontage, year_sold, sale_terms, sale_price
    FROM ({_UNION_SQL})
)
SELECT 'head' AS preview, * FROM stack WHERE origin = 'train' AND row_index < 4
UNION ALL
SELECT 'end', * FROM stack WHERE (SELECT count(*) FROM stack) - row_index BETWEEN 2 AND 4
"""
