"""DuckDB reference queries for the equipment jobs. Tests compare job output against them."""

from tabwright.plans.equipment.declared import SLOT_COLUMNS
from tabwright.plans.equipment.validation import (
    NUMERIC_FEATURES,
    REQUIRED_NUMERIC_COLUMNS,
)

COMBINATION_EXPR = "main_attrs || '_' || agg_added_first || '_' || agg_added_second || '_' || agg_added_third"

_MAIN_NAMES_SQL = "SELECT DISTINCT attr FROM main_attr_ranges"
_SLOT_NAMES_SQL = "SELECT attr FROM assist_attr_ranges UNION SELECT ''"
_DATE_PATTERN = (
    "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]Z"
)
_SLOT_VALUE_PATTERN = "|false|-?[0-9]+([.][0-9]+)?"

_VALIDATION_CASES = f"""
WHEN main_attrs IS NULL OR main_attrs NOT IN ({_MAIN_NAMES_SQL}) THEN 'unknown_main'
WHEN {" OR ".join(f"{slot} IS NULL OR {slot} NOT IN ({_SLOT_NAMES_SQL})" for slot in SLOT_COLUMNS)} THEN 'unknown_slot'
WHEN agg_added_first = '' AND agg_added_second != '' OR agg_added_second = '' AND agg_added_third != ''
    THEN 'slot_gap'
WHEN NOT regexp_full_match(pay_date, '{_DATE_PATTERN}') OR pay_date LIKE '0000%'
    OR try_cast(split_part(pay_date, 'T', 1) AS DATE) IS NULL THEN 'bad_date'
WHEN {" OR ".join(f"{column} IS NULL" for column in REQUIRED_NUMERIC_COLUMNS)} THEN 'missing_number'
WHEN {" OR ".join(f"NOT regexp_full_match({slot}_value, '{_SLOT_VALUE_PATTERN}')" for slot in SLOT_COLUMNS)}
    THEN 'bad_slot_value'
"""

STATUS_EXPR = f"CASE {_VALIDATION_CASES} WHEN price IS NULL OR NOT isfinite(price) OR price < 0 THEN 'bad_price' ELSE 'ok' END"

FEATURE_EXPRS = f"""
repair_num::DOUBLE AS repair_num,
try_cast(split_part(pay_date, '-', 1) AS DOUBLE) AS pay_year,
try_cast(split_part(pay_date, '-', 2) AS DOUBLE) AS pay_month,
try_cast(split_part(split_part(pay_date, '-', 3), 'T', 1) AS DOUBLE) AS pay_day,
{", ".join(f"{column}::DOUBLE AS {column}" for column in REQUIRED_NUMERIC_COLUMNS[1:])},
{", ".join(f"coalesce(try_cast({slot}_value AS DOUBLE), 0) AS {slot}_value" for slot in SLOT_COLUMNS)},
equip_level::DOUBLE * equip_level AS level_sq,
main_attrs_value::DOUBLE * main_attrs_value AS main_value_sq,
equip_level::DOUBLE * main_attrs_value AS level_x_value,
equip_level::DOUBLE * added_attr_num AS level_x_count,
main_attrs_value::DOUBLE * added_attr_num AS value_x_count
"""

VALID_SALES_SQL = f"""
SELECT *, {COMBINATION_EXPR} AS combination, try_cast(split_part(pay_date, 'T', 1) AS DATE) AS sale_date,
       ln(1 + greatest(price, 0)) AS log_price
FROM equip_sales WHERE {STATUS_EXPR} = 'ok'
"""

SALE_STATUSES_SQL = f"SELECT row_id, {STATUS_EXPR} AS status FROM equip_sales"

UNKNOWN_CATEGORIES_SQL = " UNION ALL ".join(
    f"""SELECT '{field}' AS field, min(row_id) AS first_row_id, {field} AS category, count(*) AS sale_count
        FROM equip_sales WHERE {field} IS NULL OR {field} NOT IN ({names_sql}) GROUP BY {field}"""
    for field, names_sql in {
        "main_attrs": _MAIN_NAMES_SQL,
        **dict.fromkeys(SLOT_COLUMNS, _SLOT_NAMES_SQL),
    }.items()
)

DECLARED_VOCABULARY_SQL = f"""
WITH mains AS (SELECT attr, (SELECT list(attr) FROM ({_SLOT_NAMES_SQL})) AS names FROM ({_MAIN_NAMES_SQL})),
one_slot AS (SELECT *, unnest(names) AS a FROM mains),
two_slots AS (SELECT *, unnest(names) AS b FROM one_slot),
three_slots AS (SELECT *, unnest(names) AS c FROM two_slots),
categories AS (
    SELECT 'main_attrs' AS vocabulary, attr AS category FROM mains
    UNION
    SELECT 'combination', concat_ws('_', attr, a, b, c) FROM three_slots
    WHERE (a != '' OR b = '') AND (b != '' OR c = '')
)
SELECT *, row_number() OVER (PARTITION BY vocabulary ORDER BY category) - 1 AS code FROM categories
"""

LABEL_CODES_SQL = f"""
WITH codes AS ({DECLARED_VOCABULARY_SQL})
SELECT row_id, combination, m.code AS main_code, c.code AS combination_code
FROM (SELECT *, {COMBINATION_EXPR} AS combination FROM equip_sales)
LEFT JOIN codes m ON m.vocabulary = 'main_attrs' AND m.category = main_attrs
LEFT JOIN codes c ON c.vocabulary = 'combination' AND c.category = combination
"""

SALE_FEATURES_SQL = (
    f"SELECT row_id, {FEATURE_EXPRS}, log_price FROM ({VALID_SALES_SQL})"
)

_MOMENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, {index} AS feature_index, count(*) AS sale_count,
               avg({feature}) AS mean, stddev_pop({feature}) AS std FROM numbers"""
    for index, feature in enumerate(NUMERIC_FEATURES)
)

SCALER_STATISTICS_SQL = f"""
WITH numbers AS MATERIALIZED ({SALE_FEATURES_SQL})
SELECT *, if(std = 0, 1, std) AS spread FROM ({_MOMENTS_SQL})
"""

ONEHOT_LAYOUT_SQL = f"""
WITH levels AS (
    SELECT unnest(['main_attrs', 'combination']) AS field, unnest([main_attrs, combination]) AS category
    FROM ({VALID_SALES_SQL})
)
SELECT field, category, (17 + row_number() OVER (ORDER BY field DESC, category))::INT AS feature_index,
       count(*) AS sale_count
FROM levels GROUP BY field, category
"""

_FITTED_CTES = f"layout AS MATERIALIZED ({ONEHOT_LAYOUT_SQL}), statistics AS MATERIALIZED ({SCALER_STATISTICS_SQL})"

_STATISTICS_EXPRS = """
(SELECT list(mean ORDER BY feature_index) FROM statistics WHERE sale_count > 0) AS means,
(SELECT list(spread ORDER BY feature_index) FROM statistics) AS spreads
"""

_SCALED_EXPR = f"list_transform(means, lambda mean, i: ([{', '.join(NUMERIC_FEATURES)}][i] - mean) / spreads[i])::FLOAT[]"

_LAYOUT_JOINS = """
LEFT JOIN layout m ON m.field = 'main_attrs' AND m.category = main_attrs
LEFT JOIN layout c ON c.field = 'combination' AND c.category = combination
"""

FEATURE_MATRIX_SQL = f"""
WITH {_FITTED_CTES}
SELECT row_id, {_SCALED_EXPR} AS scaled, m.feature_index AS main_index, c.feature_index AS combination_index,
       (SELECT 18 + count(*) FROM layout)::INT AS input_width, log_price
FROM (SELECT row_id, main_attrs, combination, log_price, {FEATURE_EXPRS}, {_STATISTICS_EXPRS} FROM ({VALID_SALES_SQL}))
{_LAYOUT_JOINS}
"""

VALIDATED_REQUESTS_SQL = f"""
SELECT request_id, received_at, CASE {_VALIDATION_CASES} END AS refusal, main_attrs, {COMBINATION_EXPR} AS combination, {FEATURE_EXPRS}
FROM (SELECT DISTINCT * FROM equip_requests)
"""

REQUEST_FEATURES_SQL = f"""
WITH {_FITTED_CTES}, requests AS (SELECT *, {_STATISTICS_EXPRS} FROM ({VALIDATED_REQUESTS_SQL}))
SELECT request_id, coalesce(refusal, if(c.feature_index IS NULL, 'unseen', 'ok')) AS status,
       if(refusal IS NULL, {_SCALED_EXPR}, NULL) AS scaled,
       if(refusal IS NULL, m.feature_index, NULL) AS main_index,
       if(refusal IS NULL, c.feature_index, NULL) AS combination_index
FROM requests {_LAYOUT_JOINS}
"""

ENCODER_COVERAGE_SQL = f"""
WITH layout AS MATERIALIZED ({ONEHOT_LAYOUT_SQL}),
fields AS (
    SELECT model_id, encoder, unnest(['main_attrs', 'combination']) AS field FROM saved_models
    WHERE task = 'equip' AND scaler IS NOT NULL AND encoder IS NOT NULL AND layers IS NOT NULL
),
saved AS (SELECT model_id, field, [e.category FOR e IN encoder IF e.field = field] AS levels FROM fields)
SELECT model_id, field, len(levels) AS saved_levels, count(category) AS observed_levels,
       count(category) FILTER (NOT list_contains(levels, category)) AS new_levels,
       len(levels) - count(category) FILTER (list_contains(levels, category)) AS vanished_levels,
       coalesce(sum(sale_count) FILTER (NOT list_contains(levels, category)), 0)::BIGINT AS unseen_sales
FROM saved LEFT JOIN layout USING (field) GROUP BY model_id, field, len(levels)
"""

_NUMERIC_DRIFT_SQL = " UNION ALL ".join(
    f"SELECT '{feature}' AS field, avg({feature}) AS mean, stddev_pop({feature}) AS std FROM requests"
    for feature in NUMERIC_FEATURES
)

REQUEST_DRIFT_SQL = f"""
WITH model AS (
    SELECT * FROM saved_models
    WHERE task = 'equip' AND scaler IS NOT NULL AND encoder IS NOT NULL AND layers IS NOT NULL
    ORDER BY model_id DESC LIMIT 1
),
requests AS MATERIALIZED (SELECT * FROM ({VALIDATED_REQUESTS_SQL}) WHERE refusal IS NULL),
levels AS (
    SELECT unnest(['main_attrs', 'combination']) AS field, unnest([main_attrs, combination]) AS category FROM requests
),
fields AS (
    SELECT field, (mean - center) / spread AS mean_shift, std / spread AS spread_ratio
    FROM ({_NUMERIC_DRIFT_SQL}) JOIN (SELECT unnest(scaler, recursive := true) FROM model) USING (field)
    UNION ALL BY NAME
    SELECT field, count(DISTINCT category) AS observed_levels,
           count(DISTINCT category) FILTER (known IS NULL) AS new_levels, avg((known IS NULL)::INT) AS unseen_share
    FROM levels LEFT JOIN (SELECT unnest(encoder, recursive := true), true AS known FROM model) USING (field, category)
    GROUP BY field
)
SELECT (SELECT model_id FROM model) AS model_id, field, (SELECT count(*) FROM requests) AS request_count,
       * EXCLUDE (field), coalesce(abs(mean_shift) > 0.5, unseen_share > 0.05) AS drifted,
       bool_or(drifted AND field NOT IN ('pay_year', 'pay_month', 'pay_day')) OVER () AS refresh_due
FROM fields WHERE EXISTS (FROM model) AND EXISTS (FROM requests)
"""

_SOLD_ATTRIBUTES_SQL = " UNION ALL ".join(
    f"""SELECT row_id, {slot_no} AS slot_no, equip_level, attr, attr_value, min_value, max_value
        FROM (SELECT *, {column} AS attr, coalesce(try_cast({column}_value AS DOUBLE), 0) AS attr_value FROM sales)
        LEFT JOIN {"assist" if slot_no else "main"}_attr_ranges USING (attr, equip_level) WHERE {slot_no} = 0 OR attr != ''"""
    for slot_no, column in enumerate(["main_attrs", *SLOT_COLUMNS])
)

RANGE_AUDIT_SQL = f"""
WITH sales AS MATERIALIZED ({VALID_SALES_SQL})
SELECT *, CASE WHEN min_value IS NULL THEN 'no_range' WHEN attr_value < min_value THEN 'below'
               WHEN attr_value > max_value THEN 'above' ELSE 'ok' END AS status
FROM ({_SOLD_ATTRIBUTES_SQL})
"""
