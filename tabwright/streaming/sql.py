"""Reference DuckDB queries for the final tables of some streaming jobs. Tests compare the jobs' output against them."""

from tabwright.plans.equipment.sql import (
    DECLARED_VOCABULARY_SQL,
    SALE_STATUSES_SQL,
    VALID_SALES_SQL,
)
from tabwright.plans.runs.sql import BATCHES_SQL

COUNTED_READINGS_SQL = """
SELECT *, count(*) OVER same AS reading_count FROM signal_readings
WINDOW same AS (PARTITION BY rsrp, rsrq, snr, rat, cid)
QUALIFY row_id = min(row_id) OVER same
"""

INTAKE_SUMMARY_SQL = f"""
SELECT 'ok' AS status, printf('%04d-%02d', year(sale_date), month(sale_date)) AS sale_month,
       count(*) AS sale_count, avg(log_price) AS mean_log_price
FROM ({VALID_SALES_SQL}) GROUP BY sale_month
UNION ALL
SELECT status, '', count(*), NULL FROM ({SALE_STATUSES_SQL}) WHERE status != 'ok' GROUP BY status
"""

SOLD_COMBINATIONS_SQL = f"""
SELECT combination, code AS combination_code, count(*) AS sale_count,
       min(sale_date) AS first_sold, max(sale_date) AS last_sold
FROM ({VALID_SALES_SQL}) JOIN ({DECLARED_VOCABULARY_SQL}) ON vocabulary = 'combination' AND category = combination
GROUP BY combination, code
"""

RUN_PROGRESS_SQL = f"""
WITH batches AS (
    SELECT *, counted AND phase = 'valid'
              AND epoch = max(epoch) FILTER (counted AND phase = 'valid') OVER (PARTITION BY run_id, fold) AS newest
    FROM ({BATCHES_SQL})
)
SELECT run_id, fold, count(*) AS batch_count, count(*) FILTER (NOT counted) AS skipped_count,
       max(epoch) AS latest_epoch, max(logged_at) AS last_logged_at, max(epoch) FILTER (newest) AS valid_epoch,
       sum(loss * batch_rows) FILTER (newest) / sum(batch_rows) FILTER (newest) AS valid_loss
FROM batches GROUP BY run_id, fold
"""
