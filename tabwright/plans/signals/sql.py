"""DuckDB reference queries that define the expected output of the signal jobs in tests."""

REFINED_READINGS_SQL = """
SELECT * FROM signal_readings
QUALIFY row_number() OVER (PARTITION BY rsrp, rsrq, snr, rat, cid ORDER BY row_id) = 1
"""

USABLE_READINGS_SQL = f"""
SELECT * FROM ({REFINED_READINGS_SQL})
WHERE rsrp IS NOT NULL AND rsrq IS NOT NULL AND snr IS NOT NULL AND ispoor IN (0, 1)
"""

_Z_SCORES_SQL = ", ".join(
    f"({measure} - avg({measure}) OVER ()) / coalesce(nullif(stddev_pop({measure}) OVER (), 0), 1) AS z_{measure}"
    for measure in ("rsrp", "rsrq", "snr")
)

LABEL_COUNTS_SQL = f"""
WITH counts AS (
    SELECT ispoor, count(*) AS raw_count,
           count(*) FILTER (row_id IN (SELECT row_id FROM ({REFINED_READINGS_SQL}))) AS refined_count
    FROM signal_readings WHERE ispoor IS NOT NULL GROUP BY ispoor
)
SELECT *, (row_number() OVER (ORDER BY refined_count DESC, ispoor))::INT AS frequency_rank FROM counts
"""

LABEL_CONFLICTS_SQL = """
WITH kept AS (
    SELECT *, first_value(ispoor) OVER (PARTITION BY rsrp, rsrq, snr, rat, cid ORDER BY row_id) AS kept_label
    FROM signal_readings
)
SELECT min(row_id) AS first_row_id, rsrp, rsrq, snr, rat, cid, kept_label, count(*) AS reading_count,
       count(*) FILTER (ispoor = 1) AS weak_count, count(*) FILTER (ispoor = 0) AS normal_count,
       count(ispoor) FILTER (ispoor IS DISTINCT FROM kept_label) AS overruled_count
FROM kept GROUP BY rsrp, rsrq, snr, rat, cid, kept_label HAVING count(DISTINCT ispoor) > 1
"""

CLASS_PROFILE_SQL = f"""
WITH scaled AS (SELECT ispoor, {_Z_SCORES_SQL} FROM ({USABLE_READINGS_SQL}))
SELECT ispoor, count(*) AS reading_count, count(*) / (SELECT count(*) FROM scaled) AS share,
       avg(z_rsrp) AS mean_z_rsrp, avg(z_rsrq) AS mean_z_rsrq, avg(z_snr) AS mean_z_snr
FROM scaled GROUP BY ispoor
"""

FEATURE_MATRIX_SQL = f"""
WITH scaled AS (SELECT *, {_Z_SCORES_SQL} FROM ({USABLE_READINGS_SQL})),
with_levels AS (
    SELECT *, (SELECT list(DISTINCT rat ORDER BY rat)[2:] FROM scaled WHERE rat IS NOT NULL) AS rats,
              (SELECT list(DISTINCT cid ORDER BY cid)[2:] FROM scaled WHERE cid IS NOT NULL) AS cids
    FROM scaled
)
SELECT row_id, ispoor,
       list_concat([z_rsrp, z_rsrq, z_snr],
                   [(rat IS NOT DISTINCT FROM level)::DOUBLE FOR level IN rats],
                   [(cid IS NOT DISTINCT FROM level)::DOUBLE FOR level IN cids])::FLOAT[] AS features
FROM with_levels
"""

CLASS_WEIGHTS_SQL = f"""
WITH classes AS (SELECT ispoor, count(*) AS c, sum(count(*)) OVER () AS n FROM ({USABLE_READINGS_SQL}) GROUP BY ispoor),
shares AS (SELECT *, n - (n + 4) // 5 AS t FROM classes),
quotas AS (
    SELECT *, t * c // n + (row_number() OVER (ORDER BY t * c % n DESC, ispoor)
                            <= t - sum(t * c // n) OVER ())::INT AS quota
    FROM shares
)
SELECT ispoor, quota::BIGINT AS train_rows, (c - quota)::BIGINT AS test_rows,
       t / (2 * nullif(quota, 0)) AS class_weight
FROM quotas
"""

HEAD_AND_TAIL_SQL = f"""
WITH indexed AS (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_index, *, {_Z_SCORES_SQL} FROM ({REFINED_READINGS_SQL})
)
SELECT 'head' AS side, * FROM indexed WHERE row_index < 3
UNION ALL
SELECT 'tail', * FROM indexed WHERE row_index >= (SELECT count(*) - 3 FROM indexed)
"""
