"""Reference DuckDB queries for some of the delivery jobs. The tests compare job output against them."""

from tabwright.plans.signals.sql import REFINED_READINGS_SQL
from tabwright.sources.csv_files import MISSING_TOKENS
from tabwright.sources.tables import READING_COLUMNS

CHECKSUM_AUDIT_SQL = """
SELECT file_name,
       CASE WHEN file_text IS NULL THEN 'missing' WHEN published_sha1 IS NULL THEN 'unlisted'
            WHEN sha1(file_text) = published_sha1 THEN 'ok' ELSE 'mismatch' END AS status,
       published_sha1, sha1(file_text) AS actual_sha1, strlen(file_text) AS byte_count
FROM cached_files FULL JOIN file_manifest USING (file_name)
"""

DELIVERED_READINGS_SQL = rf"""
WITH files AS (
    SELECT file_name, [line FOR line IN regexp_split_to_array(file_text, '\r|\n') IF line != ''] AS lines
    FROM cached_files WHERE dataset = 'signal'
),
records AS (
    SELECT file_name, split(lines[1], ',') AS header, unnest(range(1, len(lines))) AS record_no,
           split(unnest(lines[2:]), ',') AS fields
    FROM files
),
texts AS (SELECT *, [fields[list_position(header, name)] FOR name IN {list(READING_COLUMNS)}] AS cells FROM records),
typed AS (
    SELECT *, len(fields) > len(header) AS malformed,
           len([cell FOR cell IN cells IF cell NOT IN {MISSING_TOKENS}]) AS given,
           [if(regexp_full_match(cell, '[+-]?[0-9]+'), try_cast(cell AS BIGINT), NULL) FOR cell IN cells] AS numbers
    FROM texts
)
SELECT file_name, record_no,
       CASE WHEN malformed THEN 'malformed' WHEN list_count(numbers) < given THEN 'bad_number' ELSE 'ok' END AS status,
       {", ".join(f"if(malformed, NULL, numbers[{i}]) AS {name}" for i, name in enumerate(READING_COLUMNS, 1))}
FROM typed
"""

MERGED_READINGS_SQL = f"""
SELECT * FROM (
    SELECT false AS inserted, '' AS file_name, row_id AS source_no, * EXCLUDE (row_id) FROM ({REFINED_READINGS_SQL})
    UNION ALL
    SELECT true, * EXCLUDE (status) FROM ({DELIVERED_READINGS_SQL}) WHERE status = 'ok'
)
QUALIFY row_number() OVER (PARTITION BY rsrp, rsrq, snr, rat, cid ORDER BY inserted, file_name, source_no) = 1
"""
