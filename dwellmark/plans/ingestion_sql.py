"""DuckDB SQL equivalents of the ingestion jobs."""

from dwellmark.plans.cleaning_sql import IN_SEGMENT, WITH_SALES, format_columns
from dwellmark.sources.extracts import MISSING_MARKERS
from dwellmark.sources.schemas import DATE, FLAG, NUMBER, SALE_SCHEMA, TEXT

KINDS = {NUMBER: "number", DATE: "day", FLAG: "flag", TEXT: "text"}
DECLARED = ", ".join(
    f"('{f.name}', {pos}, '{KINDS[f.dataType]}')"
    for pos, f in enumerate(SALE_SCHEMA, start=1)
)
TYPED = ", ".join(
    f"any_value({KINDS[f.dataType]}) FILTER (column_name = '{f.name}') AS {f.name}"
    for f in SALE_SCHEMA
)
FIELD = '("(?:[^"]|"")*"|[^",][^,]*|),'

WITH_EXTRACTS = rf"""{WITH_SALES},
files AS (
    SELECT file_name, string_split(line_text, ',') AS header,
        CASE WHEN file_name LIKE 'HomesSold______%.csv' AND regexp_full_match(file_name[10:15], '\d{{6}}')
            AND file_name[10:13] > '0000' AND file_name[14:15] BETWEEN '01' AND '12'
        THEN file_name[10:15]::INT END AS batch_month,
        batch_month > (SELECT coalesce(max(s.batch_month), 202512) FROM sold_listings s) AS is_new
    FROM extract_lines WHERE line_no = 1
),
declared(column_name, schema_position, kind) AS (VALUES {DECLARED}),
file_columns AS (
    SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS file_position
    FROM files WHERE batch_month IS NOT NULL
),
data_lines AS (
    SELECT file_name, line_no, batch_month, header, regexp_extract_all(line_text || ',', '{FIELD}', 1) AS fields,
        CASE WHEN line_text = '' THEN 'empty'
            WHEN regexp_full_match(line_text || ',', '({FIELD})*') AND len(fields) = len(header) THEN 'record'
            ELSE 'malformed' END AS status
    FROM extract_lines JOIN files USING (file_name) WHERE line_no > 1 AND batch_month IS NOT NULL
),
cells AS (
    SELECT *, CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS unquoted,
        CASE WHEN unquoted NOT IN ({format_columns("'{0}'", MISSING_MARKERS)}) THEN unquoted END AS text,
        CASE WHEN regexp_full_match(trim(text), '[-+.0-9eE]+') AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(trim(text), '\d{{4}}-\d\d-\d\d') THEN try_cast(text AS DATE) END AS day,
        CASE lower(trim(text)) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
    FROM (
        SELECT file_name, line_no, batch_month, unnest(header) AS column_name, unnest(fields) AS field
        FROM data_lines WHERE status = 'record'
    )
),
records AS (SELECT file_name, line_no, batch_month, {TYPED} FROM cells GROUP BY file_name, line_no, batch_month),
grown AS (
    SELECT *, false AS is_new FROM sales
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM records WHERE file_name IN (SELECT file_name FROM files WHERE is_new)
)"""

EXTRACT_FILE_MANIFEST = f"""{WITH_EXTRACTS}
SELECT file_name, batch_month,
    CASE WHEN batch_month IS NULL THEN 'invalid_name' WHEN is_new THEN 'new' ELSE 'not_newer' END AS status,
    count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
FROM extract_lines JOIN files USING (file_name) GROUP BY ALL"""

EXTRACT_HEADER_DRIFT = f"""{WITH_EXTRACTS},
expected AS (
    SELECT file_name, unnest((SELECT list(declared) FROM declared), recursive := true)
    FROM files WHERE batch_month IS NOT NULL
)
SELECT file_name, column_name,
    CASE WHEN file_position IS NULL THEN 'missing' WHEN schema_position IS NULL THEN 'extra' ELSE 'moved' END AS drift,
    file_position, schema_position
FROM file_columns FULL JOIN expected USING (file_name, column_name)
WHERE file_position IS DISTINCT FROM schema_position"""

INFER_EXTRACT_SCHEMA = rf"""{WITH_EXTRACTS},
evidence AS (
    SELECT file_name, column_name, count(text) AS value_count,
        count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) AS number_count,
        count(*) FILTER (lower(text) IN ('true', 'false')) AS flag_count,
        count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '-?\d+')) AS whole_count
    FROM file_columns LEFT JOIN cells USING (file_name, column_name) GROUP BY ALL
)
SELECT file_name, column_name,
    CASE value_count WHEN 0 THEN 'double' WHEN flag_count THEN 'boolean' WHEN whole_count THEN 'bigint'
        WHEN number_count THEN 'double' ELSE 'string' END AS inferred_type,
    value_count, number_count, flag_count
FROM evidence"""

EXTRACT_PARSE_AUDIT = f"""{WITH_EXTRACTS},
findings AS (
    SELECT file_name, status AS finding FROM data_lines
    UNION ALL
    SELECT file_name, kind FROM cells JOIN declared USING (column_name)
    WHERE text IS NOT NULL
        AND CASE kind WHEN 'number' THEN number IS NULL WHEN 'day' THEN day IS NULL WHEN 'flag' THEN flag IS NULL END
)
SELECT file_name, batch_month, count(*) FILTER (finding = 'record') AS records,
    count(*) FILTER (finding = 'empty') AS empty_lines, count(*) FILTER (finding = 'malformed') AS malformed_lines,
    count(*) FILTER (finding = 'number') AS bad_numbers, count(*) FILTER (finding = 'day') AS bad_dates,
    count(*) FILTER (finding = 'flag') AS bad_flags
FROM files LEFT JOIN findings USING (file_name) WHERE batch_month IS NOT NULL GROUP BY ALL"""

LOAD_MONTHLY_EXTRACTS = f"{WITH_EXTRACTS} SELECT * FROM records"

LOAD_UNDECLARED_COLUMNS = f"""{WITH_EXTRACTS},
undeclared AS (SELECT list(DISTINCT column_name) FROM file_columns ANTI JOIN declared USING (column_name)),
wanted AS (SELECT file_name, line_no, batch_month, unnest((FROM undeclared)) AS column_name FROM records)
SELECT file_name, line_no, column_name, batch_month, field IS NOT NULL AS in_header, text AS text_value
FROM wanted LEFT JOIN cells USING (file_name, line_no, batch_month, column_name)"""

INGEST_NEW_MONTHS = f"""{WITH_EXTRACTS}
SELECT batch_month, is_new, count(*) AS row_count, count(DISTINCT listing_id) AS listing_count,
    sum(close_price) AS price_sum
FROM grown GROUP BY ALL"""

MERGE_NEW_LISTINGS = f"""{WITH_EXTRACTS}
SELECT listing_id, batch_month, close_date, close_price, postal_code, is_new AS inserted
FROM grown QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY batch_month, row_id, file_name, line_no) = 1"""

REFRESH_MONTHLY_MEDIANS = f"""{WITH_EXTRACTS}
SELECT left(postal_code, 3) AS zip_prefix, date_trunc('month', close_date)::DATE AS close_month, count(*) AS sale_count,
    median(close_price) AS median_price,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS outcome
FROM grown WHERE {IN_SEGMENT} AND postal_code IS NOT NULL AND close_date IS NOT NULL AND close_price IS NOT NULL
GROUP BY 1, 2"""
