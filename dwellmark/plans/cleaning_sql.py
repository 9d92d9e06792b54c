"""DuckDB reference queries for the cleaning jobs. Thresholds are hardcoded so that they also verify the presets."""

from collections.abc import Iterable

from dwellmark import presets
from dwellmark.sources.schemas import NUMBER, SALE_SCHEMA


def format_columns(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Format `template` with each column name as `{0}`, and join the results with `separator`."""
    return separator.join(template.format(column) for column in columns)


# Detect NaN by casting to a string, because DuckDB evaluates `isnan` from Parquet statistics, which exclude NaN.
NAN_TO_NULL = "if({0}::VARCHAR LIKE '%nan', NULL, {0}) AS {0}"

NUMERIC_COLUMNS = [field.name for field in SALE_SCHEMA if field.dataType == NUMBER]
IN_SEGMENT = (
    "property_type = 'Residential' AND property_sub_type = 'SingleFamilyResidence'"
)
IN_STATE = (
    "regexp_full_match(zip_prefix, '[0-9]{3}') AND zip_prefix BETWEEN '900' AND '961'"
)

WITH_SALES = f"""
WITH RECURSIVE sales AS (
    SELECT * REPLACE ({format_columns(NAN_TO_NULL, NUMERIC_COLUMNS)}),
        CASE WHEN batch_month = max(batch_month) OVER () THEN 'holdout' ELSE 'train' END AS split,
        left(postal_code, 3) AS zip_prefix
    FROM sold_listings
)"""

WITH_CLEANED = f"""{WITH_SALES},
step1 AS (SELECT * FROM sales WHERE {IN_SEGMENT}),
price_bounds AS (
    SELECT split, quantile_cont(close_price, 0.005::DOUBLE) AS lower_bound,
        quantile_cont(close_price, 0.995::DOUBLE) AS upper_bound
    FROM step1 GROUP BY split
),
step2 AS (
    SELECT step1.* FROM step1 JOIN price_bounds USING (split) WHERE close_price BETWEEN lower_bound AND upper_bound
),
step3 AS (SELECT * FROM step2 WHERE living_area > 0),
step4 AS (SELECT * FROM step3 WHERE latitude BETWEEN 32.5 AND 42 AND longitude BETWEEN -124.5 AND -114),
step5 AS (
    SELECT * FROM step4
    WHERE bedrooms_total > 0 AND bathrooms_total_integer > 0 AND lot_size_acres > 0 AND lot_size_area > 0
        AND lot_size_square_feet > 0 AND lot_size_square_feet <= 217800 AND parking_total BETWEEN 0 AND 50
),
step6 AS (
    SELECT * FROM step5 QUALIFY row_number() OVER (PARTITION BY split, listing_id ORDER BY batch_month, row_id) = 1
),
step7 AS (SELECT * FROM step6 WHERE {IN_STATE} AND NOT (split = 'holdout' AND zip_prefix = '929')),
cleaned AS (SELECT *, CASE WHEN close_price > 0 THEN ln(close_price) END AS log_close_price FROM step7),
explored AS (SELECT * FROM step6 WHERE split = 'train')"""

SPLIT_TRAIN_HOLDOUT = f"""{WITH_SALES}
SELECT batch_month, split, count(*) AS row_count,
    min(close_date) AS first_close_date, max(close_date) AS last_close_date
FROM sales GROUP BY ALL"""

CLEAN_LISTINGS = f"""{WITH_CLEANED}
SELECT row_id, split, batch_month, listing_id, close_date, close_price, log_close_price, zip_prefix, postal_code,
    {format_columns("{0}", [*presets.NUMERIC_COLUMNS[1:], *presets.TEXT_COLUMNS, *presets.FLAG_COLUMNS])}
FROM cleaned"""

EXPORT_CLEAN_CSV = f"""{WITH_CLEANED}
SELECT row_id, split, nullif(listing_id, '') AS listing_id, close_date, close_price, log_close_price, latitude,
    longitude, association_fee,
    {format_columns("nullif({0}, '') AS {0}", ["postal_code", "city", "mls_area_major", "high_school_district", "flooring"])},
    view_yn
FROM cleaned"""

CLEANING_FUNNEL = f"""{WITH_CLEANED},
survivors AS (
    SELECT split, 0 AS step FROM sales UNION ALL {format_columns("SELECT split, {0} FROM step{0}", "1234567", " UNION ALL ")}
),
counts AS (
    SELECT split, step_no::INT AS step_no, count(*) FILTER (step = 0) AS raw_rows,
        count(*) FILTER (step = step_no - 1) AS rows_in, count(*) FILTER (step = step_no) AS rows_out
    FROM (SELECT *, unnest(range(1, 8)) AS step_no FROM survivors) GROUP BY ALL
)
SELECT split, step_no, rows_in, rows_in - rows_out AS rows_removed, rows_out,
    100 * (raw_rows - rows_out) / raw_rows AS removed_so_far_pct
FROM counts"""

REJECTED_LISTINGS = f"""{WITH_CLEANED},
judged AS (
    SELECT *, CASE {format_columns("WHEN row_id NOT IN (SELECT row_id FROM step{0}) THEN {0}", "1234567", " ")} END AS step_no
    FROM sales
)
SELECT j.row_id, j.split, j.listing_id, step_no,
    ['segment', 'price', 'living_area', 'location', 'rules', 'duplicate', 'zip_prefix'][step_no] AS reason,
    CASE WHEN step_no = 6 THEN kept.row_id END AS kept_row_id
FROM judged j LEFT JOIN step6 kept ON j.split = kept.split AND j.listing_id IS NOT DISTINCT FROM kept.listing_id
WHERE step_no IS NOT NULL"""

PRICE_TRIM_REPORT = f"""{WITH_CLEANED}
SELECT split, count(*) AS segment_rows, count(*) - count(close_price) AS null_prices, lower_bound, upper_bound,
    count(*) FILTER (close_price < lower_bound) AS rows_below,
    count(*) FILTER (close_price > upper_bound) AS rows_above,
    100 * (rows_below + rows_above) / segment_rows AS removed_pct
FROM step1 JOIN price_bounds USING (split) GROUP BY split, lower_bound, upper_bound"""

INVALID_COORDINATE_COUNTS = f"""{WITH_SALES}
SELECT 'latitude' AS column_name, latitude AS bad_value, count(*) AS row_count
FROM sales WHERE (latitude BETWEEN 32.5 AND 42) IS NOT TRUE GROUP BY ALL
UNION ALL
SELECT 'longitude', longitude, count(*) FROM sales WHERE (longitude BETWEEN -124.5 AND -114) IS NOT TRUE GROUP BY ALL"""

RULE_RANGE_AUDIT = f"""{WITH_CLEANED}
SELECT split, column_name, min(value) AS min_value, max(value) AS max_value
FROM step5 UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    bedrooms_total, bathrooms_total_integer, lot_size_acres, lot_size_area, lot_size_square_feet, parking_total,
    garage_spaces
))
GROUP BY ALL"""

DUPLICATE_LISTINGS = f"""{WITH_SALES}
SELECT row_id, listing_id, count(*) OVER (PARTITION BY listing_id) AS occurrences,
    row_number() OVER (PARTITION BY listing_id ORDER BY batch_month, row_id) AS occurrence_no,
    batch_month, close_price, close_date, city, living_area, bedrooms_total, bathrooms_total_integer
FROM sales QUALIFY occurrences > 1"""

FIRST_ROW_PER_LISTING = f"""{WITH_SALES}
SELECT row_id, split, listing_id, batch_month, close_date, close_price, postal_code, living_area
FROM sales QUALIFY row_number() OVER (PARTITION BY split, listing_id ORDER BY batch_month, row_id) = 1"""

SPARSE_COLUMN_REPORT = f"""{WITH_CLEANED},
gaps AS (
    SELECT count(*) AS row_count, {format_columns("count(*) - count({0}) AS {0}", SALE_SCHEMA.names)} FROM explored
)
SELECT column_name, null_count, 100 * null_count / nullif(row_count, 0) AS missing_pct,
    100000 * null_count > 80005 * row_count AS dropped
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE null_count)
WHERE column_name NOT IN ('list_price', 'original_list_price', 'days_on_market')"""
