"""DuckDB SQL equivalents of the profiling jobs."""

from collections.abc import Sequence

from dwellmark import presets
from dwellmark.plans.cleaning_sql import IN_STATE, WITH_SALES, format_columns
from dwellmark.sources.schemas import TABLE_SCHEMAS


def unpivot_sql(
    table: str, columns: Sequence[str], data_type: str, keep: str = "split"
) -> str:
    """Build a subquery that unpivots `columns` into (`column_name`, `value`) rows, including nulls."""
    names = format_columns("'{0}'", columns)
    values = format_columns(f"{{0}}::{data_type}", columns)
    return f"(SELECT {keep}, unnest([{names}]) AS column_name, unnest([{values}]) AS value FROM {table})"


MISSING_VALUE_PROFILE = f"""{WITH_SALES}
SELECT column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    count(value) AS non_null_count, count(split) - count(value) AS null_count,
    100 * null_count / nullif(count(split), 0) AS missing_pct,
    row_number() OVER (ORDER BY count(value), column_name)::INT AS worst_rank
FROM (DESCRIBE sold_listings) LEFT JOIN {unpivot_sql("sales", TABLE_SCHEMAS["sold_listings"].names, "VARCHAR")} USING (column_name)
GROUP BY column_name, column_type"""

DESCRIBE_NUMERIC_COLUMNS = f"""{WITH_SALES}
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, median(value) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM {unpivot_sql("sales", presets.NUMERIC_COLUMNS, "DOUBLE")} GROUP BY ALL"""

DESCRIBE_CATEGORY_COLUMNS = f"""{WITH_SALES},
counted AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS frequency
    FROM {unpivot_sql("sales", presets.CATEGORY_COLUMNS, "VARCHAR")}
)
SELECT column_name, count(value) AS value_count, 100 * (count(*) - count(value)) / count(*) AS missing_pct,
    count(DISTINCT value) AS distinct_count, first(value ORDER BY frequency DESC, value) AS top_value,
    nullif(max(frequency), 0) AS top_count
FROM counted GROUP BY ALL"""

CATEGORY_VALUE_COUNTS = f"""{WITH_SALES},
dated AS (SELECT *, strftime(close_date, '%Y-%m') AS close_month FROM sales)
SELECT column_name, value AS category, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST) AS count_rank
FROM {unpivot_sql("dated", ["high_school_district", "flooring", "levels", "close_month"], "VARCHAR")}
GROUP BY column_name, value"""

WITH_POSTAL_CODES = """
WITH codes AS (SELECT postal_code, count(*) AS row_count FROM sold_listings WHERE postal_code NOTNULL GROUP BY 1)"""

POSTAL_CODE_SIZE_SUMMARY = f"""{WITH_POSTAL_CODES}
SELECT count(*) AS code_count, avg(row_count) AS mean_rows, stddev_samp(row_count) AS std_rows,
    min(row_count) AS min_rows, quantile_cont(row_count, 0.25) AS p25, quantile_cont(row_count, 0.5) AS p50,
    quantile_cont(row_count, 0.75) AS p75, max(row_count) AS max_rows
FROM codes"""

POSTAL_CODE_EXTREMES = f"""{WITH_POSTAL_CODES}
SELECT 'top' AS side, row_number() OVER (ORDER BY row_count DESC, postal_code)::INT AS count_rank, *
FROM codes QUALIFY count_rank <= 20
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY row_count, postal_code)::INT AS count_rank, *
FROM codes QUALIFY count_rank <= 10"""

ZIP_PREFIX_COUNTS = f"""{WITH_SALES}
SELECT zip_prefix, count(*) AS row_count, count(DISTINCT postal_code) AS code_count, ({IN_STATE}) IS TRUE AS in_range
FROM sales GROUP BY zip_prefix"""

CATEGORY_DRIFT = f"""{WITH_SALES}
SELECT column_name, value AS category, min(split) AS only_in, count(*) AS row_count
FROM {unpivot_sql("sales", ["zip_prefix", *presets.TARGET_ENCODED, "levels", "association_fee_frequency"], "VARCHAR")}
WHERE value IS NOT NULL GROUP BY column_name, value HAVING count(DISTINCT split) = 1"""

PRICE_MID_RANKS = f"""{WITH_SALES}
SELECT row_id, close_price, count(*) OVER (PARTITION BY close_price) AS tie_count,
    rank() OVER (ORDER BY close_price) + (tie_count - 1) / 2 AS mid_rank
FROM sales WHERE close_price IS NOT NULL"""
