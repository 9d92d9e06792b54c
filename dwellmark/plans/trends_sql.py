"""DuckDB SQL equivalents of the trend jobs."""

from dwellmark.plans.cleaning_sql import WITH_CLEANED

WITH_GROWTH = f"""{WITH_CLEANED},
panel AS (
    SELECT zip_prefix, date_trunc('month', close_date)::DATE AS close_month, count(*) AS sale_count,
        median(close_price) AS median_price
    FROM cleaned WHERE split = 'train' AND close_date IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT *, lag(median_price) OVER (PARTITION BY zip_prefix ORDER BY close_month) AS prev_median,
        (median_price - prev_median) / nullif(prev_median, 0) AS growth
    FROM panel
),
monthly_growth AS (
    SELECT *, first_value(growth IGNORE NULLS) OVER (
        PARTITION BY zip_prefix ORDER BY close_month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS growth_filled
    FROM changes
),
growth_rates AS (
    SELECT zip_prefix, count(*) AS month_count, avg(growth_filled) AS zip_growth_rate FROM monthly_growth GROUP BY ALL
)"""

MONTHLY_PRICE_GROWTH = f"{WITH_GROWTH} SELECT * FROM monthly_growth"

PREFIX_GROWTH_RATE = f"{WITH_GROWTH} SELECT * FROM growth_rates"
