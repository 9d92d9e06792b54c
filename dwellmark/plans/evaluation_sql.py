"""DuckDB reference queries for the evaluation jobs."""

from dwellmark import presets
from dwellmark.plans.cleaning_sql import NAN_TO_NULL, format_columns
from dwellmark.plans.exploration_sql import density_curve_sql, histogram_sql

COMPARED_MODELS = (*presets.MODELS, *presets.BLENDS)
R2_DOLLARS = "CASE WHEN min(y) < max(y) THEN 1 - sum(pow(y - d, 2)) / (count(y) * var_pop(y)) END"
R2_LOG = "CASE WHEN min(y) < max(y) THEN 1 - sum(pow(ln(1 + y) - p, 2)) / (count(y) * var_pop(ln(1 + y))) END"

# In the `judged` CTE, y is the actual price, p is a model's log-scale prediction and d is that prediction in dollars.
WITH_ESTIMATES = f"""
WITH logged AS (
    SELECT estimate_id, batch_month, postal_code,
        {format_columns(NAN_TO_NULL, ["close_price", *(f"log_{model}" for model in presets.MODELS)])}
    FROM past_estimates
),
blended AS (
    SELECT *, (log_forest + log_boost_depth + log_boost_leaves) / 3 AS log_blend_equal,
        0.1 * log_forest + 0.1 * log_boost_depth + 0.8 * log_boost_leaves AS log_blend_weighted
    FROM logged
),
judged AS (
    SELECT batch_month, postal_code, model, close_price AS y, p, exp(p) - 1 AS d, 100 * abs(y - d) / y AS error
    FROM (
        SELECT *, unnest([{format_columns("'{0}'", COMPARED_MODELS)}]) AS model, unnest([{format_columns("log_{0}", COMPARED_MODELS)}]) AS p FROM blended
    )
    WHERE close_price > 0 AND p IS NOT NULL
),
served AS (SELECT * FROM judged WHERE model = 'boost_leaves'),
both_series AS (SELECT unnest(['actual', 'predicted']) AS series, unnest([y, d]) AS value FROM served)"""

BLEND_LOGGED_ESTIMATES = f"""{WITH_ESTIMATES}
SELECT estimate_id, log_blend_equal AS log_equal, log_blend_weighted AS log_weighted,
    exp(log_equal) - 1 AS price_equal, exp(log_weighted) - 1 AS price_weighted
FROM blended"""

MODEL_LEADERBOARD = f"""{WITH_ESTIMATES}
SELECT model, count(y) AS row_count, round_even({R2_DOLLARS}, 4) AS r2_dollars, round_even({R2_LOG}, 4) AS r2_log,
    round_even(avg(error), 4) AS mape, round_even(median(error), 4) AS mdape
FROM (SELECT unnest([{format_columns("'{0}'", COMPARED_MODELS)}]) AS model) LEFT JOIN judged USING (model) GROUP BY model"""

CALIBRATION_SUMMARY = f"""{WITH_ESTIMATES}
SELECT batch_month, count(*) AS row_count, avg(y) AS mean_actual, avg(d) AS mean_predicted,
    median(y) AS median_actual, median(d) AS median_predicted
FROM served GROUP BY ALL"""

METRICS_BY_PRICE_BAND = f"""{WITH_ESTIMATES}
SELECT band_no, ['< $500k', '$500k–1M', '$1M–2M', '$2M–5M', '> $5M'][band_no] AS price_band, count(*) AS row_count,
    round_even({R2_DOLLARS}, 4) AS r2_dollars, round_even(avg(error), 4) AS mape, round_even(median(error), 4) AS mdape
FROM (
    SELECT *,
        CASE WHEN y <= 5e5 THEN 1 WHEN y <= 1e6 THEN 2 WHEN y <= 2e6 THEN 3 WHEN y <= 5e6 THEN 4 ELSE 5 END AS band_no
    FROM served
)
GROUP BY band_no"""

METRICS_BY_PREFIX_AND_MONTH = f"""{WITH_ESTIMATES}
SELECT left(postal_code, 3) AS zip_prefix, batch_month, count(*) AS row_count, {R2_DOLLARS} AS r2_dollars,
    avg(error) AS mape, median(error) AS mdape
FROM served WHERE postal_code IS NOT NULL GROUP BY ALL"""

ACTUAL_AND_PREDICTED_HISTOGRAMS = (
    f"{WITH_ESTIMATES} SELECT * FROM ({histogram_sql('both_series', 50)})"
)

ACTUAL_AND_PREDICTED_DENSITY_CURVES = (
    f"{WITH_ESTIMATES} SELECT * FROM ({density_curve_sql('both_series', 50)})"
)
