"""DuckDB SQL equivalents of the final output of the exact streaming aggregations."""

from dwellmark.plans.cleaning_sql import WITH_SALES
from dwellmark.plans.evaluation_sql import R2_DOLLARS, R2_LOG, WITH_ESTIMATES

STREAM_FIRST_LISTINGS = f"""{WITH_SALES}
SELECT listing_id, row_id, batch_month, close_date, close_price, count(*) OVER (PARTITION BY listing_id) AS occurrences
FROM sales QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY batch_month, row_id) = 1"""

STREAM_MODEL_ERRORS = f"""{WITH_ESTIMATES}
SELECT batch_month, model, count(*) AS row_count, {R2_DOLLARS} AS r2_dollars, {R2_LOG} AS r2_log, avg(error) AS mape
FROM judged WHERE model NOT LIKE 'blend%' GROUP BY ALL"""
