"""DuckDB SQL equivalents of the pricing jobs."""

from dwellmark import presets
from dwellmark.plans.cleaning_sql import NAN_TO_NULL, format_columns
from dwellmark.plans.features_sql import WITH_PREPARED
from dwellmark.plans.pricing import REQUEST_FEATURE_COLUMNS
from dwellmark.plans.profiling_sql import unpivot_sql

FLOAT_INPUTS = (
    "living_area",
    "bathrooms_total_integer",
    "lot_size_square_feet",
    "association_fee",
)
FLAG_INPUTS = ("new_construction_yn", "pool_private_yn", "view_yn", "fireplace_yn")
CATEGORICAL_INPUTS = ("high_school_district", "flooring", "zip_prefix")
NON_REQUEST_FEATURE_COLUMNS = [
    name for name in presets.NAMED_FEATURES if name not in REQUEST_FEATURE_COLUMNS
]

UNKNOWN_CHOICE = "if({0} IN (SELECT allowed_value FROM vocabulary WHERE column_name = '{0}'), NULL, '{0}')"
STANDARD_SCORE = """({0} - (SELECT avg({0}) FROM filled_train))
    / (SELECT coalesce(nullif(stddev_pop({0}), 0), 1) FROM filled_train) AS {0}_std"""
TARGET_MEAN = """if({0} = 'Not specified', (SELECT avg(close_price) FROM filled_train),
    (SELECT avg(close_price) FROM filled_train WHERE filled_train.{0} = validated.{0})) AS {0}_target_mean"""

WITH_REQUESTS = f"""{WITH_PREPARED},
vocabulary AS (
    SELECT DISTINCT column_name, value AS allowed_value,
        dense_rank() OVER (PARTITION BY column_name ORDER BY value)::INT AS list_position
    FROM {unpivot_sql("cleaned", CATEGORICAL_INPUTS, "VARCHAR")} WHERE split = 'train' AND value <> 'Not specified'
    UNION ALL SELECT unnest([{format_columns("'{0}'", CATEGORICAL_INPUTS)}]), 'Not specified', 0
),
inputs AS (
    SELECT DISTINCT request_id, coalesce(living_area, 2000) AS living_area,
        coalesce(bedrooms_total, 3) AS bedrooms_total,
        coalesce(bathrooms_total_integer, 2) AS bathrooms_total_integer,
        coalesce(lot_size_square_feet, 7000) AS lot_size_square_feet, coalesce(age, 50) AS age,
        coalesce(garage_spaces, 2) AS garage_spaces,
        coalesce(association_fee, 0) AS association_fee,
        {format_columns("coalesce({0}, false) AS {0}", FLAG_INPUTS)}, {format_columns("coalesce({0}, 'Not specified') AS {0}", CATEGORICAL_INPUTS)}
    FROM (SELECT * REPLACE ({format_columns(NAN_TO_NULL, FLOAT_INPUTS)}) FROM price_requests)
),
checked AS (
    SELECT *, coalesce(list_string_agg(list_sort([
        if(living_area BETWEEN 500 AND 15000, NULL, 'living_area'),
        if(bedrooms_total BETWEEN 1 AND 10, NULL, 'bedrooms_total'),
        if(bathrooms_total_integer BETWEEN 1 AND 10, NULL, 'bathrooms_total_integer'),
        if(lot_size_square_feet BETWEEN 1000 AND 1000000, NULL, 'lot_size_square_feet'),
        if(age BETWEEN 0 AND 250, NULL, 'age'),
        if(garage_spaces BETWEEN 0 AND 10, NULL, 'garage_spaces'),
        if(association_fee BETWEEN 0 AND 10000, NULL, 'association_fee'),
        {format_columns(UNKNOWN_CHOICE, CATEGORICAL_INPUTS)}
    ])), '') AS failed_fields
    FROM inputs
),
validated AS (
    SELECT request_id, failed_fields = '' AS is_valid, failed_fields, * EXCLUDE (request_id, failed_fields) FROM checked
),
encoded_requests AS (
    SELECT request_id, {format_columns(STANDARD_SCORE, presets.STANDARDIZED)}, {format_columns(TARGET_MEAN, presets.TARGET_ENCODED)},
        {format_columns("{0}::DOUBLE AS {0}", ["bedrooms_total", "bathrooms_total_integer", "age", "garage_spaces"])},
        {format_columns("{0}::INT AS {0}", FLAG_INPUTS)}, zip_feature
    FROM validated LEFT JOIN zip_features USING (zip_prefix) WHERE is_valid
)"""


def tree_traversal_sql(table: str, key: str, features: tuple[str, ...]) -> str:
    """Build CTEs that score `table` with the stored model. The last, `estimates`, has one `log_estimate` per `key`."""
    return f"""
feature_values AS MATERIALIZED (
    SELECT * FROM {unpivot_sql(table, features, "DOUBLE", keep=key)} UNION ALL SELECT {key}, zip_feature, 1 FROM {table}
),
splits AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(threshold, 1) - 1 AS node, unnest(split_feature) AS column_name,
        unnest(threshold) AS threshold, unnest(left_child) AS left_child, unnest(right_child) AS right_child
    FROM model_trees
),
walk AS (
    SELECT {key}, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node FROM {table}
    UNION ALL
    SELECT {key}, tree_id, if(coalesce(value, 0) <= threshold, left_child, right_child)
    FROM walk JOIN splits USING (tree_id, node) LEFT JOIN feature_values USING ({key}, column_name)
),
estimates AS (
    SELECT {key}, sum(leaf_value[-node] ORDER BY tree_id) AS log_estimate
    FROM walk JOIN model_trees USING (tree_id) WHERE node < 0 GROUP BY {key}
)"""


REQUEST_VOCABULARY = f"{WITH_REQUESTS} SELECT * FROM vocabulary"

VALIDATE_REQUESTS = f"{WITH_REQUESTS} SELECT * FROM validated"

REQUEST_FEATURES = f"{WITH_REQUESTS} SELECT * FROM encoded_requests"

SCORE_REQUESTS = f"""{WITH_REQUESTS}, {tree_traversal_sql("encoded_requests", "request_id", REQUEST_FEATURE_COLUMNS)}
SELECT request_id, is_valid, failed_fields, log_estimate, round(exp(log_estimate) - 1) AS estimated_price
FROM validated LEFT JOIN estimates USING (request_id)"""

SCORE_REQUESTS_MEDIAN_FILL = f"""{WITH_REQUESTS},
completed AS (
    SELECT *, {format_columns("(SELECT median({0}::DOUBLE) FROM prepared WHERE split = 'train') AS {0}", NON_REQUEST_FEATURE_COLUMNS)}
    FROM encoded_requests
), {tree_traversal_sql("completed", "request_id", presets.NAMED_FEATURES)}
SELECT request_id, log_estimate, round(exp(log_estimate) - 1) AS estimated_price FROM estimates"""

REVALUE_SOLD_HOMES = f"""{WITH_PREPARED}, {tree_traversal_sql("prepared", "row_id", presets.NAMED_FEATURES)}
SELECT row_id, split, close_price, log_estimate, exp(log_estimate) - 1 AS estimated_price,
    CASE WHEN close_price > 0 THEN 100 * abs(estimated_price - close_price) / close_price END AS error_pct
FROM prepared JOIN estimates USING (row_id)"""
