"""DuckDB SQL equivalents of the feature jobs. Each stage queries a table that has a `split` column."""

from dwellmark import presets
from dwellmark.plans.cleaning_sql import IN_STATE, WITH_SALES, format_columns
from dwellmark.plans.profiling_sql import unpivot_sql
from dwellmark.plans.trends_sql import WITH_GROWTH

TRAIN_FILTER = "FILTER (split = 'train')"
LEVELS_FINAL = """CASE WHEN levels LIKE '%ThreeOrMore%' THEN 'ThreeOrMore' WHEN levels LIKE '%Two%' THEN 'Two'
    WHEN levels LIKE '%One%' THEN 'One' WHEN levels LIKE '%MultiSplit%' THEN 'MultiSplit'
    WHEN levels IS NOT NULL THEN 'Other' END"""


def distance_km(latitude: str, longitude: str) -> str:
    """Return SQL for the great-circle distance from a row's `latitude` and `longitude` columns to the given point."""
    return f"""2 * 6371 * asin(least(1, sqrt(pow(sin(radians({latitude} - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians({latitude})) * pow(sin(radians({longitude} - longitude) / 2), 2))))"""


HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"
COAST_DISTANCES = f"""CASE WHEN {HAS_VALID_COORDINATES} THEN [{distance_km("34.0100", "-118.4960")},
    {distance_km("37.8199", "-122.4786")}, {distance_km("32.7157", "-117.1611")},
    {distance_km("36.6002", "-121.8947")}, {distance_km("40.8021", "-124.1637")}] END"""


def impute_medians_sql(table: str) -> str:
    """Return a query that imputes missing numeric values in `table` with training medians."""
    impute_template = f"""coalesce({{0}},
        median({{0}}) FILTER (split = 'train' AND zip_prefix NOTNULL) OVER (PARTITION BY zip_prefix),
        median({{0}}) {TRAIN_FILTER} OVER ()) AS {{0}}"""
    return f"SELECT * REPLACE ({format_columns(impute_template, presets.MEDIAN_IMPUTED)}) FROM {table}"


def modes(table: str) -> str:
    """Return a query for each column's training mode, both per ZIP prefix and globally (flagged by `is_global`)."""
    return f"""
    SELECT grouping(zip_prefix) = 1 AS is_global, zip_prefix, column_name, value
    FROM {unpivot_sql(table, presets.MODE_IMPUTED, "VARCHAR", keep="split, zip_prefix")}
    WHERE split = 'train' AND value IS NOT NULL GROUP BY column_name, value, ROLLUP (zip_prefix)
    QUALIFY row_number() OVER (
        PARTITION BY grouping(zip_prefix), zip_prefix, column_name ORDER BY count(*) DESC, value
    ) = 1"""


def impute_modes_sql(table: str) -> str:
    """Return a query that imputes missing categorical values in `table` with training modes."""
    impute_template = (
        "coalesce({0}, cast_to_type(coalesce(own['{0}'], overall['{0}']), {0})) AS {0}"
    )
    return f"""
    WITH maps AS (
        SELECT is_global, zip_prefix, map(list(column_name), list(value)) AS own FROM ({modes(table)}) GROUP BY ALL
    )
    SELECT * EXCLUDE (own, overall) REPLACE ({format_columns(impute_template, presets.MODE_IMPUTED)})
    FROM (SELECT *, (SELECT own FROM maps WHERE is_global) AS overall FROM {table})
    LEFT JOIN (SELECT zip_prefix, own FROM maps WHERE NOT is_global) USING (zip_prefix)"""


TARGET_MEANS = format_columns(
    f"""coalesce(avg(close_price) FILTER (split = 'train' AND {{0}} NOTNULL) OVER (PARTITION BY {{0}}),
        avg(close_price) {TRAIN_FILTER} OVER ()) AS {{0}}_target_mean""",
    presets.TARGET_ENCODED,
)
STANDARD_SCORES = format_columns(
    f"""({{0}} - avg({{0}}) {TRAIN_FILTER} OVER ())
        / coalesce(nullif(stddev_pop({{0}}) {TRAIN_FILTER} OVER (), 0), 1) AS {{0}}_std""",
    presets.STANDARDIZED,
)

WITH_PREPARED = f"""{WITH_GROWTH},
with_numbers AS ({impute_medians_sql("cleaned")}),
filled AS ({impute_modes_sql("with_numbers")}),
filled_train AS (SELECT * FROM filled WHERE split = 'train'),
zip_features AS (
    SELECT DISTINCT zip_prefix, 'zip_prefix_' || zip_prefix AS zip_feature
    FROM filled_train ORDER BY zip_prefix OFFSET 1
),
encoded AS (
    SELECT * REPLACE ({format_columns("{0}::INT AS {0}", presets.FLAG_COLUMNS)}), {TARGET_MEANS}, {STANDARD_SCORES},
        2026 - year_built AS age, list_min({COAST_DISTANCES}) AS dist_to_coast_km, {LEVELS_FINAL} AS levels_final,
        if(levels_final = 'One', 1, 0) AS levels_final_one, if(levels_final = 'Two', 1, 0) AS levels_final_two,
        if(levels_final = 'ThreeOrMore', 1, 0) AS levels_final_three_or_more, if(stories = 2, 1, 0) AS stories_2_0,
        if(association_fee_frequency = 'Monthly', 1, 0) AS association_fee_frequency_monthly,
        if(association_fee_frequency = 'Quarterly', 1, 0) AS association_fee_frequency_quarterly,
        if(association_fee_frequency = 'SemiAnnually', 1, 0) AS association_fee_frequency_semi_annually
    FROM filled
),
prepared AS (
    SELECT row_id, split, close_price, log_close_price, {format_columns("{0}", presets.NAMED_FEATURES)},
        zip_feature, zip_growth_rate
    FROM encoded LEFT JOIN zip_features USING (zip_prefix) LEFT JOIN growth_rates USING (zip_prefix)
)"""

PREPARE_FEATURES = f"{WITH_PREPARED} SELECT * FROM prepared"

EXPORT_PREPARED_CSV = f"""{WITH_PREPARED}
SELECT *, (SELECT count(*)::INT FROM zip_features) AS zip_column_count FROM prepared"""

STORE_FITTED_STATE = f"""{WITH_PREPARED},
scaled AS {unpivot_sql("filled_train", presets.STANDARDIZED, "DOUBLE")}
SELECT 'median' AS kind, column_name, zip_prefix IS NULL AS is_global, coalesce(zip_prefix, '') AS group_key,
    median(value) AS number_value, NULL::VARCHAR AS text_value
FROM {unpivot_sql("cleaned", presets.MEDIAN_IMPUTED, "DOUBLE", keep="split, zip_prefix")}
WHERE split = 'train' AND value IS NOT NULL GROUP BY column_name, ROLLUP (zip_prefix)
UNION ALL SELECT 'mode', column_name, is_global, coalesce(zip_prefix, ''), NULL, value FROM ({modes("cleaned")})
UNION ALL SELECT 'target_mean', column_name, value IS NULL, coalesce(value, ''), avg(close_price), NULL
    FROM {unpivot_sql("filled_train", presets.TARGET_ENCODED, "VARCHAR", keep="close_price")}
    GROUP BY column_name, ROLLUP (value)
UNION ALL SELECT 'mean', column_name, true, '', avg(value), NULL FROM scaled GROUP BY column_name
UNION ALL SELECT 'scale', column_name, true, '', coalesce(nullif(stddev_pop(value), 0), 1), NULL
    FROM scaled GROUP BY column_name
UNION ALL SELECT DISTINCT 'growth', 'close_price', false, zip_prefix, zip_growth_rate, NULL
    FROM filled_train LEFT JOIN growth_rates USING (zip_prefix)"""

FEATURE_HEALTH_CHECK = f"""{WITH_PREPARED}
SELECT split, column_name, count(*) - count(value) AS null_count,
    if(abs(avg(value)) < 1e-9, 0, avg(value)) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM {unpivot_sql("prepared", ["close_price", "log_close_price", *presets.NAMED_FEATURES, "zip_growth_rate"], "DOUBLE")}
GROUP BY ALL"""

IMPUTATION_FALLBACK_AUDIT = f"""{WITH_SALES},
gaps AS (
    SELECT *, zip_prefix IS NULL OR count(value) OVER (PARTITION BY zip_prefix, column_name) = 0 AS unfillable
    FROM {unpivot_sql("sales", presets.MEDIAN_IMPUTED, "DOUBLE", keep="split, zip_prefix")} WHERE split = 'train'
)
SELECT column_name, count(*) - count(value) AS null_count,
    count(*) FILTER (value ISNULL AND unfillable) AS fallback_count,
    if(null_count = 0, 0, 100 * fallback_count / null_count) AS fallback_pct
FROM gaps GROUP BY column_name"""

IMPUTE_NUMERIC_BY_PREFIX = f"""{WITH_SALES}
SELECT row_id, split, {format_columns("{0}", presets.MEDIAN_IMPUTED)} FROM ({impute_medians_sql("sales")})"""

IMPUTE_CATEGORIES_BY_PREFIX = f"""{WITH_SALES}
SELECT row_id, split, {format_columns("{0}", presets.MODE_IMPUTED)} FROM ({impute_modes_sql("sales")})"""

TARGET_ENCODE_CATEGORIES = (
    f"{WITH_SALES} SELECT row_id, split, {TARGET_MEANS} FROM sales"
)

STANDARDIZE_SIZES = f"{WITH_SALES} SELECT row_id, split, {STANDARD_SCORES} FROM sales"


def indicators(column: str) -> str:
    """Return SQL that one-hot encodes `column` of the `labelled` table as a list of indicators."""
    categories_sql = f"(SELECT list(DISTINCT {column} ORDER BY {column}) {TRAIN_FILTER} FROM labelled WHERE {column} NOTNULL)"
    return f"[if(category = {column}, 1, 0) FOR category IN coalesce({categories_sql}, [])[2:]]"


ONE_HOT_SMALL_CATEGORIES = f"""{WITH_SALES},
labelled AS (
    SELECT *, {LEVELS_FINAL} AS levels_final, coalesce(stories::VARCHAR, 'Missing') AS stories_label FROM sales
)
SELECT row_id, split, levels_final, stories_label, {indicators("levels_final")} AS levels_indicators,
    {indicators("association_fee_frequency")} AS frequency_indicators,
    {indicators("stories_label")} AS stories_indicators
FROM labelled"""

ONE_HOT_ZIP_PREFIX = f"""{WITH_SALES},
labelled AS (SELECT * REPLACE (CASE WHEN {IN_STATE} THEN zip_prefix END AS zip_prefix) FROM sales)
SELECT row_id, split, zip_prefix, count(zip_prefix) {TRAIN_FILTER} OVER (PARTITION BY zip_prefix) > 0 AS seen_in_train,
    {indicators("zip_prefix")} AS indicators
FROM labelled"""

COAST_DISTANCE = f"""{WITH_SALES}
SELECT row_id, list_min(distances) AS dist_to_coast_km, list_position(distances, dist_to_coast_km) AS anchor_no
FROM (SELECT row_id, {COAST_DISTANCES} AS distances FROM sales)"""

NEAREST_SHORE_POINT = f"""{WITH_SALES},
shore AS (SELECT list((point_id, latitude, longitude)) AS points FROM shore_points),
matched AS (
    SELECT row_id, CASE WHEN {HAS_VALID_COORDINATES} THEN list_min(
        [{{'distance_km': {distance_km("point[2]", "point[3]")}, 'point_id': point[1]}} FOR point IN (FROM shore)]
    ) END AS nearest
    FROM sales
)
SELECT row_id, nearest.point_id, nearest.distance_km FROM matched"""
