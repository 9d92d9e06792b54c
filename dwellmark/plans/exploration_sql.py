"""DuckDB reference queries for the exploration jobs."""

from dwellmark import presets
from dwellmark.plans.cleaning_sql import SPARSE_COLUMN_REPORT, WITH_CLEANED
from dwellmark.plans.profiling_sql import unpivot_sql


def histogram_sql(table: str, bins: int) -> str:
    """Build a query for the histogram of `value` per `series` in `table`."""
    return f"""
    WITH scales AS (
        SELECT series, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
            max(value) + if(min(value) = max(value), 0.5, 0) AS high
        FROM {table} GROUP BY series
    ),
    bins AS (SELECT *, unnest(range(1, {bins} + 1))::INT AS bin_no FROM scales),
    binned AS (
        SELECT series, value, least({bins}, 1 + floor({bins} * (value - low) / (high - low))) AS bin_no
        FROM {table} JOIN scales USING (series)
    )
    SELECT series, bins.bin_no, low + (bins.bin_no - 1) * (high - low) / {bins} AS bin_start,
        low + bins.bin_no * (high - low) / {bins} AS bin_end, count(value) AS row_count
    FROM bins LEFT JOIN binned USING (series, bin_no) GROUP BY ALL"""


def density_curve_sql(table: str, bins: int) -> str:
    """Build a query for the kernel density estimate of `value` at 200 points per `series` in `table`."""
    return f"""
    WITH scales AS (
        SELECT series, min(value) AS low, max(value) - min(value) AS span, count(*) AS n,
            stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
        FROM {table} GROUP BY series HAVING span > 0
    ),
    points AS (
        SELECT *, low + span * (point_no - 1) / 199 AS price
        FROM (SELECT *, unnest(range(1, 201))::INT AS point_no FROM scales)
    ),
    curve AS (
        SELECT series, point_no, price, n * span / {bins} AS scale,
            avg(exp(-pow((price - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS estimate
        FROM points JOIN {table} USING (series) GROUP BY ALL
    )
    SELECT series, point_no, price, if(estimate < 1e-20, 0, estimate) AS density, density * scale AS scaled_count
    FROM curve"""


PRICES = "(SELECT 'price' AS series, close_price AS value FROM explored)"

PRICE_HISTOGRAM = (
    f"{WITH_CLEANED} SELECT * EXCLUDE series FROM ({histogram_sql(PRICES, 60)})"
)

PRICE_DENSITY_CURVE = (
    f"{WITH_CLEANED} SELECT * EXCLUDE series FROM ({density_curve_sql(PRICES, 60)})"
)

CORRELATION_MATRIX = f"""{WITH_CLEANED},
numbers AS {unpivot_sql("explored", presets.NUMERIC_COLUMNS, "DOUBLE", keep="row_id")}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pair_count,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value NOTNULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value NOTNULL) > 1
        THEN corr(a.value, b.value) END AS correlation
FROM numbers a JOIN numbers b USING (row_id) GROUP BY ALL"""

PRICE_CORRELATIONS = f"""
SELECT column_a AS column_name, round_even(matrix.correlation, 3) AS correlation,
    row_number() OVER (ORDER BY matrix.correlation DESC NULLS LAST, column_a)::INT AS correlation_rank
FROM ({CORRELATION_MATRIX}) matrix WHERE column_b = 'close_price' AND column_a <> 'close_price'"""

# Compute the chi-square tail by numerical integration (Simpson's rule) over the square root of the statistic.
CATEGORY_PRICE_TESTS = f"""{WITH_CLEANED},
tested AS (
    SELECT * FROM {unpivot_sql("explored", presets.CATEGORY_COLUMNS, "VARCHAR", keep="close_price")}
    QUALIFY count(value) OVER (PARTITION BY column_name, value) >= 10
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, close_price) AS ties,
        rank() OVER (PARTITION BY column_name ORDER BY close_price) + (ties - 1) / 2 AS mid_rank
    FROM tested
),
rank_sums AS (
    SELECT column_name, value, count(*) AS size, sum(mid_rank) AS rank_sum, sum(ties * ties - 1) AS tie_term
    FROM ranked GROUP BY ALL
),
tests AS (
    SELECT column_name, count(*) AS group_count, sum(size)::BIGINT AS row_count,
        (12 / (row_count * (row_count + 1)) * sum(rank_sum * rank_sum / size) - 3 * (row_count + 1))
            / nullif(1 - sum(tie_term) / nullif(pow(row_count, 3) - row_count, 0), 0) AS h_statistic
    FROM rank_sums GROUP BY column_name HAVING group_count > 1
),
integrand AS (
    SELECT *, (group_count - 1) / 2 AS shape, sqrt(abs(h_statistic)) + step / 2000 + 1e-300 AS x,
        if(step = 0, 1, 2 + 2 * (step % 2)) / 6000 AS weight
    FROM (SELECT *, unnest(range(200000)) AS step FROM tests)
),
tails AS (
    SELECT column_name, group_count, row_count, h_statistic,
        sum(weight * exp((2 * shape - 1) * ln(x) - x * x / 2 - (shape - 1) * ln(2) - lgamma(shape))) AS tail
    FROM integrand GROUP BY ALL
)
SELECT * EXCLUDE tail, if(tail < 1e-300, 0, tail) AS p_value,
    CASE WHEN tail < 0.05 THEN 'significant' WHEN tail < 0.1 THEN 'marginal' WHEN tail >= 0.1 THEN 'none' END AS verdict
FROM tails"""

EXPLORE_TRAINING_SET = f"""{WITH_CLEANED}
SELECT 'price_summary' AS report, unnest(['count', 'mean', 'std', 'min', 'p25', 'median', 'p75', 'max']) AS item,
    unnest([count(close_price), avg(close_price), stddev_samp(close_price), min(close_price),
        quantile_cont(close_price, 0.25), median(close_price), quantile_cont(close_price, 0.75), max(close_price)]
    ) AS figure
FROM explored
UNION ALL SELECT 'missing_pct', column_name, missing_pct FROM ({SPARSE_COLUMN_REPORT})
UNION ALL SELECT 'price_correlation', column_name, correlation FROM ({PRICE_CORRELATIONS})
UNION ALL SELECT 'kruskal_h', column_name, h_statistic FROM ({CATEGORY_PRICE_TESTS})
UNION ALL SELECT 'price_histogram', bin_no::VARCHAR, row_count FROM ({PRICE_HISTOGRAM})"""
