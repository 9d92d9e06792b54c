"""Kruskal-Wallis test (Kruskal and Wallis, 1952) for differences in a numeric target across categories."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.conditions import has_number
from dwellmark.functions.text import category_label
from dwellmark.operators.columns import create_local_df, unpivot, unpivot_categorical
from dwellmark.operators.lookups import LookupTable
from dwellmark.operators.ranking import compute_mid_ranks

# Exclusive p-value thresholds for labelling a difference significant or marginal.
SIGNIFICANCE_LEVELS = {"significant": 0.05, "marginal": 0.10}
MIN_P_VALUE = 1e-300

GROUP = ("column_name", "category")


def kruskal_wallis(
    df: DataFrame, columns: Sequence[str], target: str, min_group_rows: int = 10
) -> DataFrame:
    """Run the test for all `columns` at once, returning one row per column that exists and has at least two groups.

    Null categories and groups smaller than `min_group_rows` are excluded before ranking. `df` is scanned three times.
    """
    columns = [name for name in columns if name in df.columns]
    ranked_df = _get_category_ranks(
        df.where(has_number(target)), columns, target, min_group_rows
    )

    # H is (n - 1) times the between-group share of the rank variance. Twelve times the total sum of squares equals the
    # sum of n^2 - t^2 over rows, with t the tie count. This is the standard tie correction without numerical cancellation.
    n = F.col("size").cast("double")
    tie_count = F.col("tie_count").cast("double")
    group_rows = F.col("group_rows")
    group_stats_df = ranked_df.groupBy(*GROUP).agg(
        F.count("category").alias("group_rows"),
        F.sum(F.col("mid_rank") - (n + 1) / 2).alias("rank_excess"),
        F.sum(n * n - tie_count * tie_count).alias("spread"),
    )
    between_group_ratio = F.try_divide(
        12 * F.sum(F.pow("rank_excess", 2) / group_rows), F.sum("spread")
    )
    stats_df = (
        group_stats_df.where(group_rows >= min_group_rows)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("group_count"),
            F.sum(group_rows).alias("row_count"),
            ((F.sum(group_rows) - 1) * between_group_ratio).alias("h_statistic"),
        )
        .where("group_count > 1")
    )
    results = [
        (*row, *_evaluate_significance(row.h_statistic, row.group_count - 1))
        for row in sorted(stats_df.collect())
    ]
    return create_local_df(
        df.sparkSession,
        results,
        f"{stats_df.schema.toDDL()}, p_value double, verdict string",
    )


def _get_category_ranks(
    df: DataFrame, columns: Sequence[str], target: str, min_group_rows: int
) -> DataFrame:
    """Return the `category` and target mid-rank per row and column, ranked over groups that meet `min_group_rows`."""
    categories_df = unpivot_categorical(df, columns, keep=[target]).dropna(
        subset=["category"]
    )
    large_groups = LookupTable.of(
        categories_df.groupBy(*GROUP)
        .count()
        .where(F.col("count") >= min_group_rows)
        .select(*GROUP)
    )
    subsets = {
        f"_ranks_{i}": F.col("column_name") == name for i, name in enumerate(columns)
    }
    rank_lookup = compute_mid_ranks(
        large_groups.attach(categories_df, GROUP, "left_semi"), target, subsets
    )

    # Join the ranks before unpivoting so that each row is joined only once.
    rank_structs = {
        name: F.struct(
            category_label(F.col(name), df.schema[name].dataType).alias("category"),
            f"{subset}.*",
        )
        for name, subset in zip(columns, subsets)
    }
    return unpivot(rank_lookup.attach(df, [target], "inner"), rank_structs).select(
        "column_name", "value.*"
    )


def _evaluate_significance(
    h_statistic: float | None, degrees_of_freedom: int
) -> tuple[float | None, str | None]:
    if h_statistic is None:
        return None, None
    p_value = chi_square_tail(h_statistic, degrees_of_freedom)
    verdict = next(
        (
            label
            for label, threshold in SIGNIFICANCE_LEVELS.items()
            if p_value < threshold
        ),
        "none",
    )
    return (p_value if p_value >= MIN_P_VALUE else 0.0), verdict


def chi_square_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Return the chi-square upper-tail probability using its finite series (Abramowitz and Stegun 26.4.4-5)."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (i + degrees_of_freedom % 2 / 2 for i in range(degrees_of_freedom // 2))
    series = math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(
        1.0, series + (math.erfc(math.sqrt(half)) if degrees_of_freedom % 2 else 0.0)
    )
