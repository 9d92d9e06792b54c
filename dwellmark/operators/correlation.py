"""Pearson correlations over pairwise-complete observations."""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.functions.sql_text import quoted
from dwellmark.operators.columns import create_local_df

# Ordered column pair -> (complete row count, coefficient). The coefficient is None if either side is constant in those rows.
Correlations = Mapping[tuple[str, str], tuple[int, float | None]]


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> Correlations:
    """Compute the correlation of every pair of columns in a single pass.

    Matrix products with the non-null mask give each pair's centred sums within a batch. Only these partial aggregates
    are shuffled, then merged with a correction for the differences between batch means.
    """
    moment_columns = [
        "pair",
        "n",
        "mean_x",
        "mean_y",
        "squares",
        "products",
        "least",
        "greatest",
    ]

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_present = ~np.isnan(values)
            # Shift each column by one of its own values to avoid losing precision when the mean is large.
            offsets = np.nan_to_num(
                values[np.arange(len(values)), is_present.argmax(axis=1)]
            )[:, None]
            shifted = np.where(is_present, values - offsets, 0)
            mask = is_present.astype(float)
            counts, sums = mask @ mask.T, shifted @ mask.T
            means = sums / np.maximum(counts, 1)
            sum_squares = shifted**2 @ mask.T - sums * means
            sum_products = shifted @ shifted.T - sums * means.T
            min_values, max_values = (
                np.column_stack(
                    [
                        ufunc.reduce(values, axis=1, where=column_mask, initial=np.nan)
                        for column_mask in is_present
                    ]
                )
                for ufunc in (np.fmin, np.fmax)
            )
            pair_indices = np.flatnonzero(counts)
            matrices = (
                counts,
                offsets + means,
                (offsets + means).T,
                sum_squares,
                sum_products,
                min_values,
                max_values,
            )
            yield pa.record_batch(
                [pair_indices, *(matrix.flat[pair_indices] for matrix in matrices)],
                names=moment_columns,
            )

    numeric_df = df.selectExpr(
        *(
            f"double({quoted(name)}) AS value_{index}"
            for index, name in enumerate(columns)
        )
    )
    moments_df = numeric_df.mapInArrow(
        compute_batch_moments,
        ", ".join(["pair long", *(f"{name} double" for name in moment_columns[1:])]),
    )
    mean_delta_sql = "mean_{0} - sum(n * mean_{0}) OVER (PARTITION BY pair) / sum(n) OVER (PARTITION BY pair) AS gap_{0}"
    agg_exprs = (
        "bigint(sum(n))",
        "sum(squares + n * gap_x * gap_x)",
        "sum(products + n * gap_x * gap_y)",
    )
    by_pair = moments_df.selectExpr(
        "*", mean_delta_sql.format("x"), mean_delta_sql.format("y")
    ).groupBy("pair")
    pooled_df = by_pair.agg(*map(F.expr, agg_exprs), F.min("least") < F.max("greatest"))
    pairs = list(product(columns, repeat=2))
    stats_by_pair = {pairs[row[0]]: row[1:] for row in pooled_df.collect()}

    correlations = dict.fromkeys(pairs, (0, None))
    for (a, b), (count, sum_squares_a, _, a_varies) in stats_by_pair.items():
        _, sum_squares_b, _, b_varies = stats_by_pair[b, a]
        coefficient = None
        if a_varies and b_varies and min(sum_squares_a, sum_squares_b) > 0:
            ratio = stats_by_pair[min(a, b), max(a, b)][2] / (
                math.sqrt(sum_squares_a) * math.sqrt(sum_squares_b)
            )
            coefficient = 1.0 if a == b else max(-1.0, min(1.0, ratio))
        correlations[a, b] = count, coefficient
    return correlations


def build_correlation_matrix(
    spark: SparkSession, correlations: Correlations
) -> DataFrame:
    """Return the full correlation matrix with one row per ordered pair of columns."""
    schema = "column_a string, column_b string, pair_count long, correlation double"
    return create_local_df(
        spark, [(*pair, *result) for pair, result in correlations.items()], schema
    )


def rank_target_correlations(
    spark: SparkSession, correlations: Correlations, target: str
) -> DataFrame:
    """Rank the other columns by descending correlation with `target`, with undefined correlations last."""
    coefficients = {
        name: result[1]
        for (name, other), result in correlations.items()
        if other == target != name
    }
    ranked_columns = sorted(
        coefficients,
        key=lambda name: (coefficients[name] is None, -(coefficients[name] or 0), name),
    )
    return create_local_df(
        spark,
        [
            (name, coefficients[name], rank)
            for rank, name in enumerate(ranked_columns, start=1)
        ],
        "column_name string, correlation double, correlation_rank int",
    )
