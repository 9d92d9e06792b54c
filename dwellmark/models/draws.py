"""Reproduce the seeded row and feature sampling of `boosting.boost` with MLlib's random number generators.

Row sampling depends on each row's partition and position, so the input must be materialized.
"""

import json
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.models.binned import Bins, compute_cut_points, quantile_sample_size

RNG_CLASS_NAME = "org.apache.spark.util.random.XORShiftRandom"


def row_lot(seed: int) -> Column:
    """Return a uniform random value in [0, 1) per row. A tree trains on rows whose value is below its `row_share`."""
    return F.rand(seed + 1)


def drawn_bins(rows: DataFrame, row_count: int, split_bins: int, seed: int) -> Bins:
    """Compute a tree's bins from a seeded sample of `values`. `row_count` is the number of rows before sampling."""
    spark = rows.sparkSession
    values_df = rows.select("values")
    fraction = min(quantile_sample_size(split_bins) / row_count, 1.0)
    if fraction < 1:
        sample_rdd = values_df._jdf.javaRDD().sample(
            False, fraction, getattr(spark._jvm, RNG_CLASS_NAME)(seed).nextInt()
        )
        values_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, values_df._jdf.schema()),
            spark,
        )
    return Bins(compute_cut_points(values_df, split_bins, fraction * row_count))


def drawn_features(
    spark: SparkSession, feature_count: int, share: float, seed: int
) -> Iterator[tuple[int, ...]]:
    """Yield the candidate feature indices for each successive node, chosen by reservoir sampling."""
    subset_size = math.ceil(share * feature_count)
    if subset_size == feature_count:
        yield from repeat(tuple(range(feature_count)))
    seed_rng = spark._jvm.java.util.Random(seed)
    while True:
        for node_seed in _java_stream_to_list(seed_rng.longs(256)):
            reservoir = list(range(subset_size))
            for feature_idx, random_value in zip(
                range(subset_size, feature_count),
                _lots(spark._jvm, node_seed, feature_count),
            ):
                if (slot := int(random_value * (feature_idx + 1))) < subset_size:
                    reservoir[slot] = feature_idx
            yield tuple(reservoir)


@lru_cache(maxsize=8192)
def _lots(jvm: JVMView, seed: int, count: int) -> list[float]:
    return _java_stream_to_list(getattr(jvm, RNG_CLASS_NAME)(seed).doubles(count))


def _java_stream_to_list(stream: JavaObject) -> list:
    """Convert a numeric Java stream to a list, transferring it as one string to avoid a Py4J call per element."""
    return json.loads(stream.boxed().toList().toString())
