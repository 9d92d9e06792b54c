"""Size thresholds for choosing between a simple plan and a scalable fallback. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for this session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# A lookup table is broadcast only if it fits both limits; otherwise it is materialized and uses a shuffle join.
BROADCAST_ROWS = ConfigurableLimit("spark.dwellmark.broadcastRows", 100_000)
BROADCAST_BYTES = ConfigurableLimit("spark.dwellmark.broadcastBytes", 16 * 1024 * 1024)

# Maximum number of values a task may hold to compute an exact quantile.
QUANTILE_VALUES = ConfigurableLimit("spark.dwellmark.quantileValues", 250_000)

# Maximum number of points per task for a brute-force nearest-neighbour search; larger sets are pruned with a grid.
NEAREST_POINTS = ConfigurableLimit("spark.dwellmark.nearestPoints", 4_096)

# Maximum number of a saved model's splits to send to tasks at once.
MODEL_SPLITS = ConfigurableLimit("spark.dwellmark.modelSplits", 200_000)
