"""Column standardization. Spark's `StandardScaler` requires vectors and uses the sample standard deviation."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.conditions import has_number
from dwellmark.functions.statistics import has_multiple_values
from dwellmark.operators.columns import nan_to_null


class StandardizerModel(Model):
    """Adds `<column>_std`, the z-score computed from the fitted mean and scale."""

    def __init__(
        self, means: Mapping[str, float | None], scales: Mapping[str, float | None]
    ):
        super().__init__()
        self.means, self.scales = means, scales

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                f"{name}_std": F.when(
                    has_number(name),
                    (F.col(name) - F.lit(mean)) / F.lit(self.scales[name]),
                )
                for name, mean in self.means.items()
            }
        )


class Standardizer(Estimator):
    """Computes each column's mean and population standard deviation. Constant columns get a scale of 1."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        def build_stat_expr(name: str, if_varying, if_constant):
            is_varying = has_multiple_values(F.col(name))
            return (
                F.when(is_varying, if_varying)
                .when(~is_varying, if_constant)
                .alias(name)
            )

        means = F.struct(
            *(build_stat_expr(name, F.avg(name), F.min(name)) for name in self.columns)
        )
        scales = F.struct(
            *(build_stat_expr(name, F.stddev_pop(name), 1.0) for name in self.columns)
        )
        stats_row = (
            nan_to_null(dataset.select(*self.columns)).agg(means, scales).first()
        )
        return StandardizerModel(*(values.asDict() for values in stats_row))
