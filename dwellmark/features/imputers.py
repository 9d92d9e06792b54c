"""Per-group imputation of missing values. Spark's `Imputer` supports neither grouping nor string columns."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.features.group_values import (
    IS_GLOBAL,
    GroupValueLookup,
    with_global_group,
)
from dwellmark.functions.statistics import mode_from_counts
from dwellmark.operators.columns import nan_to_null, unpivot_categorical
from dwellmark.operators.quantiles import median, summarize


class GroupImputerModel(Model):
    """Imputes missing values per group, using the global value if the group is null, unseen or had no values."""

    def __init__(self, values: GroupValueLookup):
        super().__init__()
        self.values = values

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.values.attach(nan_to_null(dataset), keep_present=True)


class GroupMedianImputer(Estimator):
    """Computes per-group and global medians of numeric `columns`. Medians are exact unless `accuracy` is set."""

    def __init__(self, columns: Sequence[str], group: str, accuracy: int | None = None):
        super().__init__()
        self.columns = columns
        self.group = group
        self.accuracy = accuracy

    def _fit(self, dataset: DataFrame) -> GroupImputerModel:
        df = with_global_group(dataset.select(self.group, *self.columns), self.group)
        aggregations = {name: median(name, self.accuracy) for name in self.columns}
        medians_df = summarize(df, [IS_GLOBAL, self.group], **aggregations)
        return GroupImputerModel(
            GroupValueLookup.of(medians_df, self.group, self.columns)
        )


class GroupModeImputer(Estimator):
    """Computes per-group and global modes of `columns`. Ties are broken by the smallest value."""

    def __init__(self, columns: Sequence[str], group: str):
        super().__init__()
        self.columns, self.group = columns, group

    def _fit(self, dataset: DataFrame) -> GroupImputerModel:
        categories_df = unpivot_categorical(
            dataset, self.columns, keep=[self.group]
        ).dropna(subset=["category"])
        counts_df = (
            with_global_group(
                categories_df.groupBy(self.group, "column_name", "category").count(),
                self.group,
            )
            .groupBy(IS_GLOBAL, self.group, "column_name", "category")
            .agg(F.sum("count").alias("count"))
        )

        def build_mode_expr(name: str):
            value = F.when(F.col("column_name") == name, F.col("category")).cast(
                dataset.schema[name].dataType
            )
            return mode_from_counts(value, F.col("count")).alias(name)

        modes_df = counts_df.groupBy(IS_GLOBAL, self.group).agg(
            *map(build_mode_expr, self.columns)
        )
        return GroupImputerModel(
            GroupValueLookup.of(modes_df, self.group, self.columns)
        )
