"""Target and one-hot encoders for categorical columns."""

import re
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.errors import UnusableDataError
from dwellmark.features.group_values import (
    GROUP_ROWS,
    IS_GLOBAL,
    GroupValueLookup,
    with_global_group,
)
from dwellmark.functions.sql_text import quoted, string_array_literal, text_literal
from dwellmark.operators.columns import (
    nan_to_null,
    unpivot_categorical,
    with_expressions,
)


class TargetMeanModel(Model):
    """Adds `<column>_target_mean`. Categories that are null, unseen or had no target values get the global mean."""

    def __init__(self, values: GroupValueLookup):
        super().__init__()
        self.values = values

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.values.attach(dataset)


class TargetMeanEncoder(Estimator):
    """Computes the mean of `target` per category of `column`. Intended for high-cardinality columns.

    There is no smoothing and each training row's own target is included, so target leakage makes cross-validation
    scores optimistic. The holdout month is not affected.
    """

    def __init__(self, column: str, target: str):
        super().__init__()
        self.column, self.target = column, target

    def _fit(self, dataset: DataFrame) -> TargetMeanModel:
        output_col = f"{self.column}_target_mean"
        df = with_global_group(
            nan_to_null(dataset.select(self.column, self.target)), self.column
        )
        agg_exprs = F.avg(self.target).alias(output_col), F.count("*").alias(GROUP_ROWS)
        means_df = df.groupBy(IS_GLOBAL, self.column).agg(*agg_exprs)
        return TargetMeanModel(GroupValueLookup.of(means_df, self.column, [output_col]))


def indicator_name(column: str, category: str) -> str:
    """Return a category's indicator column name, e.g. `levels_final_three_or_more` or `stories_2_0`."""
    suffix = re.sub(r"(?<=[a-z])(?=[A-Z])|\W", "_", category)
    return f"{column}_{suffix.lower()}"


class IndicatorModel(Model):
    """One-hot encodes the categories in `vocabularies`. Any other value, including null, is encoded as all zeros.

    The indicator columns depend only on the vocabularies, so they are the same for every input DataFrame.
    """

    def __init__(
        self,
        vocabularies: Mapping[str, Sequence[str]],
        baselines: Mapping[str, str] | None = None,
    ):
        super().__init__()
        self.vocabularies = vocabularies
        self.baselines = baselines or {}

    def categories(self, column: str) -> list[str]:
        """Return all categories seen during fitting, including the baseline, which has no indicator."""
        baseline = [self.baselines[column]] if column in self.baselines else []
        return [*baseline, *self.vocabularies[column]]

    def names(self, column: str) -> list[str]:
        """Return the indicator column names for `column`."""
        return [
            indicator_name(column, category) for category in self.vocabularies[column]
        ]

    def as_array(self, column: str) -> Column:
        """Return the one-hot encoding of `column` as a single array instead of named columns."""
        vocabulary = self.vocabularies[column]
        position = F.array_position(
            string_array_literal(vocabulary), F.col(column)
        ).cast("int")
        left_pad, right_pad = (
            F.array_repeat(F.lit(0), count)
            for count in (position - 1, len(vocabulary) - position)
        )
        return F.when(
            position > 0, F.concat(left_pad, F.array(F.lit(1)), right_pad)
        ).otherwise(F.array_repeat(F.lit(0), len(vocabulary)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicators = {}
        for column, vocabulary in self.vocabularies.items():
            for name, category in zip(self.names(column), vocabulary):
                if name in indicators:
                    raise UnusableDataError(
                        f"Two categories of {column} would share the indicator {name}"
                    )
                indicators[name] = f"int({quoted(column)} <=> {text_literal(category)})"
        return with_expressions(dataset, indicators)


class IndicatorEncoder(Estimator):
    """Fits a one-hot vocabulary per string column. The first category in sort order is dropped as the baseline."""

    def __init__(self, columns: Sequence[str], max_categories: int = 100_000):
        super().__init__()
        self.columns = columns
        self.max_categories = max_categories

    def _fit(self, dataset: DataFrame) -> IndicatorModel:
        rows = (
            unpivot_categorical(dataset, self.columns)
            .dropna()
            .distinct()
            .take(self.max_categories + 1)
        )
        if len(rows) > self.max_categories:
            raise UnusableDataError(
                f"{', '.join(self.columns)} would need over {self.max_categories} indicators; use target means instead"
            )
        vocabularies = {
            name: sorted(row.category for row in rows if row.column_name == name)
            for name in self.columns
        }
        return IndicatorModel(
            {name: categories[1:] for name, categories in vocabularies.items()},
            {
                name: categories[0]
                for name, categories in vocabularies.items()
                if categories
            },
        )
