"""Test random hyperparameter search."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.models.settings import TreeSettings
from dwellmark.models.trees import training_set
from tests.support import r_squared


def test_validation_fold_is_excluded_from_training(spark):
    ids = np.arange(100)
    labels = ids % 2 + np.sin(ids) + ids / 50
    in_last_fold = ids >= 80
    row_id = F.col("id")
    columns = {"row_id": row_id, "batch_month": F.lit(202501), "odd": row_id % 2}
    df = spark.range(100).withColumns(
        {**columns, presets.LABEL: row_id % 2 + F.sin(row_id) + row_id / 50}
    )
    train_means = np.array(
        [labels[~in_last_fold & (ids % 2 == parity)].mean() for parity in (0, 1)]
    )
    with training_set(df, ["odd"], folds=5) as train:
        score = train.score_fold(TreeSettings(), 5)
    assert score == pytest.approx(
        r_squared(labels[in_last_fold], train_means[ids[in_last_fold] % 2])
    )
