"""Test tree model structure, accuracy on the holdout month, and settings validation."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.errors import UnsupportedSettingError, UnusableDataError
from dwellmark.models.boosting import boost
from dwellmark.models.settings import (
    DepthBoostingSettings,
    ForestSettings,
    LeafBoostingSettings,
    TreeSettings,
)
from dwellmark.models.trees import fit_trees, training_set
from dwellmark.sources.files import Folder
from tests.builders import append_parquet_files, market
from tests.support import r_squared, collect_sorted
from tests.support import settings as session_settings


def score(predictions, split: str = "holdout", column: str = "log_prediction") -> float:
    rows = (
        predictions[predictions.split == split]
        if "split" in predictions
        else predictions
    )
    return r_squared(np.log(rows.close_price.to_numpy()), rows[column].to_numpy())


@pytest.fixture(scope="module")
def market_tables(tmp_path_factory) -> str:
    return append_parquet_files(
        tmp_path_factory.mktemp("market"), sold_listings=market(1500)
    )


@pytest.fixture(scope="module")
def steps(spark):
    """Return 400 rows with label 4a + b, where a and b are independent binary features."""
    a = F.col("id") % 2
    b = F.floor(F.col("id") / 2) % 2
    columns = {
        "row_id": F.col("id"),
        "a": a,
        "b": b,
        "flat": F.lit(1),
        presets.LABEL: 4.0 * a + b,
    }
    return spark.range(400).withColumns(columns)


def test_each_tree_fits_residuals_scaled_by_learning_rate(steps):
    # The residual effect of a drops from 4 to 1.6 to 0.64. The effect of b is then larger, and drops from 1 to 0.4.
    model = fit_trees(
        steps,
        ["a", "b", "flat"],
        DepthBoostingSettings(trees=3, max_depth=1, learning_rate=0.6),
    )
    assert model.start == 2.5
    assert model.errors_by_tree_count(steps) == pytest.approx(
        [4.25, 0.64 + 0.25, 0.1024 + 0.25, 0.1024 + 0.04]
    )
    assert model.gain_shares() == pytest.approx(
        {"a": 4.64 / 4.89, "b": 0.25 / 4.89, "flat": 0}
    )


@pytest.mark.parametrize("min_gain, error", [(49, 0), (51, 1 / 4), (1601, 4.25)])
def test_splits_require_min_gain(steps, min_gain, error):
    # Splitting on a gains 1,600, and splitting either half on b gains 50.
    settings = DepthBoostingSettings(
        trees=1, max_depth=2, learning_rate=1, min_gain=min_gain
    )
    assert fit_trees(steps, ["a", "b"], settings).errors_by_tree_count(steps)[
        -1
    ] == pytest.approx(error)


def test_model_without_splits_predicts_mean_and_cannot_be_exported(spark, steps):
    model = fit_trees(steps, ["flat"], LeafBoostingSettings())
    assert collect_sorted(model.predict(steps, "p").select("p").distinct()) == [(2.5,)]
    with pytest.raises(UnusableDataError, match="no split"):
        model.as_table(spark)


def test_leaf_wise_growth_picks_highest_gain_at_any_depth(spark):
    df = spark.range(40).selectExpr(
        "id AS row_id", "id AS x", f"pow(4, id) AS {presets.LABEL}"
    )
    settings = LeafBoostingSettings(
        trees=1, max_depth=None, max_leaves=15, min_leaf_rows=1
    )
    (tree,) = fit_trees(df, ["x"], settings).trees
    assert tree.threshold == pytest.approx([38.5 - split for split in range(14)])


@pytest.mark.parametrize("split_bins, leaves", [(128, 31), (4, 4)])
def test_tree_grows_max_leaves_allowed_by_bins(spark, split_bins, leaves):
    df = spark.range(2000).selectExpr(
        "id AS row_id", "id AS x", f"sin(id / 40) AS {presets.LABEL}"
    )
    (tree,) = fit_trees(
        df, ["x"], LeafBoostingSettings(trees=1, max_depth=None, split_bins=split_bins)
    ).trees
    assert len(tree.leaf_value) == leaves


@pytest.mark.parametrize(
    "settings",
    [ForestSettings(trees=3, max_depth=3), DepthBoostingSettings(2, 2, row_share=0.5)],
)
def test_model_is_independent_of_partitioning_and_parallelism(
    spark, monkeypatch, settings
):
    df = spark.range(40_000).selectExpr(
        "id AS row_id", "cos(id) AS x", f"cos(id) + sin(7 * id) AS {presets.LABEL}"
    )
    predictions = []
    for cores in (2, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with session_settings(spark, {"spark.sql.shuffle.partitions": cores}):
            model = fit_trees(df.repartition(cores + 1), ["x"], settings)
        predictions.append(
            [row.p for row in model.predict(df.where("row_id < 300"), "p").collect()]
        )
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-12)


@pytest.mark.parametrize(
    "settings",
    [
        LeafBoostingSettings(trees=10, max_leaves=5),
        DepthBoostingSettings(2, 4, split_bins=300),
    ],
)
def test_prebinned_training_matches_per_round_mllib_fits(spark, monkeypatch, settings):
    features = {
        "x": "cos(id)",
        "y": "id % 7",
        "rare": "int(id % 23 = 0) * (1 + id % 3)",
        "flat": "0",
    }
    label_expr = f"x * y + 2 * rare + sin(7 * id) AS {presets.LABEL}"
    df = spark.range(3000).selectExpr(
        "id AS row_id",
        *(f"{sql} AS {name}" for name, sql in features.items()),
        label_expr,
    )
    monkeypatch.setattr("dwellmark.models.binned.NODES_PER_PASS", 3)
    monkeypatch.setattr("dwellmark.models.binned.MAX_TASK_ROWS", 1000)
    monkeypatch.setattr("dwellmark.models.trees.MIN_PARTITION_ROWS", 1000)
    with training_set(df, list(features)) as train:
        expected = boost(train.vectors, train.features, settings)
        monkeypatch.setattr(
            RandomForestRegressor,
            "fit",
            lambda *_: pytest.fail("The rows were binned again"),
        )
        model = train.fit(settings)
    assert [tree[:-1] for tree in model.trees] == [tree[:-1] for tree in expected.trees]
    assert [tree.leaf_value for tree in model.trees] == [
        pytest.approx(tree.leaf_value) for tree in expected.trees
    ]
    assert model.gains == pytest.approx(expected.gains)


def test_forest_predictions_stay_within_training_label_range(steps):
    forest = fit_trees(steps, ["a", "b"], ForestSettings(trees=5))
    predictions_df = forest.predict(steps.withColumn("a", 100 * F.col("a")), "p")
    assert predictions_df.where("p IS NULL OR p NOT BETWEEN 0 AND 5").isEmpty()


def test_fit_leaves_no_checkpoint_files(spark, steps):
    assert (
        len(
            fit_trees(
                steps, ["a", "b"], DepthBoostingSettings(trees=12, max_depth=1)
            ).trees
        )
        == 12
    )
    assert Folder(spark, spark.sparkContext.getCheckpointDir()).names() == []


@pytest.mark.parametrize(
    "kind, settings",
    [
        (TreeSettings, {"trees": 5}),
        (ForestSettings, {"max_depth": 31}),
        (ForestSettings, {"min_split_rows": 30, "min_leaf_rows": 2}),
        (ForestSettings, {"split_features": "half"}),
        (DepthBoostingSettings, {"l2": 1.0}),
        (DepthBoostingSettings, {"learning_rate": 0}),
        (LeafBoostingSettings, {"l1": 0.5}),
        (LeafBoostingSettings, {"max_leaves": 1}),
    ],
)
def test_unsupported_settings_are_rejected(kind, settings):
    with pytest.raises(UnsupportedSettingError, match=next(iter(settings))):
        kind.of(settings)
