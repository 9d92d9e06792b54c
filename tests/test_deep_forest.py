"""Tests for deep forests on large datasets, where the subtrees of small nodes are trained locally within tasks."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from dwellmark import presets
from dwellmark.models.settings import ForestSettings
from dwellmark.models.subtrees import TreeSpec
from dwellmark.models.trees import TreeModel, load_model, training_set
from dwellmark.sources.files import Folder

FEATURES = {
    "x": "cos(id)",
    "y": "id % 7",
    "z": "sin(3 * id)",
    "rare": "int(id % 23 = 0) * (1 + id % 3)",
    "flat": "0",
}
SUBSAMPLING_SETTINGS = ForestSettings(
    trees=3, max_depth=None, min_leaf_rows=2, split_features="0.5"
)


@pytest.fixture(scope="module")
def rows(spark):
    columns = [f"{sql} AS {name}" for name, sql in FEATURES.items()]
    label = f"exp(2 * x) + y * z + 2 * rare + sin(7 * id) AS {presets.LABEL}"
    return spark.range(4000).selectExpr(
        "id AS row_id", "1 AS batch_month", *columns, label
    )


@pytest.fixture(scope="module")
def train(rows):
    """Yield a 3,000-row training set, with thresholds lowered to force the large-dataset code path."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("dwellmark.models.trees.FEW_ROWS", 1000)
        patch.setattr("dwellmark.models.trees.MIN_PARTITION_ROWS", 500)
        patch.setattr("dwellmark.models.binned.MAX_TASK_ROWS", 1000)
        patch.setattr("dwellmark.models.deep_forest.PARCEL_ROWS", 700)
        with training_set(
            rows.where("row_id < 3000"), list(FEATURES), folds=2
        ) as train_set:
            yield train_set


def collect_predictions(model, rows) -> list[float]:
    return [
        prediction
        for _, prediction in sorted(
            model.predict(rows, "p").select("row_id", "p").collect()
        )
    ]


def test_deep_forest_matches_mllib_without_sampling(train, rows, monkeypatch):
    settings = ForestSettings(
        trees=1, max_depth=11, min_leaf_rows=3, split_features="all", bootstrap=False
    )
    train_df = rows.where("row_id < 3000")
    expected = collect_predictions(
        TreeModel(settings, train.features, settings.estimator().fit(train.vectors)),
        train_df,
    )
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("Every node was summed everywhere"),
    )
    assert collect_predictions(train.fit(settings), train_df) == pytest.approx(
        expected, abs=1e-9
    )


def test_deep_forest_is_independent_of_node_partitioning(train, rows, monkeypatch):
    model = train.fit(SUBSAMPLING_SETTINGS)
    assert all(
        node.rows <= 700
        for top_tree in model.trees.crowns
        for node in top_tree.stems
        if node.parcel >= 0
    )
    monkeypatch.setattr("dwellmark.models.deep_forest.PARCEL_ROWS", 5000)
    monkeypatch.setattr("dwellmark.models.deep_forest.TREES_PER_SHUFFLE", 2)
    assert collect_predictions(train.fit(SUBSAMPLING_SETTINGS), rows) == pytest.approx(
        collect_predictions(model, rows), abs=1e-9
    )


def test_reloaded_deep_forest_gives_same_predictions_for_duplicate_rows(
    spark, train, rows, tmp_path
):
    model = train.fit(SUBSAMPLING_SETTINGS)
    folder = Folder(spark, str(tmp_path))
    model.save(folder)
    loaded = load_model(folder)
    assert (
        loaded.settings == SUBSAMPLING_SETTINGS
        and collect_predictions(loaded, rows.limit(0)) == []
    )
    assert (
        collect_predictions(loaded, rows.union(rows))
        == np.repeat(collect_predictions(model, rows), 2).tolist()
    )


def test_deep_forest_without_splits_predicts_mean(train, rows):
    model = train.fit(
        replace(SUBSAMPLING_SETTINGS, min_leaf_rows=2000, bootstrap=False)
    )
    assert collect_predictions(model, rows) == pytest.approx(
        [train.rows.groupBy().avg("label").first()[0]] * 4000
    )


def test_rows_are_sampled_per_tree_and_features_per_node():
    first_tree = TreeSpec(0, 30, 1, 3, True)
    second_tree = TreeSpec(1, 30, 1, 3, True)
    keys = np.arange(50_000)
    weights = np.array([first_tree.copies(keys), second_tree.copies(keys)])
    assert weights.mean() == pytest.approx(1, abs=0.02) and np.cov(
        weights
    ) == pytest.approx(np.eye(2), abs=0.03)
    feature_mask = first_tree.tried(keys, 10)
    assert set(feature_mask.sum(axis=1)) == {3} and feature_mask.mean(
        axis=0
    ) == pytest.approx(0.3, abs=0.01)
    assert (feature_mask & second_tree.tried(keys, 10)).mean() == pytest.approx(
        0.09, abs=0.01
    )


def test_deep_forest_candidates_share_bins_and_match_individual_scores(train):
    candidates = [
        SUBSAMPLING_SETTINGS,
        ForestSettings(trees=1, max_depth=12, split_features="log2", bootstrap=False),
    ]
    assert train.teams([*candidates, ForestSettings()]) == [
        candidates,
        [ForestSettings()],
    ]
    scores = train.score_team(candidates, 2)
    assert (
        scores
        == pytest.approx([train.score_fold(settings, 2) for settings in candidates])
        and min(scores) > 0.7
    )
