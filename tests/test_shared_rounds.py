"""Boosting models trained jointly with shared data passes score the same as models trained individually."""

import pytest
from pyspark.ml.regression import RandomForestRegressor

from dwellmark import presets
from dwellmark.models import shared_rounds
from dwellmark.models.boosting import boost
from dwellmark.models.settings import (
    DepthBoostingSettings,
    ForestSettings,
    LeafBoostingSettings,
)
from dwellmark.models.trees import training_set

FEATURES = {
    "x": "cos(id)",
    "y": "id % 7",
    "z": "sin(3 * id)",
    "rare": "int(id % 23 = 0) * (1 + id % 3)",
    "flat": "0",
}


@pytest.fixture(scope="module")
def train(spark):
    """Training set with two folds in three partitions. Each fold exceeds the sample size used to compute 16 bins."""
    feature_exprs = [f"{sql} AS {name}" for name, sql in FEATURES.items()]
    label_expr = f"exp(3 * x) + y * z + 2 * rare + sin(7 * id) AS {presets.LABEL}"
    df = spark.range(24_000).selectExpr(
        "id AS row_id", "1 AS batch_month", *feature_exprs, label_expr
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("dwellmark.models.trees.MIN_PARTITION_ROWS", 4000)
        with training_set(df, list(FEATURES), folds=2) as dataset:
            yield dataset


def assert_joint_scores_match_individual(train, group) -> None:
    assert train.teams(group) == [group]
    assert train.score_team(group, 2) == pytest.approx(
        [train.score_fold(settings, 2) for settings in group], abs=1e-12
    )


def test_depth_limited_joint_scores_match_individual(train):
    many_rounds = DepthBoostingSettings(
        8, 2, row_share=0.7, feature_share=0.5, split_bins=16
    )
    assert_joint_scores_match_individual(
        train,
        [
            many_rounds,
            DepthBoostingSettings(2, 4, row_share=0.5, min_gain=99, split_bins=16),
        ],
    )


def test_only_boosting_settings_with_subsampling_are_grouped(train):
    subsampled = [
        DepthBoostingSettings(row_share=0.5),
        LeafBoostingSettings(feature_share=0.5),
    ]
    ungrouped = [
        ForestSettings(),
        LeafBoostingSettings(),
        LeafBoostingSettings(row_share=0.5, split_bins=16),
    ]
    assert train.teams([*subsampled, *ungrouped]) == [
        subsampled,
        *([settings] for settings in ungrouped),
    ]


def test_leaf_limited_joint_scores_match_individual_when_trees_need_more_depth(
    train, monkeypatch
):
    for module in ("boosting", "shared_rounds"):
        monkeypatch.setattr(f"dwellmark.models.{module}.EXTRA_DEPTH", 1)
    deep_settings = LeafBoostingSettings(
        1, None, feature_share=0.4, max_leaves=15, split_bins=16
    )
    assert_joint_scores_match_individual(
        train,
        [
            deep_settings,
            LeafBoostingSettings(2, 3, row_share=0.8, max_leaves=4, split_bins=16),
        ],
    )


def test_large_dataset_training_matches_per_round_mllib_fits(train, monkeypatch):
    settings = LeafBoostingSettings(
        8, 4, row_share=0.7, feature_share=0.6, max_leaves=6, split_bins=16
    )
    expected = boost(train.vectors, train.features, settings)
    monkeypatch.setattr("dwellmark.models.trees.FEW_ROWS", 20_000)
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("A tree was fitted on its own"),
    )
    model = train.fit(settings)
    assert [tree[:-1] for tree in model.trees] == [tree[:-1] for tree in expected.trees]
    assert [tree.leaf_value for tree in model.trees] == [
        pytest.approx(tree.leaf_value) for tree in expected.trees
    ]
    assert model.gains == pytest.approx(expected.gains)


def test_joint_scores_match_individual_with_many_leaves_and_small_nodes(train):
    settings = LeafBoostingSettings(
        2,
        9,
        row_share=0.6,
        feature_share=0.7,
        max_leaves=60,
        min_leaf_rows=30,
        split_bins=16,
    )
    assert_joint_scores_match_individual(train, [settings])


def test_deep_levels_are_aggregated_only_for_candidate_leaves(train, monkeypatch):
    settings = LeafBoostingSettings(
        1, None, row_share=0.9, max_leaves=24, min_leaf_rows=1, split_bins=16
    )
    expected = train.score_fold(settings, 2)
    original_fn = shared_rounds._answers
    query_counts = {}

    def count_queries(blocks, bins, requests):
        depth = shared_rounds.SHALLOW_DEPTH
        query_counts[depth] = query_counts.get(depth, 0) + sum(
            len(request.questions) for request in requests
        )
        return original_fn(blocks, bins, requests)

    monkeypatch.setattr(shared_rounds, "_answers", count_queries)
    for depth in (2, 30):
        monkeypatch.setattr(shared_rounds, "SHALLOW_DEPTH", depth)
        assert train.score_team([settings], 2) == pytest.approx([expected], abs=1e-12)
    assert query_counts[2] < query_counts[30]
