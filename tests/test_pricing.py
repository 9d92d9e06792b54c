"""Tests for stored trees, model bundles and the jobs that use them to score price requests."""

import math
import random
import shutil
from pathlib import Path

import numpy as np
import pytest

from dwellmark import limits
from dwellmark.models.settings import LeafBoostingSettings
from dwellmark.models.stored_trees import StoredTrees
from dwellmark.operators.columns import create_local_df
from dwellmark.plans import pricing, pricing_sql
from dwellmark.plans.features import store_fitted_state
from dwellmark.plans.inputs import build_preparation
from dwellmark.sources.versions import get_published_version
from dwellmark.streaming.answers import stream_score_requests
from tests import builders
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted, settings

SETTINGS = LeafBoostingSettings(trees=3)


def random_tree(tree_id: int, split_count: int, rng: random.Random) -> dict:
    """Build a tree by repeatedly splitting a random leaf."""
    splits = [[rng.choice("abc"), rng.randint(-3, 3), -1, -2]]
    for split_index in range(1, split_count):
        parent, side = rng.choice(
            [(split, side) for split in splits for side in (2, 3) if split[side] < 0]
        )
        splits.append(
            [rng.choice("abc"), rng.randint(-3, 3), parent[side], -split_index - 2]
        )
        parent[side] = split_index
    return builders.tree(
        tree_id, splits, [rng.random() for _ in range(split_count + 1)]
    )


def traverse_tree(tree: dict, features: dict) -> float:
    node = 0
    while node >= 0:
        goes_left = (features.get(tree["split_feature"][node]) or 0) <= tree[
            "threshold"
        ][node]
        node = tree["left_child" if goes_left else "right_child"][node]
    return tree["leaf_value"][-node - 1]


@pytest.mark.parametrize("splits_at_once", [10_000, 250])
def test_stored_tree_predictions_match_reference_traversal(spark, splits_at_once):
    rng = random.Random(0)
    trees = [
        random_tree(tree_id, size, rng)
        for tree_id, size in enumerate([1, 2, 30, 127, 128, 300])
    ]
    rows = [
        (i, rng.randint(-4, 4), rng.choice([None, *range(-4, 5)])) for i in range(200)
    ]
    with settings(spark, {limits.MODEL_SPLITS.setting: splits_at_once}):
        model = StoredTrees(builders.table(spark, "model_trees", trees))
        actual = collect_sorted(
            model.predict(create_local_df(spark, rows, "id int, a double, b int"), "p"),
            "id",
            "p",
        )
    assert_same_rows(
        actual,
        [
            (i, math.fsum(traverse_tree(tree, {"a": a, "b": b}) for tree in trees))
            for i, a, b in rows
        ],
    )


def test_scoring_and_validation_use_saved_artifacts_without_sales_table(
    spark, odd_tables, tmp_path
):
    state_dir, vocabulary_dir, output_dir = (
        str(tmp_path / name) for name in ("state", "vocabulary", "answers")
    )
    store_fitted_state(spark, odd_tables, state_dir)
    pricing.request_vocabulary(spark, odd_tables, vocabulary_dir)
    tables = builders.make_edge_case_tables()
    no_sales_dir = builders.append_parquet_files(
        tmp_path, **{name: tables[name] for name in ("price_requests", "model_trees")}
    )

    validated_df = pricing.validate_requests(spark, no_sales_dir, vocabulary_dir)
    assert_matches_sql(validated_df, odd_tables, pricing_sql.VALIDATE_REQUESTS)
    scored_df = pricing.score_requests(spark, no_sales_dir, output_dir, state_dir)
    assert_matches_sql(scored_df, odd_tables, pricing_sql.SCORE_REQUESTS)
    rejected = (
        get_published_version(spark, output_dir)
        .read_table("answers/outcome=rejected")
        .collect()
    )
    assert rejected and all(
        row.failed_fields and row.estimated_price is None for row in rejected
    )
    assert all(
        ("age" in row.failed_fields.split(",")) == (row.inputs.age < 0)
        for row in rejected
    )


def test_released_leaves_are_shrunk_mean_residuals_and_scores_match_bundle(
    spark, odd_tables, bundle, tmp_path
):
    released_df = pricing.release_model_trees(
        spark, odd_tables, str(tmp_path), SETTINGS
    )
    trees = [row.asDict() for row in sorted(released_df.collect())]
    labelled_df = (
        build_preparation(spark, odd_tables)
        .features()
        .where("split = 'train' AND log_close_price IS NOT NULL")
    )
    train_rows = [row.asDict() for row in labelled_df.collect()]
    residuals = np.array([row["log_close_price"] for row in train_rows])
    base_score = residuals.mean()
    assert [tree["tree_id"] for tree in trees] == [1, 2, 3]
    for tree in trees:
        predictions = np.array([traverse_tree(tree, row) for row in train_rows])
        leaf_means = [
            residuals[predictions == value].mean() - base_score
            for value in tree["leaf_value"]
        ]
        assert tree["leaf_value"] == pytest.approx(
            base_score + SETTINGS.learning_rate * np.array(leaf_means), abs=1e-9
        )
        residuals, base_score = residuals - predictions, 0

    requests_only_dir = builders.append_parquet_files(
        tmp_path / "tables", price_requests=builders.make_edge_case_requests()
    )
    scored_df = pricing.score_requests(
        spark, requests_only_dir, release_dir=str(tmp_path)
    )
    assert collect_sorted(scored_df, *bundle[1].columns) == collect_sorted(bundle[1])


@pytest.fixture(scope="module")
def bundle(spark, odd_tables, tmp_path_factory):
    bundle_dir = str(tmp_path_factory.mktemp("bundle"))
    return bundle_dir, pricing.publish_and_serve_model(
        spark, odd_tables, bundle_dir, SETTINGS
    )
