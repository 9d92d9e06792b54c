"""Binned blocks: histograms match per-feature histograms, and indicator features add minimal overhead."""

import numpy as np
import pytest

from dwellmark import presets
from dwellmark.errors import UnusableDataError
from dwellmark.models.binned import Block
from dwellmark.models.settings import DepthBoostingSettings
from dwellmark.models.trees import fit_trees, training_set

ROWS = 5000
PATHS = [
    ((0, 60, False), (3, 0, True)),
    ((0, 60, True), (20, 0, False)),
    ((0, 60, True), (20, 0, True), (2, 0, True)),
]


@pytest.fixture(params=[128, 300])
def binned(request) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return residuals, bins and bin offsets for two numeric features, a constant, 10 flags and 60 one-hot columns."""
    rng = np.random.default_rng(1)
    num_bins = request.param
    numeric_bins = rng.integers(num_bins, size=(2, ROWS))
    flags = rng.integers(2, size=(10, ROWS))
    indicators = rng.integers(61, size=ROWS) == np.arange(60)[:, None]
    bins = np.vstack([numeric_bins, np.zeros(ROWS), flags, indicators]).astype(
        np.min_scalar_type(num_bins)
    )
    return rng.normal(size=ROWS), bins, np.cumsum([0, num_bins, num_bins, *[2] * 71])


def test_block_histograms_match_per_feature_histograms(binned):
    residuals, bins, offsets = binned
    for path, histograms in zip(
        PATHS, Block.of(residuals, bins).sums(PATHS, offsets), strict=True
    ):
        mask = np.all(
            [
                (bins[feature] > split_bin) == is_right
                for feature, split_bin, is_right in path
            ],
            axis=0,
        )
        for actual, weights in zip(histograms, (None, residuals[mask]), strict=True):
            expected = [
                np.bincount(column[mask], weights, num_bins)
                for column, num_bins in zip(bins, np.diff(offsets))
            ]
            assert actual == pytest.approx(np.concatenate(expected))


def test_flags_and_indicators_share_histogram_passes(binned, monkeypatch):
    residuals, bins, offsets = binned
    block = Block.of(residuals, bins)
    pass_sizes = []
    bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda values, *args: pass_sizes.append(len(values)) or bincount(values, *args),
    )
    block.sums([()], offsets)
    assert len(pass_sizes) <= 8 and sum(pass_sizes) <= 8 * ROWS


def test_trees_are_independent_of_residual_cache_interval(spark, monkeypatch):
    df = spark.range(300).selectExpr(
        "id AS row_id", "cos(id) AS x", f"sin(3 * cos(id)) AS {presets.LABEL}"
    )
    settings = DepthBoostingSettings(trees=8, max_depth=1)
    models = []
    monkeypatch.setattr("dwellmark.models.binned.TREES_PER_LINEAGE", 6)
    with training_set(df, ["x"]) as train:
        for cache_interval in (2, 9):
            monkeypatch.setattr(
                "dwellmark.models.binned.TREES_PER_CACHE", cache_interval
            )
            models.append(train.fit(settings))
    assert len(models[0].trees) == 8 and models[0].trees == models[1].trees


def test_single_boosted_model_checkpoints_packed_batches_instead_of_sorted_rows(
    spark, monkeypatch
):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS row_id", "cos(id) AS x", f"x * x AS {presets.LABEL}"
    )
    settings = DepthBoostingSettings(trees=2, max_depth=2)
    row_counts = []
    checkpoint = type(df).checkpoint
    with training_set(df, ["x"]) as train:
        expected = train.fit(settings)
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda self: row_counts.append(self.count()) or checkpoint(self),
    )
    model = fit_trees(df, ["x"], settings)
    assert row_counts == [4]
    assert [tree[:-1] for tree in model.trees] == [tree[:-1] for tree in expected.trees]
    assert [tree.leaf_value for tree in model.trees] == [
        pytest.approx(tree.leaf_value) for tree in expected.trees
    ]
    with pytest.raises(UnusableDataError, match="no labelled"):
        fit_trees(df.limit(0), ["x"], settings)
