"""Tests for the fitted stages, the full feature pipeline and its persisted state."""

import pytest

from dwellmark import presets
from dwellmark.errors import UnusableDataError
from dwellmark.features.encoders import IndicatorEncoder, TargetMeanEncoder
from dwellmark.features.home_features import HomeFeaturesModel
from dwellmark.features.imputers import GroupMedianImputer, GroupModeImputer
from dwellmark.features.scaler import Standardizer
from dwellmark.operators.columns import create_local_df
from dwellmark.plans.features import prepare_features
from dwellmark.plans.inputs import build_preparation
from dwellmark.sources.files import Folder
from dwellmark.sources.versions import get_published_version
from tests.builders import NAN, append_parquet_files, market, make_edge_case_sales
from tests.support import assert_same_rows, collect_sorted


def test_median_imputer_falls_back_to_global_median(spark, either_plan):
    schema = "zone string, x double"
    train_df = create_local_df(
        spark, [("a", 1), ("a", 2), ("a", None), ("b", NAN), ("c", 10)], schema
    )
    input_df = create_local_df(
        spark,
        [("a", NAN), ("b", None), ("c", 7), ("unseen", None), (None, None)],
        schema,
    )
    imputed_df = GroupMedianImputer(["x"], "zone").fit(train_df).transform(input_df)
    assert collect_sorted(imputed_df) == [
        (None, 2),
        ("a", 1.5),
        ("b", 2),
        ("c", 7),
        ("unseen", 2),
    ]


def test_mode_imputer_breaks_ties_by_smallest_value_and_uses_global_mode_for_null_group(
    spark,
):
    schema = "zone string, text string, flag boolean, number int"
    train_df = create_local_df(
        spark,
        [("a", "y", True, 9), ("a", "x", False, 10), *[(None, "z", True, 1)] * 2],
        schema,
    )
    input_df = create_local_df(
        spark, [("a", None, None, None), (None, None, None, None)], schema
    )
    imputed_df = (
        GroupModeImputer(["text", "flag", "number"], "zone")
        .fit(train_df)
        .transform(input_df)
    )
    assert collect_sorted(imputed_df) == [(None, "z", True, 1), ("a", "x", False, 9)]


def test_target_encoder_uses_global_mean_for_unseen_categories(spark):
    train_df = create_local_df(
        spark,
        [("x", 100), ("x", 300), ("y", 500), ("unpriced", NAN)],
        "kind string, price double",
    )
    input_df = create_local_df(
        spark, zip(["x", "y", "unpriced", "unseen", None]), "kind string"
    )
    encoded_df = TargetMeanEncoder("kind", "price").fit(train_df).transform(input_df)
    assert dict(collect_sorted(encoded_df)) == {
        "x": 200,
        "y": 500,
        "unpriced": 300,
        "unseen": 300,
        None: 300,
    }


def test_indicator_encoder_uses_training_vocabulary(spark):
    model = IndicatorEncoder(["zip"]).fit(
        create_local_df(spark, zip(["902", "900", "901", None]), "zip string")
    )
    encoded_df = model.transform(
        create_local_df(spark, zip(["901", "950", None]), "zip string")
    )
    assert encoded_df.columns == ["zip", "zip_901", "zip_902"]
    assert collect_sorted(encoded_df) == [(None, 0, 0), ("901", 1, 0), ("950", 0, 0)]


def test_indicator_encoder_rejects_name_collisions_and_high_cardinality(spark):
    df = create_local_df(spark, zip(["A", "a.b", "a b"]), "kind string")
    with pytest.raises(UnusableDataError, match="kind_a_b"):
        IndicatorEncoder(["kind"]).fit(df).transform(df)
    with pytest.raises(UnusableDataError, match="target means"):
        IndicatorEncoder(["kind"], max_categories=2).fit(df)


def test_standardizer_uses_population_stddev(spark):
    values = [(1, 0.1, None), (2, 0.1, None), (3, 0.1, NAN)]
    df = create_local_df(spark, values, "x double, constant double, empty double")
    scaled_df = (
        Standardizer(df.columns)
        .fit(df)
        .transform(df)
        .select("x_std", "constant_std", "empty_std")
    )
    assert_same_rows(
        scaled_df.collect(),
        [(-1.224745, 0, None), (0.0, 0, None), (1.224745, 0, None)],
        tolerance=1e-6,
    )


@pytest.fixture(scope="module")
def preparation(spark, odd_tables):
    return build_preparation(spark, odd_tables)


def test_reloaded_state_produces_same_features_as_fitted_state(
    spark, preparation, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    preparation.state.save(folder)
    actual_df = HomeFeaturesModel.load(folder).transform(preparation.cleaned)
    assert collect_sorted(actual_df) == collect_sorted(
        preparation.state.transform(preparation.cleaned)
    )


def test_holdout_does_not_leak_into_fitted_state(spark, preparation, tmp_path):
    holdout_overrides = {
        "close_price": 9e9,
        "flooring": "Gold",
        "postal_code": "95500",
        "association_fee": 1e5,
    }
    rows = [
        row | holdout_overrides if row["batch_month"] == 202503 else row
        for row in make_edge_case_sales()
    ]
    refitted = build_preparation(
        spark, append_parquet_files(tmp_path, sold_listings=rows)
    )
    assert_same_rows(
        refitted.state.entries().collect(), preparation.state.entries().collect()
    )


@pytest.mark.parametrize("accuracy", [None, 1000])
def test_written_splits_have_same_schema_and_no_null_features(
    spark, preparation, odd_tables, tmp_path, accuracy
):
    prepare_features(spark, odd_tables, str(tmp_path), accuracy=accuracy)
    output = get_published_version(spark, str(tmp_path))
    train_df, holdout_df = (
        output.read_table(f"features/split={split}") for split in ("train", "holdout")
    )
    features = preparation.state.feature_names()
    assert train_df.schema == holdout_df.schema
    assert features[-2:] == ["zip_prefix_951", "zip_prefix_961"] and set(
        features
    ) <= set(train_df.columns)
    assert not {
        *presets.LEAKAGE_COLUMNS,
        *presets.IDENTITY_COLUMNS,
        "builder_name",
    } & set(train_df.columns)
    assert dict(
        collect_sorted(output.read_table("feature_nulls"), "column_name", "null_count")
    ) == dict.fromkeys(features, 0)


def test_sparse_model_input_raises_and_other_sparse_columns_are_dropped(
    spark, tmp_path
):
    with pytest.raises(UnusableDataError, match="flooring"):
        build_preparation(
            spark,
            append_parquet_files(
                tmp_path / "a",
                sold_listings=[row | {"flooring": None} for row in market(50)],
            ),
        )
    without_city = build_preparation(
        spark,
        append_parquet_files(
            tmp_path / "b", sold_listings=[row | {"city": None} for row in market(50)]
        ),
    )
    assert "city" not in without_city.features().columns
