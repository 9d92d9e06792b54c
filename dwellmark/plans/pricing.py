"""Jobs that estimate home prices for form requests and closed sales.

`state_dir` is the output of `prepare_features` or `store_fitted_state`. If omitted, the feature model is fitted first.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dwellmark import presets
from dwellmark.features.home_features import HomeFeaturesModel
from dwellmark.functions.prices import percentage_error, to_dollars
from dwellmark.models.pricing import ANSWER_COLUMNS, Pricer, load_bundle, save_bundle
from dwellmark.models.settings import GRADUAL_BOOSTING, LeafBoostingSettings
from dwellmark.models.trees import fit_trees
from dwellmark.operators import requests
from dwellmark.operators.quantiles import median, summarize
from dwellmark.operators.splits import is_train
from dwellmark.plans.inputs import (
    build_preparation,
    load_serving_model,
    build_train_cleaning,
)
from dwellmark.sources.files import Folder
from dwellmark.sources.tables import read_table
from dwellmark.sources.versions import publish, get_published_version

__all__ = [
    "publish_and_serve_model",
    "release_model_trees",
    "request_features",
    "request_vocabulary",
    "revalue_sold_homes",
    "score_requests",
    "score_requests_median_fill",
    "serve_requests",
    "validate_requests",
]

# The named model features that can be derived from a request.
REQUEST_FEATURE_COLUMNS = (
    *(f"{name}_std" for name in presets.STANDARDIZED),
    *(f"{name}_target_mean" for name in presets.TARGET_ENCODED),
    "bedrooms_total",
    "bathrooms_total_integer",
    "age",
    "garage_spaces",
    *requests.FLAG_INPUTS,
)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_requests")


def _get_feature_model(
    spark: SparkSession, data_dir: str, state_dir: str | None
) -> HomeFeaturesModel:
    if state_dir:
        return HomeFeaturesModel.load(
            get_published_version(spark, state_dir).require("state")
        )
    return build_preparation(spark, data_dir).state


def _load_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.get_allowed_values(build_train_cleaning(spark, data_dir).cleaned())


def _write_responses(
    pricer: Pricer, requests_df: DataFrame, folder: Folder
) -> DataFrame:
    """Score the requests and write the `answers` table, partitioned by outcome (estimated or rejected)."""
    return folder.write_table(
        "answers", pricer.answer(requests_df), partition_by=["outcome"]
    ).select(*ANSWER_COLUMNS)


def request_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the form's allowed districts, flooring types and ZIP prefixes, taken from the cleaned training sales."""
    with publish(spark, output_dir, "vocabulary") as folder:
        return folder.write_table(
            "choices",
            requests.build_choice_lists(_load_allowed_values(spark, data_dir)),
        )


def validate_requests(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Apply defaults to each request and report the fields that fail validation. Invalid values are not corrected.

    `vocabulary_dir` is the output of `request_vocabulary`. If omitted, the allowed values are derived from the sales.
    """
    if vocabulary_dir:
        choices_df = get_published_version(spark, vocabulary_dir).read_table("choices")
    else:
        choices_df = _load_allowed_values(spark, data_dir)
    return requests.validate(
        _read_requests(spark, data_dir), requests.build_choice_lookups(choices_df)
    )


def request_features(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Encode the valid requests with the same transformations as the training sales."""
    feature_model = _get_feature_model(spark, data_dir, state_dir)
    valid_df = requests.validate(
        _read_requests(spark, data_dir), feature_model.request_choices()
    ).where("is_valid")
    return feature_model.encode_requests(valid_df).select(
        "request_id", *REQUEST_FEATURE_COLUMNS, "zip_feature"
    )


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Score each request once with the stored model, and write the estimates and the rejections with their reasons.

    Set `release_dir` to the output of `release_model_trees` to use that release's trees and feature model. If the
    feature model has to be fitted, it is saved with the responses and reloaded before scoring, for reproducibility.
    """
    published_version = (
        get_published_version(spark, release_dir or state_dir)
        if release_dir or state_dir
        else None
    )
    model = load_serving_model(
        spark, published_version.path if release_dir else data_dir
    )
    with publish(spark, output_dir, "answers") as folder:
        if not published_version:
            build_preparation(spark, data_dir).state.save(folder / "state")
        feature_model = HomeFeaturesModel.load(
            (published_version or folder).require("state")
        )
        return _write_responses(
            Pricer(feature_model, model), _read_requests(spark, data_dir), folder
        )


def score_requests_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid requests, imputing features the form does not collect with training medians instead of 0."""
    prepared = build_preparation(spark, data_dir)
    median_exprs = {
        name: median(name)
        for name in presets.NAMED_FEATURES
        if name not in REQUEST_FEATURE_COLUMNS
    }
    medians = (
        summarize(prepared.features().where(is_train()), [], **median_exprs)
        .first()
        .asDict()
    )
    responses_df = Pricer(
        prepared.state, load_serving_model(spark, data_dir), medians
    ).answer(_read_requests(spark, data_dir))
    return responses_df.where("is_valid").select(
        "request_id", "log_estimate", "estimated_price"
    )


def revalue_sold_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every prepared sale with the stored model and compute the percentage error to detect model drift."""
    predictions_df = load_serving_model(spark, data_dir).predict(
        build_preparation(spark, data_dir).features(), "log_estimate"
    )
    estimated_price = to_dollars("log_estimate").alias("estimated_price")
    scored_df = predictions_df.select(
        "row_id", "split", "close_price", "log_estimate", estimated_price
    )
    return scored_df.withColumn(
        "error_pct", percentage_error(scored_df.close_price, scored_df.estimated_price)
    )


def publish_and_serve_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: LeafBoostingSettings | Mapping | None = None,
) -> DataFrame:
    """Train the serving model, bundle it with its feature model, and score all requests with the reloaded bundle.

    The bundle is published only after it loads and scores the requests successfully.
    """
    prepared = build_preparation(spark, data_dir)
    train_df = prepared.features().where(is_train())
    model = fit_trees(
        train_df, prepared.state.feature_names(), LeafBoostingSettings.of(settings)
    )
    with publish(spark, output_dir, "bundle") as folder:
        save_bundle(folder, prepared.state, model)
        responses_df = _write_responses(
            load_bundle(folder), _read_requests(spark, data_dir), folder
        )
    return responses_df.select("request_id", "is_valid", "estimated_price")


def release_model_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: LeafBoostingSettings | Mapping = GRADUAL_BOOSTING,
) -> DataFrame:
    """Train the serving model and publish it as a table of trees, along with the feature model it requires.

    Pass the release to `score_requests` as `release_dir` to use it instead of the `model_trees` table.
    """
    prepared = build_preparation(spark, data_dir)
    train_df = prepared.features().where(is_train())
    trees_df = fit_trees(
        train_df, prepared.state.feature_names(), LeafBoostingSettings.of(settings)
    ).as_table(spark)
    with publish(spark, output_dir, "release") as folder:
        prepared.state.save(folder / "state")
        return folder.write_table("model_trees.parquet", trees_df.coalesce(1))


def serve_requests(
    spark: SparkSession, data_dir: str, bundle_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all requests with the latest bundle published by `publish_and_serve_model` or `train_and_evaluate`."""
    pricer = load_bundle(get_published_version(spark, bundle_dir))
    with publish(spark, output_dir, "answers") as folder:
        return _write_responses(pricer, _read_requests(spark, data_dir), folder)
