"""Streaming scoring of price requests."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.features.home_features import HomeFeaturesModel
from dwellmark.models.pricing import ANSWER_COLUMNS, Pricer, load_bundle
from dwellmark.plans.inputs import build_preparation, load_serving_model
from dwellmark.sources.files import Folder
from dwellmark.sources.tables import stream_table
from dwellmark.sources.versions import VersionedOutput, get_published_version
from dwellmark.sources.workspace import resolve_output_folder
from dwellmark.streaming.running import run_stream

__all__ = ["stream_score_requests"]


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Score each request exactly once, dropping duplicates no matter how late they arrive.

    The response to an invalid request lists its validation errors. Prices come from the latest published bundle in
    `bundle_dir` if given, otherwise from the stored model.
    """
    folder = resolve_output_folder(spark, output_dir, "streamed_answers")
    if bundle_dir:
        pricer = load_bundle(get_published_version(spark, bundle_dir))
    else:
        pricer = Pricer(
            _load_or_fit_feature_model(spark, data_dir, folder),
            load_serving_model(spark, data_dir),
        )

    responses = pricer.answer(
        stream_table(spark, data_dir, "price_requests", files_per_batch)
    )
    writer = (
        responses.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", (folder / "answers").path)
    )
    run_stream(writer, folder, poll_every)
    return folder.read_table("answers", responses.schema).select(*ANSWER_COLUMNS)


def _load_or_fit_feature_model(
    spark: SparkSession, data_dir: str, folder: Folder
) -> HomeFeaturesModel:
    """Load the feature model, fitting and saving it on the first run so prices are consistent across restarts."""
    model_versions = VersionedOutput(folder / "fitted_state")
    if not model_versions.latest_number():
        with model_versions.new() as version:
            build_preparation(spark, data_dir).state.save(version / "state")
    return HomeFeaturesModel.load(model_versions.latest().require("state"))
