"""Streaming ingestion of extracts from the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.operators.lookups import LookupTable
from dwellmark.session import run_concurrently
from dwellmark.sources.extracts import LINE_KEY, Extracts
from dwellmark.sources.landing import Landing, landing_at
from dwellmark.sources.schemas import EXTRACT_SCHEMA
from dwellmark.sources.versions import VersionedOutput
from dwellmark.sources.workspace import ScratchSpace, resolve_output_folder
from dwellmark.streaming.running import run_stream

__all__ = ["stream_new_extracts"]

MAIN_COLUMNS = (
    "listing_id",
    "close_price",
    "close_date",
    "living_area",
    "latitude",
    "longitude",
    "main_level_bedrooms",
    "postal_code",
    "flooring",
    "view_yn",
)


def stream_new_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: Landing | str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Ingest every validly named extract exactly once, and return the main columns of all records ingested so far.

    Unlike `ingest_new_months`, this also accepts late files and old months. Each micro-batch adds a version to `table`,
    containing its `records` partitioned by batch month and its `malformed_lines`. If an extract can span micro-batches,
    the version also carries forward the headers seen so far and the lines whose header has not arrived yet.
    """
    landing = landing_at(spark, data_dir, landing)
    folder = resolve_output_folder(spark, output_dir, "streamed_extracts")
    table = VersionedOutput(folder / "table")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        version_number = batch_id + 1
        if version_number <= table.latest_number():
            return
        with ScratchSpace(spark) as scratch, table.new(version_number) as version:
            lines, writes = landing.lines_of(batch_df, scratch.table), []
            if not landing.arrive_whole:
                if table.latest_number():
                    lines = lines.unionByName(
                        table.latest().read_table("carried", lines.schema)
                    )
                writes.append(
                    lambda: version.write_table(
                        "carried", _get_headers_and_pending_lines(lines)
                    )
                )
            extracts = Extracts(lines)
            records = extracts.records()
            malformed = extracts.malformed_lines()
            writes.append(
                lambda: version.write_table(
                    "records", records, partition_by=["batch_month"]
                )
            )
            writes.append(lambda: version.write_table("malformed_lines", malformed))
            run_concurrently(batch_df.sparkSession, writes)

    run_stream(
        landing.arrivals(files_per_batch).writeStream.foreachBatch(append_batch),
        folder,
        poll_every,
    )
    return table.read_appended("records", EXTRACT_SCHEMA).select(
        *LINE_KEY, *MAIN_COLUMNS
    )


def _get_headers_and_pending_lines(lines: DataFrame) -> DataFrame:
    """For validly named files, return the headers and any lines whose header has not arrived yet."""
    valid_file_lines = lines.where("batch_month IS NOT NULL")
    headers = valid_file_lines.where("line_no = 1")
    return headers.unionByName(
        LookupTable.of(headers.select("file_name")).attach(
            valid_file_lines, ["file_name"], "left_anti"
        )
    )
