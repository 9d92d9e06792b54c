"""Streaming query runners, and idempotent sinks that tolerate micro-batch replay after a restart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from dwellmark.session import overridden
from dwellmark.sources.files import Folder
from dwellmark.sources.keyed_table import KeyedTable
from dwellmark.sources.versions import VersionedOutput

# State grows with the number of listings and requests, so store it on disk (RocksDB) unless the session overrides this.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    writer: DataStreamWriter, folder: Folder, poll_every: str | None = None
) -> None:
    """Run until all available data is processed or, given a trigger interval such as '1 minute', until stopped."""
    writer = (
        writer.trigger(processingTime=poll_every)
        if poll_every
        else writer.trigger(availableNow=True)
    )
    with overridden(
        folder.spark,
        {
            STATE_STORE_PROVIDER_KEY: folder.spark.conf.get(
                STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER
            )
        },
    ):
        query = writer.option(
            "checkpointLocation", (folder / "checkpoint").path
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_streaming_upsert(
    aggregated: DataFrame,
    keys: Sequence[str],
    folder: Folder,
    poll_every: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into the keyed table `table`, writing only the groups each micro-batch changes."""
    table = KeyedTable(VersionedOutput(folder / "table"), aggregated.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        version_number = batch_id + 1
        if version_number <= table.versions.latest_number():
            # This batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, version_number)

    run_stream(
        aggregated.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        poll_every,
    )
    return table.read()
