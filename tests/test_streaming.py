"""Streaming jobs produce the same tables regardless of micro-batch boundaries, stops and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dwellmark.plans.cleaning_sql import IN_SEGMENT, WITH_SALES
from dwellmark.sources.files import Folder
from dwellmark.streaming import aggregates, aggregates_sql
from dwellmark.streaming.answers import stream_score_requests
from dwellmark.streaming.answers_sql import STREAM_SCORE_REQUESTS
from dwellmark.streaming.extracts import stream_new_extracts
from dwellmark.streaming.extracts_sql import STREAM_NEW_EXTRACTS
from tests import builders
from tests.builders import append_parquet_files
from tests.support import (
    assert_matches_sql,
    fail_on_calls,
    is_near_quantile,
    collect_sorted,
    settings,
    query_sorted_values,
)


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_stream_with_crash(spark, job, table: str, base_dir: Path):
    """Stream a table in three randomized chunks, simulate a crash after the second, and return the final result."""
    tables = builders.make_edge_case_tables()
    rows = tables.pop(table)
    random.Random(0).shuffle(rows)
    data_dir = append_parquet_files(base_dir, **tables, **{table: rows[0::3]})
    append_parquet_files(base_dir, **{table: rows[1::3]})
    job(spark, data_dir, str(base_dir / "out"), files_per_batch=1)
    uncommit_last_batch(base_dir / "out")
    append_parquet_files(base_dir, **{table: rows[2::3]})
    return job(spark, data_dir, str(base_dir / "out"), files_per_batch=1)


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (
            aggregates.stream_first_listings,
            "sold_listings",
            aggregates_sql.STREAM_FIRST_LISTINGS,
        ),
        (
            aggregates.stream_model_errors,
            "past_estimates",
            aggregates_sql.STREAM_MODEL_ERRORS,
        ),
        (stream_score_requests, "price_requests", STREAM_SCORE_REQUESTS),
    ],
    ids=["first listings", "model errors", "requests"],
)
def test_streams_match_sql_after_crash_recovery(spark, tmp_path, job, table, sql):
    assert_matches_sql(
        run_stream_with_crash(spark, job, table, tmp_path), str(tmp_path), sql
    )
    assert not spark.streams.active


def test_long_stream_matches_sql_across_snapshots(spark, tmp_path):
    for batch_id in range(19):
        append_parquet_files(
            tmp_path,
            sold_listings=[
                builders.make_sale(-batch_id, listing_id=f"L{batch_id % 7}")
            ],
        )
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        result = aggregates.stream_first_listings(
            spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
        )
    assert len(list(tmp_path.glob("out/table/*/snapshot"))) == 2
    assert_matches_sql(result, str(tmp_path), aggregates_sql.STREAM_FIRST_LISTINGS)


def test_monthly_medians(spark, tmp_path):
    result = run_stream_with_crash(
        spark, aggregates.stream_monthly_medians, "sold_listings", tmp_path
    ).collect()
    prices_by_group = query_sorted_values(
        str(tmp_path),
        f"""{WITH_SALES} SELECT zip_prefix, date_trunc('month', close_date)::DATE AS month, close_price FROM sales
        WHERE {IN_SEGMENT} AND zip_prefix NOTNULL AND month NOTNULL AND close_price NOTNULL""",
    )
    assert sorted(row[:2] for row in result) == sorted(prices_by_group)
    for row in result:
        prices = prices_by_group[row[:2]]
        assert (row.sale_count, row.mean_price) == (
            len(prices),
            pytest.approx(sum(prices) / len(prices)),
        )
        assert is_near_quantile(row.median_price, prices, 0.5, 0.01)


def test_extracts_are_loaded_exactly_once_across_failures(
    spark, odd_tables, tmp_path, monkeypatch
):
    landing_dir = builders.write_extracts(
        tmp_path / "landing", builders.make_edge_case_extracts()
    )

    def run_stream():
        return stream_new_extracts(
            spark, odd_tables, str(tmp_path / "out"), landing_dir, files_per_batch=3
        )

    monkeypatch.setattr(Folder, "write_json", fail_on_calls({2}, Folder.write_json))
    with pytest.raises(StreamingQueryException, match="staged"):
        run_stream()
    run_stream()
    uncommit_last_batch(tmp_path / "out")
    assert_matches_sql(run_stream(), odd_tables, STREAM_NEW_EXTRACTS)


@pytest.mark.parametrize(
    "order", [(0, 1, 2), (2, 1, 0)], ids=["headers first", "headers last"]
)
def test_extracts_split_across_batches_load_without_data_loss(spark, tmp_path, order):
    def run_stream():
        return stream_new_extracts(
            spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
        )

    append_parquet_files(tmp_path, sold_listings=[])
    lines = builders.extract_lines(builders.make_edge_case_extracts())
    for chunk_id in order:
        append_parquet_files(
            tmp_path,
            extract_lines=[
                line for line in lines if (line["line_no"] - 1) % 3 == chunk_id
            ],
        )
        if chunk_id == 1:
            run_stream()
            uncommit_last_batch(tmp_path / "out")
    result = run_stream()
    assert result._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert_matches_sql(result, str(tmp_path), STREAM_NEW_EXTRACTS)


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    data_dir = append_parquet_files(
        tmp_path, sold_listings=[builders.make_sale(5, listing_id="A")]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            aggregates.stream_first_listings, spark, data_dir, poll_every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_files(
                tmp_path, sold_listings=[builders.make_sale(2, listing_id="A")]
            )
            query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted(
            future.result(), "listing_id", "row_id", "occurrences"
        ) == [("A", 2, 2)]
