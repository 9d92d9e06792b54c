"""Tests for extract parsing and incremental ingestion, including reruns and failure recovery."""

import pytest

from dwellmark.plans import ingestion, ingestion_sql
from dwellmark.sources.files import Folder
from tests.builders import (
    append_parquet_files,
    extract_lines,
    make_edge_case_extracts,
    make_sale,
    table,
    write_extracts,
)
from tests.support import assert_matches_sql, fail_on_calls, collect_sorted, settings

INCREMENTAL_JOBS = [
    "ingest_new_months",
    "merge_new_listings",
    "refresh_monthly_medians",
]


def incremental_run_sql(sql: str, condition: str) -> str:
    """Return the reference SQL for an incremental run, where ingestion flags only the months it adds as new."""
    return (
        f"SELECT * REPLACE ({condition} AS is_new) FROM ({sql})"
        if sql == ingestion_sql.INGEST_NEW_MONTHS
        else sql
    )


def test_undeclared_columns_preserve_raw_names_and_values(spark, tmp_path):
    files = {
        "HomesSold202601.csv": ["batch_month,city,Code,code", '7,Elm," 08",N/A'],
        "HomesSold202602.csv": ["city, code"],
    }
    undeclared_df = ingestion.load_undeclared_columns(
        spark, append_parquet_files(tmp_path, extract_lines=extract_lines(files))
    )
    assert collect_sorted(
        undeclared_df, "column_name", "batch_month", "in_header", "text_value"
    ) == [
        (" code", 202601, False, None),
        ("Code", 202601, True, " 08"),
        ("batch_month", 202601, True, "7"),
        ("code", 202601, True, None),
    ]


def test_initial_load_ingests_only_months_after_2025(spark, tmp_path):
    for month in (202512, 202601):
        (tmp_path / f"HomesSold{month}.csv").write_text("close_price\n5\n")
    data_dir = append_parquet_files(tmp_path / "tables", sold_listings=[])
    summary_df = ingestion.ingest_new_months(
        spark, data_dir, landing=str(tmp_path / "*.csv")
    )
    assert collect_sorted(summary_df) == [(202601, True, 1, 0, 5)]


@pytest.mark.parametrize("name, last_commit", list(zip(INCREMENTAL_JOBS, (1, 4, 4))))
def test_reruns_after_failed_commit_are_idempotent(
    spark, odd_tables, tmp_path, monkeypatch, name, last_commit
):
    job = getattr(ingestion, name)
    sql = getattr(ingestion_sql, name.upper())
    monkeypatch.setattr(
        Folder, "write_json", fail_on_calls({last_commit}, Folder.write_json)
    )
    with pytest.raises(OSError, match="staged"):
        job(spark, odd_tables, str(tmp_path))
    assert_matches_sql(job(spark, odd_tables, str(tmp_path)), odd_tables, sql)
    assert_matches_sql(
        job(spark, odd_tables, str(tmp_path)),
        odd_tables,
        incremental_run_sql(sql, "false"),
    )
