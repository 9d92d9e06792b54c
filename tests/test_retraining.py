"""Tests for the end-to-end jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from dwellmark.errors import MissingOutputError
from dwellmark.plans.features import prepare_features
from dwellmark.plans.ingestion import ingest_new_months
from tests.builders import (
    append_parquet_files,
    make_extract,
    extract_lines,
    market,
    write_extracts,
)
from tests.support import r_squared, collect_sorted


@pytest.fixture(scope="module")
def prepared_dir(spark, sample_tables, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    prepare_features(spark, sample_tables, output_dir)
    return output_dir


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write three months of existing sales, plus landing extracts for one new month and one redelivered month."""
    april_sales = [
        row | {"listing_id": f"April {row['row_id']}"}
        for row in market(150, months=[202504], seed=5)
    ]
    files = {
        "HomesSold202504.csv": make_extract(april_sales),
        "HomesSold202503.csv": make_extract(april_sales),
    }
    return append_parquet_files(
        tmp_path, sold_listings=market(600), extract_lines=extract_lines(files)
    )


def test_standalone_prepare_features_uses_ingested_month_as_holdout(
    spark, data_dir, tmp_path
):
    ingest_dir = str(tmp_path / "ingests")
    with pytest.raises(MissingOutputError):
        prepare_features(spark, data_dir, ingest_dir=ingest_dir)
    ingest_new_months(spark, data_dir, ingest_dir)
    prepared_df = prepare_features(spark, data_dir, ingest_dir=ingest_dir)
    assert collect_sorted(
        prepared_df.select("split", F.col("row_id") >= 600).distinct()
    ) == [("holdout", True), ("train", False)]
