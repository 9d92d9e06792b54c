"""Tests for the train/holdout split, the cleaning pipeline and their output tables."""

import pandas as pd
import pytest

from dwellmark import presets
from dwellmark.errors import UnusableDataError
from dwellmark.functions.conditions import Range
from dwellmark.operators.cleaning import CleaningPipeline, CleaningRules
from dwellmark.operators.splits import with_split
from dwellmark.plans import cleaning as jobs
from dwellmark.plans.features import export_prepared_csv, prepare_features
from dwellmark.sources.csv_files import read_csv
from dwellmark.sources.versions import get_published_version
from tests.builders import (
    EDGE_CASE_STRINGS,
    NAN,
    append_parquet_files,
    market,
    make_sale,
    table,
)
from tests.support import collect_sorted

HOLDOUT_SALE = make_sale(100, batch_month=202503)


def make_cleaning_pipeline(spark, rows, rules=None) -> CleaningPipeline:
    return CleaningPipeline(
        with_split(table(spark, "sold_listings", [*rows, HOLDOUT_SALE])), rules
    )


def test_rejection_reason_is_first_failed_step(spark):
    rows = [
        make_sale(1, property_type="Land", living_area=0.0),
        make_sale(2, close_price=NAN),
        make_sale(3, living_area=NAN),
        make_sale(4, longitude=118.0),
        make_sale(5, lot_size_square_feet=217_801.0),
        make_sale(7, listing_id="X", postal_code="10001"),
        make_sale(8, listing_id="X"),
        make_sale(
            9, listing_id="L5", lot_size_square_feet=217_800.0, garage_spaces=400.0
        ),
    ]
    pipeline = make_cleaning_pipeline(spark, rows)
    assert collect_sorted(pipeline.rejected(), "row_id", "reason", "kept_row_id") == [
        (1, "segment", None),
        (2, "price", None),
        (3, "living_area", None),
        (4, "location", None),
        (5, "rules", None),
        (7, "zip_prefix", None),
        (8, "duplicate", 7),
    ]
    assert collect_sorted(pipeline.cleaned(), "row_id") == [(9,), (100,)]


def test_zip_prefix_929_is_excluded_from_holdout_only(spark):
    rows = [
        make_sale(1, postal_code="92900"),
        make_sale(2, postal_code="92900", batch_month=202503),
    ]
    assert collect_sorted(make_cleaning_pipeline(spark, rows).cleaned(), "row_id") == [
        (1,),
        (100,),
    ]


def test_custom_rules_override_defaults(spark):
    garage_rule = Range("garage_spaces", at_most=100, allow_missing=True)
    rules = CleaningRules(plausible_values=(garage_rule,), price_accuracy=100)
    rows = [
        make_sale(1, garage_spaces=None),
        make_sale(2, garage_spaces=400.0),
        make_sale(3, bedrooms_total=0.0),
    ]
    assert collect_sorted(
        make_cleaning_pipeline(spark, rows, rules).cleaned(), "row_id"
    ) == [(1,), (3,), (100,)]


@pytest.mark.parametrize(
    "job", [jobs.split_train_holdout, jobs.clean_listings, prepare_features]
)
@pytest.mark.parametrize(
    "rows, message", [([], "no sales"), ([make_sale(1), make_sale(2)], "Two months")]
)
def test_jobs_fail_without_writing_on_fewer_than_two_months(
    spark, tmp_path, job, rows, message
):
    with pytest.raises(UnusableDataError, match=message):
        job(
            spark,
            append_parquet_files(tmp_path, sold_listings=rows),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_explicit_holdout_month_limits_training_to_earlier_months(spark, tmp_path):
    data_dir = append_parquet_files(
        tmp_path,
        sold_listings=[make_sale(1), make_sale(2, batch_month=202502), HOLDOUT_SALE],
    )
    summary_df = jobs.split_train_holdout(spark, data_dir, holdout_month=202502)
    assert collect_sorted(summary_df, "batch_month", "split") == [
        (202501, "train"),
        (202502, "holdout"),
    ]
    with pytest.raises(UnusableDataError, match="202504"):
        jobs.split_train_holdout(spark, data_dir, holdout_month=202504)


def test_cleaning_writes_each_split_and_the_funnel(spark, odd_tables, tmp_path):
    jobs.clean_listings(spark, odd_tables, str(tmp_path))
    output = get_published_version(spark, str(tmp_path))
    final_counts = dict(
        collect_sorted(
            output.read_table("funnel").where("step_no = 7"), "split", "rows_out"
        )
    )
    for split in ("train", "holdout"):
        split_df = output.read_table(f"sales/split={split}")
        assert split_df.count() == final_counts[split] > 0
        assert not set(split_df.columns) & set(presets.LEAKAGE_COLUMNS)


def test_sparse_columns_are_detected_on_train_and_dropped_from_both_splits(
    spark, tmp_path
):
    train_rows = [
        make_sale(
            i, city="Elm" if i < 2 else None, builder_name="Ash" if i < 1 else None
        )
        for i in range(10)
    ]
    data_dir = append_parquet_files(
        tmp_path,
        sold_listings=[
            *train_rows,
            HOLDOUT_SALE | {"city": None, "builder_name": "Ash"},
        ],
    )
    jobs.sparse_column_report(spark, data_dir, str(tmp_path / "out"))
    for split in ("train", "holdout"):
        columns = (
            get_published_version(spark, str(tmp_path / "out"))
            .read_table(f"sales/split={split}")
            .columns
        )
        assert "city" in columns and "builder_name" not in columns


def test_csv_export_preserves_special_characters_and_overwrites_on_rerun(
    spark, tmp_path
):
    # Synthetic strings that exercise CSV writer edge cases.
    texts = [
        *EDGE_CASE_STRINGS,
        None,
        "two\nlines",
        "cr\rlf\r\n",
        '"',
        '""',
        '\\"',
        "#note",
        "NA",
        "\ttab\t",
        "x" * 30_000,
    ]
    data_dir = append_parquet_files(
        tmp_path,
        sold_listings=[
            *(make_sale(i, city=text) for i, text in enumerate(texts)),
            HOLDOUT_SALE,
        ],
    )
    for _ in range(2):
        exported_df = jobs.export_clean_csv(
            spark, data_dir, str(tmp_path / "out")
        ).where("split = 'train'")
        assert collect_sorted(exported_df, "row_id", "city") == [
            (i, text or None) for i, text in enumerate(texts)
        ]
    inferred_df = read_csv(spark, str(tmp_path / "out" / "current"))
    assert inferred_df.count() == len(texts) + 1
    assert {("close_price", "double"), ("view_yn", "boolean")} <= set(
        inferred_df.dtypes
    )
    assert not set(inferred_df.columns) & {
        *presets.LEAKAGE_COLUMNS,
        *presets.IDENTITY_COLUMNS,
    }


@pytest.mark.parametrize("job", [jobs.export_clean_csv, export_prepared_csv])
def test_external_reader_sees_only_latest_export_at_stable_paths(spark, tmp_path, job):
    def read_exported_ids(dir_pattern: str) -> list[int]:
        files = tmp_path.glob(f"out/{dir_pattern}/split=*/*.csv")
        return sorted(row_id for file in files for row_id in pd.read_csv(file).row_id)

    ids_by_run = []
    for row_count in (200, 90):
        result_df = job(
            spark,
            append_parquet_files(
                tmp_path / str(row_count), sold_listings=market(row_count)
            ),
            str(tmp_path / "out"),
        )
        ids_by_run.append(sorted(row.row_id for row in result_df.collect()))
        assert read_exported_ids("current") == ids_by_run[-1] != []
    assert read_exported_ids("superseded*") == ids_by_run[0] != ids_by_run[1]


def test_export_does_not_overwrite_unmanaged_directory(spark, small_tables, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        jobs.export_clean_csv(spark, small_tables, str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["current"]
