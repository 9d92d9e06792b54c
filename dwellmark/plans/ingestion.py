"""Jobs that audit landed extracts and load their records into persisted tables.

Extracts are read from `landing` (a folder of CSV files or a `Landing`) if given, or else the `extract_lines` table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwellmark import presets
from dwellmark.functions.sql_text import string_array_literal
from dwellmark.operators.columns import nan_to_null
from dwellmark.operators.duplicates import deduplicate
from dwellmark.operators.lookups import LookupTable, null_safe_join
from dwellmark.operators.quantiles import median, summarize
from dwellmark.operators.trends import PANEL_KEYS, select_market_sales, monthly_medians
from dwellmark.sources.extracts import Extracts
from dwellmark.sources.files import Folder
from dwellmark.sources.held_sales import HeldSales, newest_month
from dwellmark.sources.keyed_table import KeyedTable
from dwellmark.sources.landing import Landing, file_status, landing_at
from dwellmark.sources.schemas import SALE_SCHEMA
from dwellmark.sources.tables import read_sales
from dwellmark.sources.versions import VersionedOutput, publish
from dwellmark.sources.workspace import ScratchSpace, resolve_output_folder

__all__ = [
    "extract_file_manifest",
    "extract_header_drift",
    "extract_parse_audit",
    "infer_extract_schema",
    "ingest_new_months",
    "load_monthly_extracts",
    "load_undeclared_columns",
    "merge_new_listings",
    "refresh_monthly_medians",
]

RECORD_ORDER = ("batch_month", "file_name", "line_no")
MEDIANS_SCHEMA = "zip_prefix string, close_month date, sale_count long, median_price double, outcome string"

# Metadata file in each table version that stores its watermark: the latest batch month processed.
MERGED_MONTH = "newest_month.json"


def _read_all_extracts(
    spark: SparkSession, data_dir: str, landing: Landing | str | None
) -> Extracts:
    return Extracts(landing_at(spark, data_dir, landing).lines())


def _read_last_merged_month(versions: VersionedOutput) -> int:
    return versions.latest().read_json(MERGED_MONTH)


def _read_records_after(month: int, landing: Landing) -> DataFrame:
    return Extracts(landing.lines(newer_than=month)).records()


def extract_file_manifest(
    spark: SparkSession, data_dir: str, landing: Landing | str | None = None
) -> DataFrame:
    """List each landed file with its batch month, data line count and whether the next ingestion would load it."""
    lines_df = landing_at(spark, data_dir, landing).lines()
    data_line_count = F.count_if((F.col("line_no") > 1) & (F.col("line_text") != ""))
    files_df = lines_df.groupBy("file_name", "batch_month").agg(
        data_line_count.alias("data_lines")
    )
    status = file_status(newest_month(read_sales(spark, data_dir)))
    return files_df.select(
        "file_name", "batch_month", status.alias("status"), "data_lines"
    )


def extract_header_drift(
    spark: SparkSession, data_dir: str, landing: Landing | str | None = None
) -> DataFrame:
    """Report each extract's missing, extra and reordered columns to detect schema drift before loading."""
    return _read_all_extracts(spark, data_dir, landing).header_drift()


def infer_extract_schema(
    spark: SparkSession, data_dir: str, landing: Landing | str | None = None
) -> DataFrame:
    """Infer each extract's column types from all of its values, as a starting point for a new feed's schema."""
    return _read_all_extracts(spark, data_dir, landing).inferred_types()


def extract_parse_audit(
    spark: SparkSession, data_dir: str, landing: Landing | str | None = None
) -> DataFrame:
    """Count each extract's lines by parse status, along with the values that become null when cast."""
    return _read_all_extracts(spark, data_dir, landing).parse_audit()


def load_monthly_extracts(
    spark: SparkSession, data_dir: str, landing: Landing | str | None = None
) -> DataFrame:
    """Read all extracts with valid file names into one typed DataFrame, matching columns by name.

    Every record keeps its file name, line number and batch month. Empty and malformed lines are skipped.
    """
    return _read_all_extracts(spark, data_dir, landing).records()


def load_undeclared_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: Landing | str | None = None,
) -> DataFrame:
    """Write all records to one table, preserving columns outside the declared schema as strings.

    Return one row per record and undeclared column, with the reloaded value and whether the source file has the column.
    """
    extracts = _read_all_extracts(spark, data_dir, landing)
    undeclared_cols = extracts.undeclared_names()
    with publish(spark, output_dir, "records") as folder:
        records_df = folder.write_table(
            "records",
            extracts.records(with_undeclared=True),
            partition_by=["batch_month"],
        )
        folder.write_json("undeclared_columns.json", undeclared_cols)
    return records_df.withColumn(
        "column_name", F.explode(string_array_literal(undeclared_cols))
    ).selectExpr(
        "file_name",
        "line_no",
        "column_name",
        "batch_month",
        "map_contains_key(undeclared, column_name) AS in_header",
        "undeclared[column_name] AS text_value",
    )


def ingest_new_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: Landing | str | None = None,
    floor: int = presets.DEFAULT_BATCH_MONTH,
) -> DataFrame:
    """Append the months after the watermark to the stored sales and return a summary per batch month.

    The watermark is the latest stored month, or `floor` if nothing is stored. Files for an already stored month are
    ignored, even if they are new or corrected. Ingestion is atomic and idempotent: neither an interrupted run nor a
    rerun adds rows. `is_new` flags the months added by this run.
    """
    store = HeldSales(
        read_sales(spark, data_dir),
        VersionedOutput(resolve_output_folder(spark, output_dir, "ingests")),
    )
    watermark = store.ingest(landing_at(spark, data_dir, landing), floor)
    return (
        nan_to_null(store.read())
        .groupBy("batch_month", (F.col("batch_month") > watermark).alias("is_new"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("listing_id").alias("listing_count"),
            F.sum("close_price").alias("price_sum"),
        )
    )


def merge_new_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: Landing | str | None = None,
) -> DataFrame:
    """Merge new months into a persisted table that holds the earliest record for each listing.

    The merge is insert-only because existing listings never change. The table stores its latest processed month as a
    watermark, and only later extracts are read.
    """
    versions = VersionedOutput(resolve_output_folder(spark, output_dir, "listings"))

    def deduplicate_listings(
        df: DataFrame, order_by: tuple[str, ...], inserted: bool
    ) -> DataFrame:
        deduped_df = deduplicate(df, ["listing_id"], order_by)
        return nan_to_null(
            deduped_df.select(
                "batch_month", *SALE_SCHEMA.names, F.lit(inserted).alias("inserted")
            )
        )

    sales_df = read_sales(spark, data_dir)
    history_df = deduplicate_listings(sales_df, presets.LOAD_ORDER, inserted=False)
    if not versions.latest_number():
        with versions.new() as version:
            version.write_table("listings", history_df)
            version.write_json(MERGED_MONTH, newest_month(sales_df))
    existing_ids_df = versions.read_appended("listings", history_df.schema).select(
        "listing_id"
    )
    watermark = _read_last_merged_month(versions)
    with ScratchSpace(spark) as scratch, versions.new() as version:
        records_df = scratch.table(
            _read_records_after(watermark, landing_at(spark, data_dir, landing))
        )
        incoming_df = deduplicate_listings(records_df, RECORD_ORDER, inserted=True)
        version.write_table(
            "listings",
            null_safe_join(incoming_df, existing_ids_df, ["listing_id"], "left_anti"),
        )
        version.write_json(MERGED_MONTH, newest_month(records_df, watermark))
    return versions.read_appended("listings", history_df.schema).select(
        "listing_id",
        "batch_month",
        "close_date",
        "close_price",
        "postal_code",
        "inserted",
    )


def refresh_monthly_medians(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: Landing | str | None = None,
) -> DataFrame:
    """Incrementally refresh a table of exact median prices per ZIP prefix and closing month from new extracts.

    Only groups with new sales are recomputed and upserted. Late-arriving sales update earlier months. Each refresh
    persists the prices it loaded, so no extract is read twice. `outcome` indicates whether a row was 'kept' from
    `sold_listings`, 'updated' by extracts or 'inserted' from extracts alone.
    """
    sales_df = read_sales(spark, data_dir)
    base_df = select_market_sales(sales_df)
    versions = VersionedOutput(
        resolve_output_folder(spark, output_dir, "monthly_medians")
    )
    medians_table = KeyedTable(versions, StructType.fromDDL(MEDIANS_SCHEMA), PANEL_KEYS)

    def write_refresh_state(
        incoming_df: DataFrame, watermark: int, version: Folder
    ) -> None:
        version.write_table("arrived", incoming_df)
        version.write_json(MERGED_MONTH, watermark)

    if not versions.latest_number():
        initial_df = monthly_medians(base_df).withColumn("outcome", F.lit("kept"))
        medians_table.upsert(
            initial_df,
            also=partial(write_refresh_state, base_df.limit(0), newest_month(sales_df)),
        )
    watermark = _read_last_merged_month(versions)
    with ScratchSpace(spark) as scratch:
        input_cols = (
            "batch_month",
            *presets.SEGMENT,
            "postal_code",
            "close_date",
            "close_price",
        )
        records_df = scratch.table(
            _read_records_after(watermark, landing_at(spark, data_dir, landing)).select(
                *input_cols
            )
        )
        incoming_df = select_market_sales(records_df)
        prior_batches_df = versions.read_appended("arrived", base_df.schema).withColumn(
            "is_held", F.lit(False)
        )
        existing_df = base_df.withColumn("is_held", F.lit(True)).unionByName(
            prior_batches_df
        )
        affected_df = LookupTable.of(incoming_df.select(*PANEL_KEYS).distinct()).attach(
            existing_df, PANEL_KEYS, "left_semi"
        )
        updates_df = summarize(
            affected_df.unionByName(incoming_df.withColumn("is_held", F.lit(False))),
            PANEL_KEYS,
            sale_count=F.count("*"),
            median_price=median("close_price"),
            outcome=F.when(F.bool_or("is_held"), "updated").otherwise("inserted"),
        )
        medians_table.upsert(
            updates_df,
            also=partial(
                write_refresh_state, incoming_df, newest_month(records_df, watermark)
            ),
        )
    return medians_table.read()
