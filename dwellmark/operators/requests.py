"""Form defaults, bounds and allowed values for pricing requests. Supports both batch and streaming requests."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.conditions import Range
from dwellmark.operators.columns import create_local_df, unpivot_categorical
from dwellmark.operators.lookups import LookupTable
from dwellmark.operators.ranking import with_position

NOT_SPECIFIED = "Not specified"

# Maps each numeric form input's inclusive range to its default value.
NUMERIC_INPUTS = {
    Range("living_area", 500, 15_000): 2_000,
    Range("bedrooms_total", 1, 10): 3,
    Range("bathrooms_total_integer", 1, 10): 2,
    Range("lot_size_square_feet", 1_000, 1_000_000): 7_000,
    Range("age", 0, 250): 50,
    Range("garage_spaces", 0, 10): 2,
    Range("association_fee", 0, 10_000): 0,
}
FLAG_INPUTS = ("new_construction_yn", "pool_private_yn", "view_yn", "fireplace_yn")
CATEGORICAL_INPUTS = ("high_school_district", "flooring", "zip_prefix")

DEFAULTS = {
    **{bounds.column: default for bounds, default in NUMERIC_INPUTS.items()},
    **dict.fromkeys(FLAG_INPUTS, False),
    **dict.fromkeys(CATEGORICAL_INPUTS, NOT_SPECIFIED),
}


def get_allowed_values(train_df: DataFrame) -> DataFrame:
    """Return the distinct (`column_name`, `allowed_value`) pairs of the categorical inputs in the training data."""
    categories_df = unpivot_categorical(train_df, CATEGORICAL_INPUTS).where(
        F.col("category") != NOT_SPECIFIED
    )
    return categories_df.withColumnRenamed("category", "allowed_value").distinct()


def build_choice_lists(choices_df: DataFrame) -> DataFrame:
    """`known_choices` as the form lists them: sorted, after 'Not specified' at `list_position` 0."""
    numbered_df = with_position(
        choices_df, "list_position", ["allowed_value"], by=["column_name"]
    )
    defaults_df = create_local_df(
        choices_df.sparkSession,
        [(name, NOT_SPECIFIED, 0) for name in CATEGORICAL_INPUTS],
        numbered_df.schema,
    )
    return defaults_df.unionByName(numbered_df).withColumn(
        "list_position", F.col("list_position").cast("int")
    )


def build_choice_lookups(choices_df: DataFrame) -> dict[str, LookupTable]:
    """Convert the output of `get_allowed_values` or `build_choice_lists` into lookup tables for `validate`."""
    lookup = LookupTable.of(choices_df)
    return {
        name: lookup.where(F.col("column_name") == name).select(
            F.col("allowed_value").alias(name)
        )
        for name in CATEGORICAL_INPUTS
    }


def validate(
    requests_df: DataFrame, choice_lookups: Mapping[str, LookupTable]
) -> DataFrame:
    """Deduplicate requests, fill in defaults, and add `is_valid` and an alphabetical list of `failed_fields`.

    `choice_lookups` maps each categorical input to a table with its distinct allowed values in a column of that name.
    """
    df = _deduplicate_requests(requests_df.select("request_id", *DEFAULTS)).fillna(
        DEFAULTS
    )
    checks = {bounds.column: bounds.holds() for bounds in NUMERIC_INPUTS}
    for name in CATEGORICAL_INPUTS:
        is_default = F.col(name) == NOT_SPECIFIED
        lookup = choice_lookups[name].select(name, F.lit(True).alias(f"_known_{name}"))
        df = lookup.attach(df, [name], absent=is_default)
        checks[name] = is_default | F.col(f"_known_{name}").isNotNull()
    failed_fields = F.concat_ws(
        ",", *(F.when(~checks[name], name) for name in sorted(checks))
    )
    return df.withColumn("failed_fields", failed_fields).select(
        "request_id",
        (F.col("failed_fields") == "").alias("is_valid"),
        "failed_fields",
        *DEFAULTS,
    )


def _deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests by `request_id`.

    Streaming deduplication shuffles all duplicates of a request to the task that holds its state. A client stuck
    in a retry loop could overload that task, so each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["request_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    if requests_df.isStreaming:
        requests_df = requests_df.mapInArrow(deduplicate_batches, requests_df.schema)
    return requests_df.dropDuplicates(["request_id"])
