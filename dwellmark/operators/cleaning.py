"""Clean raw closing records for model training in seven steps, and report the rows that each step removes."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.functions.conditions import Range, all_of, has_values, within_ranges
from dwellmark.functions.prices import log_price
from dwellmark.functions.statistics import percentage
from dwellmark.functions.text import prefix_between, zip_prefix
from dwellmark.operators.columns import nan_to_null, union_by_name
from dwellmark.operators.duplicates import DuplicateKeys, deduplicate
from dwellmark.operators.outliers import QuantileBounds
from dwellmark.operators.splits import is_train

CLEANING_STEPS = (
    "segment",
    "price",
    "living_area",
    "location",
    "rules",
    "duplicate",
    "zip_prefix",
)
STEP_NUMBERS = {step: number for number, step in enumerate(CLEANING_STEPS, start=1)}
DEDUP_KEYS = ("listing_id", "split")
ACCEPTED_PREFIX = "_accepted_prefix"


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for each cleaning step. Set `price_accuracy` to use approximate price quantiles."""

    segment: dict[str, str] = field(default_factory=presets.SEGMENT.copy)
    price_quantiles: tuple[float, float] = presets.PRICE_QUANTILES
    price_accuracy: int | None = None
    living_area: Range = Range("living_area", above=0)
    location: tuple[Range, ...] = presets.STATE_BOUNDING_BOX
    plausible_values: tuple[Range, ...] = presets.VALID_RANGES
    prefixes: tuple[int, int] = presets.STATE_ZIP_PREFIX_RANGE
    holdout_excluded_prefixes: tuple[str, ...] = presets.HOLDOUT_EXCLUDED_PREFIXES


class CleaningPipeline:
    """Clean sales that have a `split` column. Both splits are cleaned independently in a single query plan.

    Step order matters: price quantiles are computed over every sale in the segment, including those removed later, and
    deduplication keeps a listing's first valid record even if the ZIP prefix filter then removes it.
    """

    def __init__(self, sales_df: DataFrame, rules: CleaningRules | None = None):
        rules = rules or CleaningRules()
        in_segment = has_values(rules.segment)
        price_bounds = QuantileBounds.measure(
            sales_df.where(in_segment),
            "close_price",
            rules.price_quantiles,
            rules.price_accuracy,
        )
        self._sales = sales_df
        self._row_tests = {
            "segment": in_segment,
            "price": price_bounds.hold(),
            "living_area": rules.living_area.holds(),
            "location": within_ranges(rules.location),
            "rules": within_ranges(rules.plausible_values),
        }
        is_excluded = ~is_train() & zip_prefix().isin(*rules.holdout_excluded_prefixes)
        self._prefix_accepted = (
            prefix_between(zip_prefix(), *rules.prefixes) & ~is_excluded
        )

    def plausible(self) -> DataFrame:
        """Return the rows that pass steps 1 to 5, with NaN replaced by null and leakage columns dropped."""
        return nan_to_null(
            self._sales.where(all_of(self._row_tests.values())).drop(
                *presets.LEAKAGE_COLUMNS
            )
        )

    def deduplicated(self) -> DataFrame:
        """Return the rows that pass steps 1 to 6, used for exploratory analysis and sparse column detection."""
        return deduplicate(self.plausible(), DEDUP_KEYS, presets.LOAD_ORDER)

    def cleaned(self) -> DataFrame:
        """Return the rows that pass all steps, with `zip_prefix` and the label added."""
        return self.finish(self.deduplicated())

    def with_accepted_prefix(self, deduplicated_df: DataFrame) -> DataFrame:
        """Add `ACCEPTED_PREFIX`, null for rows that fail step 7. Storing it avoids parsing ZIP codes on every scan."""
        return deduplicated_df.withColumn(
            ACCEPTED_PREFIX, F.when(self._prefix_accepted, zip_prefix())
        )

    def finish(self, deduplicated_df: DataFrame) -> DataFrame:
        """Apply step 7 to the caller's materialized copy of `deduplicated()`, with or without `ACCEPTED_PREFIX`."""
        prefix = zip_prefix()
        is_accepted = self._prefix_accepted
        if ACCEPTED_PREFIX in deduplicated_df.columns:
            prefix = F.col(ACCEPTED_PREFIX)
            is_accepted = F.col(ACCEPTED_PREFIX).isNotNull()
        derived_cols = {"zip_prefix": prefix, presets.LABEL: log_price("close_price")}
        return (
            deduplicated_df.where(is_accepted)
            .withColumns(derived_cols)
            .drop(ACCEPTED_PREFIX)
        )

    def funnel(self) -> DataFrame:
        """Return input, removed and output row counts per split and step, computed in a single scan."""
        checked_df = self._sales.select(
            *DEDUP_KEYS,
            self._failed_row_test().alias("failed_at"),
            F.struct(
                *presets.LOAD_ORDER, self._prefix_accepted.alias("accepted")
            ).alias("report"),
        )
        is_valid = F.col("failed_at").isNull()
        # Group valid rows by listing and invalid rows by the step that removes them.
        grouped_df = checked_df.groupBy(
            "split", "failed_at", F.when(is_valid, F.col("listing_id"))
        ).agg(
            F.count("*").alias("reports"),
            F.min("report")["accepted"].alias("first_accepted"),
        )
        remaining_counts = [
            F.sum("reports"),
            *(
                F.sum(
                    F.when(
                        is_valid | (F.col("failed_at") > STEP_NUMBERS[step]),
                        F.col("reports"),
                    ).otherwise(0)
                )
                for step in self._row_tests
            ),
            F.count_if(is_valid),
            F.count_if(is_valid & F.col("first_accepted")),
        ]
        steps_df = (
            grouped_df.groupBy("split")
            .agg(F.array(*remaining_counts).alias("rows_left"))
            .withColumn("step_no", F.explode(F.lit(list(STEP_NUMBERS.values()))))
        )
        raw_count, rows_in, rows_out = (
            F.get("rows_left", idx)
            for idx in (0, F.col("step_no") - 1, F.col("step_no"))
        )
        return steps_df.select(
            "split",
            "step_no",
            rows_in.alias("rows_in"),
            (rows_in - rows_out).alias("rows_removed"),
            rows_out.alias("rows_out"),
            percentage(raw_count - rows_out, raw_count).alias("removed_so_far_pct"),
        )

    def rejected(self) -> DataFrame:
        """Return the full rejected rows with `step_no`, `reason` and, for duplicates, the retained `kept_row_id`."""
        checked_df = self._sales.withColumn("step_no", self._failed_row_test())
        valid_df = self._sales.where(all_of(self._row_tests.values()))
        flagged_df = DuplicateKeys(
            valid_df, DEDUP_KEYS, presets.LOAD_ORDER
        ).with_first_id("kept_row_id")
        rejection_step = F.when(
            F.col("kept_row_id").isNotNull(), STEP_NUMBERS["duplicate"]
        ).when(~self._prefix_accepted, STEP_NUMBERS["zip_prefix"])
        rejected_df = union_by_name(
            [checked_df, flagged_df.withColumn("step_no", rejection_step)]
        ).dropna(subset=["step_no"])
        return rejected_df.withColumn(
            "reason", F.element_at(F.lit(list(CLEANING_STEPS)), F.col("step_no"))
        )

    def _failed_row_test(self) -> Column:
        """Return the number of the first row-level check (steps 1 to 5) that fails, or null if all pass."""
        return F.coalesce(
            *(
                F.when(~condition, STEP_NUMBERS[step])
                for step, condition in self._row_tests.items()
            )
        )
