"""Job configuration for the target market: single-family home sales in California.

Operators take column names and thresholds as arguments; the jobs in `plans` and `streaming` pass them these values.
"""

from dwellmark.functions.conditions import Range

SEED = 222

# Rows are ordered by source extract month, then by the ID assigned at ingestion.
LOAD_ORDER = ("batch_month", "row_id")

# Latest loaded batch month to assume when the sales table is empty.
DEFAULT_BATCH_MONTH = 202512

# Bootstrapping from extracts alone loads the months after this one.
MONTH_BEFORE_HISTORY = 202412

# The market segment to model.
SEGMENT = {"property_type": "Residential", "property_sub_type": "SingleFamilyResidence"}

# Prices outside these quantiles are treated as data entry errors or non-market sales.
PRICE_QUANTILES = (0.005, 0.995)

# The state's bounding box in degrees, and the range of its ZIP prefixes.
STATE_BOUNDING_BOX = (Range("latitude", 32.5, 42.0), Range("longitude", -124.5, -114.0))
STATE_ZIP_PREFIX_RANGE = (900, 961)

# ZIP prefixes excluded from the holdout month only.
HOLDOUT_EXCLUDED_PREFIXES = ("929",)

# Plausible ranges for property attributes. 217,800 square feet is five acres. Garage spaces are unbounded.
VALID_RANGES = (
    Range("bedrooms_total", above=0),
    Range("bathrooms_total_integer", above=0),
    Range("lot_size_acres", above=0),
    Range("lot_size_area", above=0),
    Range("lot_size_square_feet", above=0, at_most=217_800),
    Range("parking_total", 0, 50),
)

# Columns whose missing percentage in the training split exceeds this threshold are dropped.
MAX_MISSING_PCT = 80

# Columns that leak the target (closing price).
LEAKAGE_COLUMNS = ("list_price", "original_list_price", "days_on_market")

# Contract dates and agent, office and address details, which no model uses.
IDENTITY_COLUMNS = (
    "contract_status_change_date",
    "purchase_contract_date",
    "listing_contract_date",
    "list_agent_first_name",
    "list_agent_last_name",
    "list_agent_full_name",
    "list_agent_email",
    "list_agent_aor",
    "list_office_name",
    "co_list_office_name",
    "co_list_agent_first_name",
    "co_list_agent_last_name",
    "buyer_agent_mls_id",
    "buyer_agent_first_name",
    "buyer_agent_last_name",
    "buyer_agent_aor",
    "buyer_office_name",
    "buyer_office_aor",
    "unparsed_address",
    "subdivision_name",
    "street_number_numeric",
)

# Property attribute columns, grouped by type for profiling.
NUMERIC_COLUMNS = (
    "close_price",
    "living_area",
    "latitude",
    "longitude",
    "bedrooms_total",
    "bathrooms_total_integer",
    "lot_size_acres",
    "lot_size_area",
    "lot_size_square_feet",
    "parking_total",
    "main_level_bedrooms",
    "association_fee",
    "stories",
    "garage_spaces",
    "year_built",
)
TEXT_COLUMNS = (
    "county_or_parish",
    "city",
    "mls_area_major",
    "high_school_district",
    "flooring",
    "levels",
    "association_fee_frequency",
)
FLAG_COLUMNS = (
    "attached_garage_yn",
    "view_yn",
    "pool_private_yn",
    "new_construction_yn",
    "fireplace_yn",
)
CATEGORY_COLUMNS = (*TEXT_COLUMNS, "stories", *FLAG_COLUMNS)

# Input columns for each fitted preprocessing stage.
MEDIAN_IMPUTED = (
    "main_level_bedrooms",
    "association_fee",
    "stories",
    "garage_spaces",
    "year_built",
)
MODE_IMPUTED = (
    "association_fee_frequency",
    "flooring",
    "high_school_district",
    "mls_area_major",
    "levels",
    "city",
    *FLAG_COLUMNS,
)
TARGET_ENCODED = ("high_school_district", "flooring")
STANDARDIZED = ("living_area", "lot_size_square_feet", "association_fee")

# `levels` is multi-valued; it is reduced to the first match in this priority order.
LEVEL_PRIORITY = ("ThreeOrMore", "Two", "One", "MultiSplit")

# Property age is computed relative to this year.
AGE_REFERENCE_YEAR = 2026

# (latitude, longitude) of the coast at Santa Monica, the Golden Gate, San Diego, Monterey and Eureka.
COAST_ANCHORS = (
    (34.0100, -118.4960),
    (37.8199, -122.4786),
    (32.7157, -117.1611),
    (36.6002, -121.8947),
    (40.8021, -124.1637),
)

# Model label and features. The named features are followed by one indicator per ZIP prefix.
LABEL = "log_close_price"
NAMED_FEATURES = (
    "flooring_target_mean",
    "view_yn",
    "pool_private_yn",
    "living_area_std",
    "attached_garage_yn",
    "parking_total",
    "age",
    "bathrooms_total_integer",
    "bedrooms_total",
    "fireplace_yn",
    "levels_final_one",
    "levels_final_two",
    "levels_final_three_or_more",
    "main_level_bedrooms",
    "new_construction_yn",
    "garage_spaces",
    "high_school_district_target_mean",
    "lot_size_square_feet_std",
    "association_fee_frequency_monthly",
    "association_fee_frequency_quarterly",
    "association_fee_frequency_semi_annually",
    "stories_2_0",
    "association_fee_std",
    "dist_to_coast_km",
    "latitude",
    "longitude",
)

# Model names, the model used to score requests, and the blend weights (applied on the log scale).
MODELS = ("ols", "tree", "forest", "boost_depth", "boost_leaves")
SERVED_MODEL = "boost_leaves"
BLENDS = {
    "blend_equal": {"log_boost_leaves": 1, "log_boost_depth": 1, "log_forest": 1},
    "blend_weighted": {
        "log_boost_leaves": 0.8,
        "log_boost_depth": 0.1,
        "log_forest": 0.1,
    },
}

# Upper bounds and labels of the price bands; the last band has no upper bound.
PRICE_BAND_EDGES = (500_000, 1_000_000, 2_000_000, 5_000_000)
PRICE_BAND_LABELS = ("< $500k", "$500k–1M", "$1M–2M", "$2M–5M", "> $5M")
