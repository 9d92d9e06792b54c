"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
FLAG = BooleanType()
ID = LongType()
INT = IntegerType()
NUMBER = DoubleType()
TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A sale record as delivered in the monthly extracts.
SALE_SCHEMA = _build_schema(
    listing_id=TEXT,
    property_type=TEXT,
    property_sub_type=TEXT,
    close_price=NUMBER,
    close_date=DATE,
    list_price=NUMBER,
    original_list_price=NUMBER,
    days_on_market=NUMBER,
    living_area=NUMBER,
    latitude=NUMBER,
    longitude=NUMBER,
    bedrooms_total=NUMBER,
    bathrooms_total_integer=NUMBER,
    lot_size_acres=NUMBER,
    lot_size_area=NUMBER,
    lot_size_square_feet=NUMBER,
    parking_total=NUMBER,
    main_level_bedrooms=NUMBER,
    association_fee=NUMBER,
    stories=NUMBER,
    garage_spaces=NUMBER,
    year_built=NUMBER,
    postal_code=TEXT,
    county_or_parish=TEXT,
    city=TEXT,
    mls_area_major=TEXT,
    high_school_district=TEXT,
    flooring=TEXT,
    levels=TEXT,
    association_fee_frequency=TEXT,
    attached_garage_yn=FLAG,
    view_yn=FLAG,
    pool_private_yn=FLAG,
    new_construction_yn=FLAG,
    fireplace_yn=FLAG,
    contract_status_change_date=DATE,
    purchase_contract_date=DATE,
    listing_contract_date=DATE,
    list_agent_first_name=TEXT,
    list_agent_last_name=TEXT,
    list_agent_full_name=TEXT,
    list_agent_email=TEXT,
    list_agent_aor=TEXT,
    list_office_name=TEXT,
    co_list_office_name=TEXT,
    co_list_agent_first_name=TEXT,
    co_list_agent_last_name=TEXT,
    buyer_agent_mls_id=TEXT,
    buyer_agent_first_name=TEXT,
    buyer_agent_last_name=TEXT,
    buyer_agent_aor=TEXT,
    buyer_office_name=TEXT,
    buyer_office_aor=TEXT,
    unparsed_address=TEXT,
    subdivision_name=TEXT,
    street_number_numeric=TEXT,
    waterfront_yn=FLAG,
    builder_name=TEXT,
    tax_annual_amount=NUMBER,
    public_remarks=TEXT,
)

# A sale record with its source file, line number and batch month.
EXTRACT_SCHEMA = StructType(
    [*_build_schema(file_name=TEXT, line_no=ID, batch_month=INT), *SALE_SCHEMA]
)

TABLE_SCHEMAS = {
    "sold_listings": StructType(
        [*_build_schema(row_id=ID, batch_month=INT), *SALE_SCHEMA]
    ),
    "extract_lines": _build_schema(
        file_name=TEXT, line_no=ID, arrived_at=TimestampNTZType(), line_text=TEXT
    ),
    "price_requests": _build_schema(
        request_id=ID,
        requested_at=TimestampNTZType(),
        living_area=NUMBER,
        bedrooms_total=INT,
        bathrooms_total_integer=NUMBER,
        lot_size_square_feet=NUMBER,
        age=INT,
        garage_spaces=INT,
        association_fee=NUMBER,
        new_construction_yn=FLAG,
        pool_private_yn=FLAG,
        view_yn=FLAG,
        fireplace_yn=FLAG,
        high_school_district=TEXT,
        flooring=TEXT,
        zip_prefix=TEXT,
    ),
    "past_estimates": _build_schema(
        estimate_id=ID,
        batch_month=INT,
        listing_id=TEXT,
        postal_code=TEXT,
        close_price=NUMBER,
        log_ols=NUMBER,
        log_tree=NUMBER,
        log_forest=NUMBER,
        log_boost_depth=NUMBER,
        log_boost_leaves=NUMBER,
    ),
    "model_trees": _build_schema(
        tree_id=ID,
        split_feature=ArrayType(TEXT),
        threshold=ArrayType(NUMBER),
        left_child=ArrayType(INT),
        right_child=ArrayType(INT),
        leaf_value=ArrayType(NUMBER),
    ),
    "shore_points": _build_schema(
        point_id=ID, point_name=TEXT, latitude=NUMBER, longitude=NUMBER
    ),
}
