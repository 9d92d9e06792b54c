"""DuckDB SQL equivalent of the extract stream's final output."""

from dwellmark.plans.ingestion_sql import WITH_EXTRACTS

STREAM_NEW_EXTRACTS = f"""{WITH_EXTRACTS}
SELECT file_name, line_no, batch_month, listing_id, close_price, close_date, living_area, latitude, longitude,
    main_level_bedrooms, postal_code, flooring, view_yn
FROM records"""
