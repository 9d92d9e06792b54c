"""DuckDB SQL equivalent of the cross-validation fold assignment."""

from dwellmark.plans.cleaning_sql import WITH_CLEANED

ASSIGN_CV_FOLDS = f"""{WITH_CLEANED}
SELECT row_id, row_number() OVER load_order AS load_position, (ntile(5) OVER load_order)::INT AS fold_no
FROM cleaned WHERE split = 'train' WINDOW load_order AS (ORDER BY batch_month, row_id)"""
