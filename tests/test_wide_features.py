"""Generated code for models with many features stays JIT-compilable, even with Spark's default settings."""

import pytest

from dwellmark.features.encoders import IndicatorModel
from dwellmark.operators.columns import build_feature_array
from dwellmark.sources.workspace import materialize
from tests.support import MAX_JIT_METHOD_BYTES, get_max_codegen_method_size

PREFIXES = IndicatorModel({"zip_prefix": [str(prefix) for prefix in range(901, 990)]})
FEATURES = PREFIXES.names("zip_prefix")


@pytest.fixture(scope="module")
def sales(spark):
    df = spark.range(180).selectExpr(
        "string(900 + id % 90) AS zip_prefix", "double(id % 90) AS label"
    )
    return PREFIXES.transform(materialize(df))


def test_feature_array_codegen_stays_within_jit_method_limit(sales):
    features_df = sales.select("label", build_feature_array(sales, FEATURES))
    assert get_max_codegen_method_size(features_df) <= MAX_JIT_METHOD_BYTES
    assert all(
        values == [label == offset for offset in range(1, 90)]
        for label, values in features_df.collect()
    )
