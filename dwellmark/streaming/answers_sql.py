"""DuckDB SQL equivalent of the pricing stream's final output, which is the same as the batch job's."""

from dwellmark.plans.pricing_sql import SCORE_REQUESTS

STREAM_SCORE_REQUESTS = SCORE_REQUESTS
