"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.operators.columns import create_local_df

SYLLABLES = ("ba", "ko", "ri", "tu", "me", "sa", "lo", "ni", "ve", "du", "é", "ün")

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """score features probability prediction label fingerprint component_id salt row copy key start stop
starts rest tokens codes place n_tokens size shard slot position block part vector rank lang_pred item_id a.b""".split()


def random_words(
    count: int, seed: int, syllables: Iterable[str] = SYLLABLES
) -> list[str]:
    rng, syllables = random.Random(seed), list(syllables)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(count: int, seed: int, syllables: Iterable[str] = SYLLABLES) -> str:
    return " ".join(random_words(count, seed, syllables))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("other").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        )
    )


def has_no_python_or_cross_join(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
