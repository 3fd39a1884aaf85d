"""Synthetic documents for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.operators.skew import BROADCAST_ROWS_SETTING
from cellweave.sources.scratch import materialize
from tests.support import make_df

# Disable broadcasts to force the query plans used for a large corpus.
NO_BROADCAST = {BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "score label kept digest fingerprint size key row identity n_rows copies ids a.b".split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate lines of random words, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    syllables = "an be ci do el fa gu hi jo ka lé mü".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, n_words, 12)
    )


LONG_TEXT = generate_text(0, 250_000)
EDGE_CASE_ROWS = [
    (1, generate_text(1), "web"),
    (1, generate_text(1), "web"),
    (2, generate_text(1), "books"),
    (3, None, "web"),
    (4, "", None),
    (5, " \t\n ", "web"),
    (6, LONG_TEXT, "books"),
    (7, "Émile 🙂 数据 <|endoftext|> it's", None),
    (8, generate_text(2), "web"),
    (8, generate_text(3), "web"),
    (9, generate_text(4), "Zed"),
    (9, generate_text(4), "Zed"),
    (None, generate_text(2), "web"),
    (None, generate_text(5), "web"),
    (None, None, None),
    (-(2**63), "one", "web"),
    (2**63 - 1, "ONE", "web"),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Materialize ``(doc_id, text[, source])`` rows, adding columns with conflicting names."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    docs_df = make_df(
        spark, "doc_id bigint, text string, source string", rows_with_source
    ).coalesce(3)
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return materialize(
        docs_df.select(
            "*", F.length("text").cast("bigint").alias("n_chars"), *extra_columns
        )
    )
