"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenise."""

from pyspark.sql import DataFrame, SparkSession

from cellweave.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_dedup", stages.drop_exact_copies),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("mix_sources", stages.mix_sources),
    ("bpe", stages.tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    return stages.run_stages(spark, sf_dir, STAGES)
