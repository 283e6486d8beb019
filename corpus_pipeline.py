"""Training data pipeline: filter, deduplicate, decontaminate and tokenize raw documents."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("ngram_jaccard_join", stages.keep_one_of_each_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("bpe_encoding", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the remaining documents' token ids."""
    return stages.run_stages(spark, sf_dir, STAGES)
