"""Pipeline stages from raw documents to token ids. Each stage consumes the previous stage's output.

All but the last preserve their input columns. ``data_dir`` contains the labels and benchmark tables.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.bpe import BytePairCodec
from stationlake.llm.decontamination import drop_leaks
from stationlake.llm.encoding import encode_documents
from stationlake.llm.jaccard import drop_near_duplicates
from stationlake.llm.jobs import GOOD_SCORE
from stationlake.llm.quality_model import score_quality, train_quality_model
from stationlake.llm.substring_dedup import remove_duplicate_substrings
from stationlake.llm.tables import held_out, read_corpus
from stationlake.llm.tasks import checkpoint_and_cleanup
from stationlake.session import apply_defaults

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train the quality classifier on the labelled documents, then drop documents that score below 0.7.

    Texts with no words are always dropped. If there is no usable training data, all others are kept.
    """
    model = train_quality_model(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out())
    )
    is_good = (
        F.col("quality_score") >= GOOD_SCORE
        if model.weights.any()
        else F.col("quality_score") > 0
    )
    return _unpack_extra_columns(
        score_quality(_pack_extra_columns(docs), model).where(is_good), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    apply_defaults(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 20 or more words that occur earlier, update ``n_chars``, and drop fully removed texts."""
    apply_defaults(spark)
    is_modified = F.col("n_removed") > 0
    deduped_df = remove_duplicate_substrings(_pack_extra_columns(docs)).where(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    if "n_chars" in docs.columns:
        updated_struct = F.col("rest").withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
        deduped_df = deduped_df.withColumn(
            "rest", F.when(is_modified, updated_struct).otherwise(F.col("rest"))
        )
    return _unpack_extra_columns(deduped_df, docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    return drop_leaks(docs, read_corpus(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``n_tokens`` and ``token_ids``."""
    return encode_documents(docs, BytePairCodec.load()).drop("text")


def run_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Apply named stages to ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus(spark, data_dir)
    for _, stage in stages:
        docs = checkpoint_and_cleanup(stage(spark, docs, data_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct to avoid name collisions with columns an operator adds."""
    extra_cols = (
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    )
    return docs.select("doc_id", "text", F.struct(*extra_cols).alias("rest"))


def _unpack_extra_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    return df.select(
        *(
            "text" if name == "text" else F.col("rest")[name].alias(name)
            for name in original_df.columns
        )
    )
