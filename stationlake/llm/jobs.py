"""One job per operator: read the corpus, apply the operator with production settings, and return per-document results.

Texts and token ids are returned as SHA-256 digests so that runs are cheap to compare. Call the
operators directly for the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import chat
from stationlake.llm.bpe import BytePairCodec
from stationlake.llm.decontamination import find_leaks
from stationlake.llm.encoding import encode_documents
from stationlake.llm.jaccard import find_similar_groups
from stationlake.llm.language import identify_languages, train_language_model
from stationlake.llm.quality_model import score_quality, train_quality_model
from stationlake.llm.quality_rules import apply_quality_rules, profile_languages
from stationlake.llm.sharding import assign_shards
from stationlake.llm.substring_dedup import remove_duplicate_substrings
from stationlake.llm.tables import held_out, read_corpus

GOOD_SCORE = 0.7


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the nearest language for every text.

    ``score`` is the cosine similarity, and ``rejected`` flags predictions below the acceptance threshold.
    """
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("cosine").alias("score"),
        (F.col("language") != F.col("nearest_language")).alias("rejected"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and a slot within it, balancing the shards by byte size."""
    return assign_shards(read_corpus(spark, data_dir), shards=shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels of 75% of the documents and score every text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    model = train_quality_model(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out())
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every text through the tokenizer and return digests of the token ids and the decoded text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return encode_documents(
        docs, BytePairCodec.load(), packed=True, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(
    turns: DataFrame, turns_per_part: int = chat.TURNS_PER_PART
) -> DataFrame:
    """Format every conversation and return digests of the turns and loss spans parsed back from the output.

    Each part is parsed in the task that formatted it, and single-part conversations are hashed there too.
    SHA-256 cannot be computed in parallel, so the parts of longer conversations are shuffled together first.
    """
    formatted = F.col("formatted")
    is_single_part = F.col("n_turns") <= turns_per_part

    def hash_if_single_part(col_name: str) -> Column:
        return (
            F.when(is_single_part, F.sha2(col_name, 256))
            .otherwise(F.col(col_name))
            .alias(col_name)
        )

    def aggregate_digest(col_name: str) -> Column:
        concatenated = F.array_join(
            F.sort_array(F.collect_list(F.struct("part", col_name)))[col_name], ""
        )
        return F.when(is_single_part, concatenated).otherwise(F.sha2(concatenated, 256))

    parts = chat.format_branches(
        chat.to_reply_chains(turns), turns_per_part=turns_per_part
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join(
        chat.extract_masked_texts(formatted, F.col("loss_spans")), ""
    )
    parsed_parts = (
        parts.withColumn("turns", chat.parse_turns(formatted))
        .withColumns({"lines": F.array_join(lines, ""), "loss": loss_text})
        .select(
            "conv_id",
            "n_turns",
            "part",
            hash_if_single_part("lines"),
            hash_if_single_part("loss"),
            F.size("turns").alias("turns_read"),
            F.length("loss").alias("loss_chars"),
            F.length(formatted).alias("formatted_chars"),
        )
    )
    digests = parsed_parts.groupBy("conv_id", "n_turns").agg(
        F.sum("turns_read").alias("turns_read"),
        aggregate_digest("lines").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        aggregate_digest("loss").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    return digests.drop("n_turns").withColumnRenamed("turns_read", "n_turns")


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's quality metrics, check them against its corpus-wide language profile, and flag if it passes."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    return apply_quality_rules(docs, profile_languages(docs)).drop("text", "lang")


def document_repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first, and return a digest of the remaining words."""
    single_spaced = F.btrim(
        F.regexp_replace("text", r"[\t-\r][\t-\r ]*| [\t-\r ]+", " "), F.lit(" ")
    )
    return remove_duplicate_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(single_spaced, F.lit("")), 256).alias("kept_sha256"),
    )


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose 5-word shingle sets have a Jaccard similarity of at least 80%."""
    return find_similar_groups(read_corpus(spark, data_dir))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the matched items and their positions."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return find_leaks(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(F.array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        F.to_json("leaks").alias("leaks_json"),
    )
