import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm import jobs
from stationlake.llm.language import identify_languages, train_language_model
from stationlake.llm.quality_model import Ftrl, score_quality, train_quality_model
from stationlake.llm.tables import read_corpus
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_random_words, table
from tests.support.compare import collect_rows, collect_sorted_values


def fraction_matching(df, condition) -> float:
    return df.agg(F.avg(condition.cast("double"))).first()[0]


def test_identifies_languages_of_held_out_documents(spark, corpus_dir):
    held_out = jobs.document_languages(spark, corpus_dir).where("held_out")
    is_correct = (
        (F.col("lang_pred") == F.col("lang"))
        & ~F.col("rejected")
        & F.col("score").between(0, 1)
    )
    assert (
        fraction_matching(
            held_out.join(read_corpus(spark, corpus_dir), "doc_id"), is_correct
        )
        > 0.97
    )


def test_identifies_multi_script_language_and_rejects_unknown_language(spark):
    rng = random.Random(1)

    def generate_text(letters: str) -> str:
        return " ".join(generate_random_words(rng, 60, letters))

    scripts = [("abcdef", "two"), ("абвгде", "two"), ("uvwxyz", "one")]
    rows = [
        (doc_id, generate_text(letters), lang)
        for doc_id, (letters, lang) in enumerate(scripts * 40)
    ]
    rows += [
        (None, None, "one"),
        (500, "123", "digits"),
        (501, generate_text("abc"), None),
    ]
    model = train_language_model(
        table(spark, rows, "doc_id long, text string, lang string"),
        texts_per_language=30,
    )
    texts = [
        generate_text("ABCDEF"),
        generate_text("абвгде"),
        "1 " * 50_000 + generate_text("uvwxyz"),
        generate_text("αβγδεζ"),
        "12 + 3",
        *EDGE_CASE_TEXTS,
    ]
    result = collect_rows(
        identify_languages(
            documents(spark, texts).withColumn("Cosine", F.lit("x")), model
        ),
        "doc_id",
    )
    assert [row["language"] for row in result[:5]] == [
        "two",
        "two",
        "one",
        "und",
        "und",
    ]
    for row in result:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["nearest_language"] in (("one", "two") if has_letter else ("und",))
        assert 0 <= row["cosine"] <= has_letter


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert set(
        collect_sorted_values(
            identify_languages(docs, train_language_model(docs)), "language", "cosine"
        )
    ) == {("und", 0.0)}


def test_predicts_both_quality_labels_on_held_out_documents(spark, corpus_dir):
    scores = jobs.document_quality_scores(spark, corpus_dir).where("held_out")
    labelled = scores.join(read_corpus(spark, corpus_dir, "labels"), "doc_id")
    positive_rates = dict(labelled.groupBy("quality").avg("predicted").collect())
    assert positive_rates[0] < 0.15 and positive_rates[1] > 0.97


def test_quality_model_learns_word_order_and_scores_edge_cases(spark):
    texts = ["alpha beta gamma", "gamma beta alpha"] * 30 + EDGE_CASE_TEXTS
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(62)] + [
        (0, 1),
        (None, 1),
        (63, None),
        (64, 7),
        (999, 0),
    ]
    docs = documents(spark, texts).withColumns(
        {"label": F.lit("x"), "quality_score": F.lit("x")}
    )
    labels = table(spark, labels, "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    scores = [
        score
        for _, score in collect_sorted_values(
            score_quality(docs, model), "doc_id", "quality_score"
        )
    ]
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[60:63] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        train_quality_model(docs.repartition(5), labels).weights == model.weights
    ).all()


def test_ftrl_update_matches_published_formula_and_l1_zeroes_small_weights():
    optimiser = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25)
    state = np.zeros((2, 3))
    optimiser.update(state, np.array([0, 1]), np.array([1.0, 0.1]), label=1)
    assert optimiser.weights(state).tolist() == pytest.approx(
        [(0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25), 0, 0]
    )
