import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm import jobs
from stationlake.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon,
    profile_languages,
)
from stationlake.llm.tables import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    compute_base_metrics,
    documents,
    generate_random_words,
    table,
)
from tests.support.compare import collect_rows, collect_sorted_values


def generate_prose(rng: random.Random, common_words: list[str], n_words: int) -> str:
    return " ".join(
        rng.choice([word, rng.choice(common_words)])
        for word in generate_random_words(rng, n_words)
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(
        np.array([[2, 2, 0], [0, 0, 9], [4, 0, 0], [0, 0, 0]]), np.array([1, 1, 0])
    )
    assert distances.tolist() == pytest.approx(
        [0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5, np.nan], nan_ok=True
    )


def test_base_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é# ", "\n", "\n", " \n", "\r", "< >"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(200)),
    ]
    docs = documents(spark, texts).withColumns(
        {"lang": F.lit(None).cast("string"), "kept": F.lit("x")}
    )
    for row in collect_rows(apply_quality_rules(docs, profile_languages(docs))):
        expected = compute_base_metrics(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert (row["kept"], row["word_distance"]) == (not row["base_failed"], None)


def test_rejects_language_profile_mismatch_unless_text_is_too_short(spark):
    rng = random.Random(1)
    vocab_one = generate_random_words(rng, 20)
    vocab_other = generate_random_words(rng, 20)
    corpus = [
        (generate_prose(rng, vocab, 300), lang)
        for vocab, lang in [(vocab_one, "one"), (vocab_other, "other")] * 20
    ]
    profiles = profile_languages(
        table(spark, [*corpus, (None, "mute")], "text string, lang string"),
        common_words=20,
    )
    counts = Counter(
        word for text, lang in corpus if lang == "one" for word in text.split()
    )
    assert set(profiles) == {"one", "other"}
    assert profiles["one"].word_counts[:-1].tolist() == [
        count for _, count in counts.most_common(20)
    ]
    assert profiles["one"].word_counts.sum() == counts.total()

    cases = [
        (generate_prose(rng, vocab_one, 300), "one", True),
        (generate_prose(rng, vocab_one, 300), "other", False),
        (generate_prose(rng, vocab_one, 20), "other", True),
        (generate_prose(rng, vocab_other, 300), None, True),
        (generate_prose(rng, vocab_one, 300), "unheard", True),
        (generate_prose(rng, vocab_one, 300).upper(), "one", False),
        (" ".join(generate_random_words(rng, 300)), None, False),
    ]
    result = apply_quality_rules(
        table(spark, cases, "text string, lang string, expected boolean"), profiles
    )
    assert [row["kept"] for row in collect_rows(result)] == [
        expected for _, _, expected in cases
    ]


def test_rules_agree_with_held_out_labels(spark, corpus_dir):
    labeled = jobs.document_rule_verdicts(spark, corpus_dir).join(
        read_corpus(spark, corpus_dir, "labels"), "doc_id"
    )
    pass_rates = labeled.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")
    )
    (_, low_quality_rate), (_, high_quality_rate) = collect_sorted_values(
        pass_rates, "quality", "kept"
    )
    assert low_quality_rate < 0.1 and high_quality_rate > 0.94
