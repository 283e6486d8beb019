import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm import jaccard
from stationlake.llm.arrays import mix64
from stationlake.llm.prefix_signatures import PrefixScheme
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    build_shingle_sets,
    cluster_by_similarity,
)
from tests.support.compare import collect_sorted_values


def edited(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_random_words(
            rng, rng.randint(0, 2)
        )
    return words


@pytest.mark.parametrize("percent", [30, 80, 100])
@pytest.mark.parametrize("class_limits", [(), (2,), (2, 4), (0, 0, 0)])
def test_sets_at_threshold_share_signature_passing_position_filter(
    percent, class_limits
):
    rng = np.random.default_rng(percent)
    scheme = PrefixScheme(percent, class_limits)
    for n_shared in [*range(1, 70), 127, 128, 500]:
        n_union = 100 * n_shared // percent
        tokens, frequencies = mix64(
            rng.integers(2**62, size=n_union).astype(np.uint64)
        ), rng.integers(2, 7, n_union)
        frequencies[n_shared:] = rng.integers(2, rng.integers(3, 7), n_union - n_shared)
        split = rng.integers(n_shared, n_union + 1)
        subsets = [np.r_[:split], np.r_[:n_shared, split:n_union]]
        signatures = [
            scheme.sign(tokens[idx], frequencies[idx], len(idx)) for idx in subsets
        ]
        filtered = [
            set(sigs[misses <= len(idx) - n_shared])
            for (sigs, misses), idx in zip(signatures, subsets, strict=True)
        ]
        assert filtered[0] & filtered[1]


def test_single_shared_frequent_token_produces_no_candidate():
    scheme = PrefixScheme(80, (2,))
    frequencies = np.full(100, 50)
    left, right = (np.r_[0, start : start + 99].astype(np.uint64) for start in (1, 100))
    assert not set(scheme.sign(left, frequencies, 100)[0]) & set(
        scheme.sign(right, frequencies, 100)[0]
    )


@pytest.mark.parametrize(
    ("width", "percent", "class_limits"), [(5, 80, (32, 4096)), (2, 60, (2, 6))]
)
def test_groups_match_brute_force(spark, width, percent, class_limits):
    rng, word_lists = random.Random(width), []
    for n_words in (3, 6, 12, 30, 60, 60, 120, 300):
        variants = [generate_random_words(rng, n_words)]
        for _ in range(25):
            variants.append(
                edited(
                    rng, rng.choice(variants[-4:]), rng.randint(0, 1 + n_words // 30)
                )
            )
        word_lists += variants
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Ab É",
        "aB É",
        "ab é",
        *(" ".join(words) for words in word_lists),
    ]
    rng.shuffle(texts)
    docs = documents(spark, texts)
    groups = jaccard.find_similar_groups(
        docs, shingle_words=width, percent=percent, class_limits=class_limits
    )
    assert collect_sorted_values(groups, *groups.columns) == cluster_by_similarity(
        texts, width, percent
    )


def test_pairs_and_link_counts_match_brute_force(spark):
    rng = random.Random(1)
    originals = [generate_random_words(rng, n_words) for n_words in (4, 20, 60, 150)]
    variants = [
        " ".join(edited(rng, words, rng.randint(0, 3)))
        for words in originals
        for _ in range(20)
    ]
    texts = [*EDGE_CASE_TEXTS, *variants, *EDGE_CASE_TEXTS]
    shingle_sets = build_shingle_sets(texts)
    ids = list(range(len(texts)))
    leaders = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    links = {
        (i, j): len(shingle_sets[i] & shingle_sets[j])
        / len(shingle_sets[i] | shingle_sets[j])
        for i, j in combinations(ids, 2)
        if shingle_sets[i]
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= 80 * len(shingle_sets[i] | shingle_sets[j])
    }
    docs = documents(
        spark, [*texts, texts[20], texts[20]], [*ids, 20, None]
    ).withColumn("leader", F.lit("x"))
    result = jaccard.find_similar_pairs(docs, class_limits=(2, 6))

    leader_pairs = [
        (*pair, similarity)
        for pair, similarity in links.items()
        if set(pair) <= set(leaders)
    ]
    assert len(leader_pairs) > 50
    assert (
        collect_sorted_values(result.pairs, "leader", "other_leader", "similarity")
        == leader_pairs
    )
    n_links = Counter(chain.from_iterable(links))
    expected = [(doc_id, leaders[doc_id], n_links[doc_id]) for doc_id in ids]
    assert (
        collect_sorted_values(result.link_counts(), "doc_id", "leader", "n_links")
        == expected
    )


def test_empty_input_returns_no_pairs(spark):
    result = jaccard.find_similar_pairs(documents(spark, []))
    assert result.pairs.collect() == result.link_counts().collect() == []


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        pair_counts.append(
            pairs.select("member.set_id", "other.set_id").distinct().count()
        )
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    rng = random.Random(1)
    original = generate_random_words(rng, 150)
    groups = jaccard.find_similar_groups(
        documents(spark, [" ".join(edited(rng, original, 2)) for _ in range(600)])
    )
    assert set(collect_sorted_values(groups, "component_id")) == {0}
    assert sum(pair_counts) < 10 * 600


def test_templated_documents_are_grouped_without_all_pairs_verification(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        pair_counts.append(
            pairs.select("member.set_id", "other.set_id").distinct().count()
        )
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    monkeypatch.setattr(jaccard, "_MEMBERS_PER_BLOCK", 16)
    rng = random.Random(1)
    template = generate_random_words(rng, 160)
    substitutions = generate_random_words(rng, 12)
    texts = [
        " ".join(
            rng.choice(substitutions) if pos % 20 == 10 else word
            for pos, word in enumerate(template)
        )
        for _ in range(600)
    ]
    expected = cluster_by_similarity(texts)
    assert 500 < len({component for *_, component in expected}) < 590
    groups = jaccard.find_similar_groups(documents(spark, texts))
    assert collect_sorted_values(groups, *groups.columns) == expected
    assert pair_counts[-1] < 10 * len(texts)


def test_dedup_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    texts = [
        "same words here",
        "same words here",
        "SAME words  here",
        "same words here",
        None,
        "",
        "",
    ]
    docs = documents(spark, texts, [3, 3, 8, None, 1, 4, 5]).withColumns(
        {"copy": F.lit(9), "component_id": F.lit("x")}
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_values(deduplicated.fillna(99), "doc_id", "copy") == [
        (1, 9),
        (3, 9),
        (4, 9),
        (5, 9),
        (99, 9),
    ]
