import hashlib
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_near_duplicate,
    random_text,
    reference_component_ids,
    with_clashing_columns,
)
from tillflow.llm.jaccard_join import JaccardJoin


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_pairs(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def assert_matches_brute_force(spark, texts, join):
    sets = [shingle_set(text, join.words) for text in texts]
    expected = reference_component_ids(
        len(sets), brute_force_pairs(sets, join.threshold)
    )
    actual = collect_by_id(join.classes(documents(spark, texts)))
    assert [actual[doc_id]["n_shingles"] for doc_id in range(len(sets))] == list(
        map(len, sets)
    )
    assert [actual[doc_id]["component_id"] for doc_id in range(len(sets))] == expected


def make_near_duplicate_clusters(rng):
    base_texts = [random_text(rng, rng.randint(1, 120)) for _ in range(30)]
    return [
        make_near_duplicate(rng, rng.choice(base_texts), rng.randint(0, 3))
        for _ in range(250)
    ]


def test_similarity_threshold_is_inclusive(spark):
    shared_words = [f"w{i}" for i in range(17)]
    texts = [
        shared_words + ["a"],
        shared_words + ["b", "c"],
        shared_words + ["d", "e", "f"],
    ]
    actual = collect_by_id(
        JaccardJoin(1, 0.85).classes(documents(spark, list(map(" ".join, texts))))
    )
    assert [actual[doc_id]["component_id"] for doc_id in range(3)] == [0, 0, 2]


@pytest.mark.parametrize(("words", "threshold"), [(4, 0.85), (5, 0.8), (2, 1.0)])
def test_matches_brute_force_on_clusters_chains_and_edge_cases(spark, words, threshold):
    rng = random.Random(words)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(make_near_duplicate(rng, chain[-1], 1))
    long_text = random_text(rng, 40_000)
    edge_cases = [
        None,
        "",
        " \t\n",
        "",
        "A b",
        "a\x0bB",
        "a\xa0b",
        "É",
        "é",
        "a " * 500,
        "a " * 9,
        "a",
    ]
    texts = (
        make_near_duplicate_clusters(rng)
        + chain
        + edge_cases
        + [long_text, make_near_duplicate(rng, long_text, 50), "x" * 9_000]
    )
    assert_matches_brute_force(
        spark, texts, JaccardJoin(words, threshold, block_bytes=40_000)
    )


def test_matches_brute_force_on_small_vocabulary(spark):
    rng = random.Random(5)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for _ in range(200)
    ]
    assert_matches_brute_force(spark, texts, JaccardJoin(1, 0.7, chunk_texts=30))


def test_handles_cluster_much_larger_than_chunk_size(spark, many_partitions):
    rng = random.Random(6)
    base_text = random_text(rng, 120)
    texts = [
        make_near_duplicate(rng, base_text, rng.choice([1, 1, 1, 2, 3, 6]))
        for _ in range(300)
    ]
    texts += [random_text(rng, 30)] * 200 + [random_text(rng, 30) for _ in range(50)]
    assert_matches_brute_force(
        spark, texts, JaccardJoin(4, 0.85, block_bytes=30_000, chunk_texts=12)
    )


def test_links_returns_each_pair_once(spark):
    texts = sorted(set(make_near_duplicate_clusters(random.Random(7))))
    sets = [shingle_set(text, 3) for text in texts]
    keys = [hashlib.sha256(text.encode()).digest()[:16] for text in texts]
    expected = [
        (*sorted([keys[a], keys[b]]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in brute_force_pairs(sets, 0.75)
    ]
    actual = (
        JaccardJoin(3, 0.75, chunk_texts=3).links(documents(spark, texts * 2)).collect()
    )
    assert sorted((bytes(a), bytes(b), jaccard) for a, b, jaccard in actual) == sorted(
        expected
    )


def test_link_counts_include_exact_duplicates_and_are_zero_for_empty_texts(spark):
    texts = make_near_duplicate_clusters(random.Random(8)) + [
        None,
        None,
        "",
        "a b",
        "a b",
        "A  b",
    ]
    pairs = brute_force_pairs([shingle_set(text, 3) for text in texts], 0.75)
    expected = Counter(doc_id for pair in pairs for doc_id in pair)
    docs = with_clashing_columns(documents(spark, texts))
    actual = JaccardJoin(3, 0.75, chunk_texts=3).link_counts(docs).collect()
    assert sorted(actual) == [
        (doc_id, expected[doc_id]) for doc_id in range(len(texts))
    ]


def test_handles_edge_case_rows(spark):
    texts = ["one two", "ONE  two", "one two", "three", "three", "four", None, None]
    docs = with_clashing_columns(documents(spark, texts, [None, 7, 9, 2, 2, 9, 5, 5]))
    assert Counter(map(tuple, JaccardJoin().classes(docs).collect())) == Counter(
        [
            (None, 1, 7),
            (7, 1, 7),
            (9, 1, 7),
            (2, 1, 2),
            (2, 1, 2),
            (9, 1, 9),
            (5, 0, 5),
            (5, 0, 5),
        ]
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter([(7, "ONE  two"), (2, "three"), (9, "four"), (5, None), (5, None)])


def test_handles_empty_input(spark):
    assert JaccardJoin().classes(documents(spark, [])).count() == 0
    assert JaccardJoin().link_counts(documents(spark, [])).count() == 0
