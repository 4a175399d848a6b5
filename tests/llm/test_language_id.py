import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    table,
    with_clashing_columns,
    words,
)
from tillflow.llm.language_id import (
    DOCUMENT_NGRAMS,
    identify_language,
    filter_by_language_fit,
    learn_profiles,
)
from tillflow.llm.queries import document_languages

SCHEMA = "lang string, text string"
ALPHABETS = {"aa": "aaabcdeeefgh", "bb": "abbbcddefghhé", "cc": "абвгдежз"}


def random_text_in_language(rng, language, n_words):
    return " ".join(words(rng, n_words, ALPHABETS[language]))


def reference_profile(text, size):
    """Rank the ``size`` most frequent character 1- to 3-grams.

    Ties are broken by length (shortest first), then lexicographically.
    """
    counts = Counter(
        padded[start : start + length]
        for padded in (f" {word} " for word in text.split())
        for length in (1, 2, 3)
        for start in range(len(padded) - length + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [
        (language, random_text_in_language(rng, language, 200))
        for language in [*ALPHABETS] * 5
    ]


@pytest.fixture(scope="module")
def profiles(spark, training):
    edge_cases = [(None, "zzz zzz"), ("dd", None), ("ee", "123")]
    return learn_profiles(
        with_clashing_columns(table(spark, training + edge_cases, SCHEMA)), 450, 3
    )


def test_scores_match_reference_out_of_place_distance(spark, training, profiles):
    rng = random.Random(1)
    texts = [
        random_text_in_language(rng, lang, count)
        for lang in ALPHABETS
        for count in (1, 8, 900)
    ]
    actual = collect_by_id(identify_language(documents(spark, texts), profiles))
    reference_profiles = {
        language: reference_profile(
            " ".join(text for lang, text in training if lang == language), 450
        )
        for language in ALPHABETS
    }
    for doc_id, text in enumerate(texts):
        doc_ranks = reference_profile(text, DOCUMENT_NGRAMS)
        distance, language = min(
            (
                sum(
                    abs(ranks[g] - doc_ranks[g]) if g in ranks else 450
                    for g in doc_ranks
                ),
                language,
            )
            for language, ranks in reference_profiles.items()
        )
        assert actual[doc_id]["lang_pred"] == language
        assert actual[doc_id]["score"] == pytest.approx(
            1 - distance / (450 * len(doc_ranks))
        )


def test_long_text_is_not_truncated(spark, profiles):
    rng = random.Random(2)
    text = (
        random_text_in_language(rng, "aa", 5_000)
        + " "
        + random_text_in_language(rng, "cc", 200_000).upper()
    )
    assert (
        identify_language(documents(spark, [text]), profiles).first().lang_pred == "cc"
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_profiles = learn_profiles(
        table(spark, [("y", "same words"), ("x", "same words")], SCHEMA)
    )
    assert (
        identify_language(documents(spark, ["words"]), tied_profiles).first().lang_pred
        == "x"
    )


def test_handles_edge_case_rows(spark, profiles):
    texts = [None, "", "12 + 3!", "漢字だけ", "вгд жз", "вгд жз"]
    docs = with_clashing_columns(documents(spark, texts, [0, None, 2, 3, 4, 4]))
    rows = identify_language(docs, profiles).collect()
    actual = Counter((row.lang_pred, row.score > 0) for row in rows)
    assert profiles.languages == [*ALPHABETS]
    assert actual == {("und", False): 3, ("aa", False): 1, ("cc", True): 2}
    assert (
        filter_by_language_fit(docs, profiles).collect()
        == docs.filter("doc_id = 4").collect()
    )
    assert identify_language(documents(spark, []), profiles).count() == 0


def test_filter_drops_gibberish_but_keeps_cjk_text(spark, training):
    rng = random.Random(3)
    cjk_chars = [chr(0x4E00 + offset) for offset in range(3_000)]
    cjk_rows = [("zz", "".join(rng.choices(cjk_chars, k=400))) for _ in range(60)]
    profiles = learn_profiles(table(spark, training + cjk_rows[1:], SCHEMA))
    gibberish = " ".join(words(rng, 100, "abcdefghijklmnopqrstuvwxyz"))
    docs = documents(
        spark, [random_text_in_language(rng, "aa", 5), cjk_rows[0][1], gibberish]
    )
    assert sorted(collect_by_id(filter_by_language_fit(docs, profiles))) == [0, 1]


def test_handles_empty_profiles(spark):
    empty_profiles = learn_profiles(table(spark, [], SCHEMA))
    docs = documents(spark, ["words", "123"])
    assert {
        row.lang_pred for row in identify_language(docs, empty_profiles).collect()
    } == {"und"}
    assert [
        row.text for row in filter_by_language_fit(docs, empty_profiles).collect()
    ] == ["words"]


def test_accuracy_on_held_out_sample_documents(spark, small_data):
    predictions = collect_by_id(document_languages(spark, small_data))
    is_correct = [
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
