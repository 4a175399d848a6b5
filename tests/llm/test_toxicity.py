import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_near_duplicate,
    table,
    with_clashing_columns,
    words,
)
from tillflow.llm.crf import fit_crf, forward_backward
from tillflow.llm.queries import toxicity_scores
from tillflow.llm.toxicity import fit_toxicity, score_toxicity

# These insults are made up for the tests.
INSULTS = ["zorbwit", "quaxjaw", "vyxnob"]
VOCABULARY = words(random.Random(0), 3_000)
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_with_insults(rng, num_insults, length=60):
    tokens = rng.choices(VOCABULARY, k=length)
    for _ in range(num_insults):
        tokens.insert(rng.randrange(length), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    """Train on document-level labels, including toxic near-duplicates and edge-case rows."""
    rng = random.Random(1)
    base_text = make_text_with_insults(rng, 2) + " harmless"
    texts = [
        make_text_with_insults(rng, 2 * (doc_id % 6 == 0)) for doc_id in range(300)
    ]
    texts += [make_near_duplicate(rng, base_text, 1) for _ in range(60)] + [
        None,
        "",
        "unlabelled",
    ]
    labels = [
        (doc_id, int(doc_id % 6 == 0 or 300 <= doc_id < 361)) for doc_id in range(362)
    ]
    labels += [(362, None), (None, 1), (9_999, 1), (0, 0), (1, 0)]
    docs = documents(spark, texts)
    labels = table(spark, labels, LABELS_SCHEMA)
    return fit_toxicity(with_clashing_columns(docs), with_clashing_columns(labels))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, 11)
    transitions = rng.normal(0, 2, (3, 2))
    is_first = np.isin(np.arange(11), [0, 4, 5])
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    prev_tags = np.where(is_first, 2, np.roll(tag_sequences, 1, axis=1))
    weights = np.exp(
        tag_sequences @ scores + transitions[prev_tags, tag_sequences].sum(axis=1)
    )
    marginals = forward_backward(scores, is_first, transitions)[:, 1].sum(axis=0)
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())


def test_transitions_propagate_tags_to_uninformative_tokens():
    features = np.array([[1, 0, 2, 0] * 200])
    tags = np.array([1, 1, 0, 0] * 200)
    is_first = np.arange(800) % 2 == 0
    crf = fit_crf(features, is_first, tags)
    marginals = forward_backward(
        crf.weight_table()[features[0]], is_first, crf.transitions
    )
    assert marginals[:, 1].sum(axis=0) == pytest.approx(tags, abs=0.05)


def test_spans_match_toxic_words(spark, model):
    clean = make_text_with_insults(random.Random(2), 0)
    texts = [
        f"😀 {clean}, Zorbwit! {clean} VYXNOB quaxjaw.",
        f"{clean} harmless harmless",
    ]
    scored = collect_by_id(score_toxicity(documents(spark, texts), model))
    span_texts = [
        texts[0][span["start"] : span["end"]] for span in scored[0]["toxic_spans"]
    ]
    assert span_texts == ["Zorbwit", "VYXNOB quaxjaw"]
    assert scored[0]["score"] > 0.9
    assert scored[1]["score"] < 0.1 and not scored[1]["toxic_spans"]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = make_text_with_insults(random.Random(3), 0, 200_000)
    scored = collect_by_id(
        score_toxicity(
            documents(spark, [text, text + " zorbwit vyxnob quaxjaw"]), model
        )
    )
    assert scored[0]["score"] < 0.3 and scored[1]["score"] > 0.7
    assert [span["start"] for span in scored[1]["toxic_spans"]] == [len(text) + 1]


def test_trains_on_span_labels(spark):
    rng = random.Random(4)
    prefixes = [make_text_with_insults(rng, 0, 10) for _ in range(200)]
    suffixes = [" sour grape", " sour milk", " sweet grape", ""] * 50
    labels = [
        (
            (doc_id, 0, None)
            if doc_id % 4
            else (doc_id, 1, [(len(text) + 1, len(text) + 11)])
        )
        for doc_id, text in enumerate(prefixes)
    ]
    labels = table(
        spark, labels, f"{LABELS_SCHEMA}, marked array<struct<start: int, end: int>>"
    )
    docs = documents(spark, list(map(str.__add__, prefixes, suffixes)))
    scored = collect_by_id(score_toxicity(docs, fit_toxicity(docs, labels, "marked")))
    assert [scored[doc_id]["score"] > 0.7 for doc_id in range(200)] == [
        True,
        *[False] * 3,
    ] * 50


def test_handles_null_empty_and_duplicate_rows(spark, model):
    docs = documents(
        spark, [None, "", "?!", *["zorbwit vyxnob"] * 2], [1, None, 2, 3, 3]
    )
    rows = score_toxicity(with_clashing_columns(docs), model).collect()
    assert sorted(round(row.score) for row in rows) == [0, 0, 0, 1, 1]
    assert {row.key for row in rows} == {"extra"}
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_scores_are_low_without_positive_labels(spark, labels):
    docs = documents(spark, ["some words here", "many more " * 5_000])
    scored = score_toxicity(
        docs, fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    )
    assert all(row.score < 0.1 for row in scored.collect())


def test_recall_and_precision_on_held_out_documents(spark, large_data):
    scored = collect_by_id(toxicity_scores(spark, large_data))
    outcomes = [
        (label["toxic"], scored[label["doc_id"]]["predicted"])
        for label in pq.read_table(f"{large_data}/labels.parquet").to_pylist()
        if scored[label["doc_id"]]["held_out"]
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    # About 6% of the sample documents labelled toxic contain no toxic words, which limits recall.
    assert true_pos >= 0.9 * (true_pos + false_neg)
    assert true_pos >= 0.98 * (true_pos + false_pos)
