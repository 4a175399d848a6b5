import random
import re

import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_text,
    table,
    with_clashing_columns,
)
from tillflow.llm.decontamination import decontaminate, find_contamination

ITEMS_SCHEMA = "item_id long, text string"


def reference_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, window):
    words = reference_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = reference_words(item)
        size = min(window, len(item))
        ngrams = [
            item[start : start + size] for start in range(len(item) - size + 1) if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(item_ids)


@pytest.mark.parametrize("automaton_text_bytes", [1 << 20, 250])
def test_matches_brute_force_on_overlapping_ngrams(spark, automaton_text_bytes):
    rng = random.Random(0)

    def make_small_vocab_text(min_words, max_words):
        words = rng.choices(
            ["a", "A", "ab", "b", "é", "É", "7"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(i, make_small_vocab_text(3, 9)) for i in range(40)] + [
        (40, ""),
        (41, None),
        (42, "?"),
    ]
    texts = [make_small_vocab_text(0, 40) for _ in range(150)]
    options = {"window": 5, "automaton_text_bytes": automaton_text_bytes}
    benchmark = table(spark, items, ITEMS_SCHEMA)
    actual = collect_by_id(
        find_contamination(documents(spark, texts), benchmark, **options)
    )
    for doc_id, text in enumerate(texts):
        n_words, n_hit, item_ids, _ = actual[doc_id]["overlap"].values()
        assert (n_words, n_hit, item_ids) == brute_force_overlap(text, items, 5)


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items = [(1, "Which café is oldest?", "The one by the mill")]
    benchmark = table(spark, items, "item_id long, question string, answer string")
    filler = random_text(random.Random(1), 250_000)
    text = f"😀 WHICH  café -- is\noldest {filler} (the one, by the Mill)."
    actual = find_contamination(
        documents(spark, [text]), benchmark, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in actual.overlap.spans] == [
        "WHICH  café -- is\noldest",
        "the one, by the Mill",
    ]


def test_matches_respect_document_and_word_boundaries(spark):
    docs = documents(
        spark, ["red", "fox", "red", "fox", "bored fox", "red foxes"]
    ).coalesce(1)
    assert (
        decontaminate(docs, table(spark, [(1, "red fox")], ITEMS_SCHEMA)).count() == 6
    )


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark, [None, "", "a red fox", "a red fox", "owl"], [0, None, 2, 2, 3]
    )
    docs = with_clashing_columns(docs)
    benchmark = table(
        spark, [(10, "red fox"), (9, "fox"), (9, "fox"), (None, "owl")], ITEMS_SCHEMA
    )
    actual = find_contamination(docs, with_clashing_columns(benchmark)).collect()
    assert sorted((row.overlap.n_hit, row.overlap.item_ids) for row in actual) == [
        *[(0, [])] * 2,
        (1, []),
        *[(2, ["10", "9"])] * 2,
    ]
    assert {tuple(row) for row in decontaminate(docs, benchmark).collect()} == {
        tuple(row) for row in docs.collect() if not row.text
    }
    assert decontaminate(docs, table(spark, [], ITEMS_SCHEMA)).count() == 5
    assert find_contamination(documents(spark, []), benchmark).count() == 0


def test_large_benchmark_with_shared_prefix_fits_one_automaton(spark):
    rng = random.Random(2)
    prefix = random_text(rng, 12)
    questions = [random_text(rng, 50) for _ in range(5_000)]
    items = [
        (item_id, f"{prefix} {question}") for item_id, question in enumerate(questions)
    ]
    docs = documents(spark, [questions[4_321], prefix, random_text(rng, 500)])
    result_df = find_contamination(docs, table(spark, items, ITEMS_SCHEMA))
    assert result_df.inputFiles() == docs.inputFiles()
    overlaps = [row["overlap"] for _, row in sorted(collect_by_id(result_df).items())]
    assert [overlap["n_hit"] for overlap in overlaps] == [50, 12, 0]
    assert overlaps[0]["item_ids"] == ["4321"] and len(overlaps[1]["item_ids"]) == len(
        items
    )
