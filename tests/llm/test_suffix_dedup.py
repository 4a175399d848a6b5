import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_near_duplicate,
    random_text,
    with_clashing_columns,
)
from tillflow.llm.queries import repeated_passages
from tillflow.llm.string_sort import sort_strings
from tillflow.llm.suffix_dedup import remove_duplicate_substrings


def brute_force_dedup(texts, length):
    """Yield each text's removed spans and kept bytes by counting every ``length``-byte window."""
    data = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[i : i + length] for doc in data for i in range(len(doc) - length + 1)
    )
    for text in data:
        spans = []
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                start = spans.pop()["start"] if spans and spans[-1]["end"] >= i else i
                spans.append({"start": start, "end": i + length})
        bounds = [0, *(offset for span in spans for offset in span.values()), len(text)]
        yield spans, b"".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )


def assert_matches_brute_force(spark, texts, length, **options):
    actual = collect_by_id(
        remove_duplicate_substrings(documents(spark, texts), length, **options)
    )
    assert len(actual) == len(texts)
    for doc_id, expected in enumerate(brute_force_dedup(texts, length)):
        assert (actual[doc_id]["spans"], actual[doc_id]["kept"]) == expected, doc_id


@given(st.lists(st.text("\0ab", max_size=20).map(str.encode), min_size=1, max_size=40))
def test_multikey_quicksort_returns_sort_order_and_lcp_lengths(strings):
    order, lcp_lengths = sort_strings(pa.array(strings, pa.binary()))
    sorted_strings = sorted(strings)
    assert [strings[index] for index in order] == sorted_strings
    pairs = zip([b"", *sorted_strings], sorted_strings, strict=False)
    assert lcp_lengths.tolist() == [len(os.path.commonprefix(pair)) for pair in pairs]


def test_removes_only_duplicates_of_at_least_window_length(spark):
    rng = random.Random(1)
    long = rng.randbytes(100).hex()
    short = rng.randbytes(100).hex()[:199]
    texts = [f"<{long}>", f"[[{long}]]", f"<{short}>", f"[[{short}]]"]
    actual = collect_by_id(remove_duplicate_substrings(documents(spark, texts)))
    assert [actual[doc_id]["kept"].decode() for doc_id in range(4)] == [
        "<>",
        "[[]]",
        *texts[2:],
    ]
    assert actual[1]["spans"] == [{"start": 2, "end": 202}]


@pytest.mark.parametrize("length", [2, 9, 21])
def test_dense_duplicates_in_binary_alphabet(spark, many_partitions, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(length * 3)
    ]
    assert_matches_brute_force(spark, texts, length, block_bytes=64)


def test_exact_and_near_duplicates_and_passage_spanning_many_buckets(
    spark, many_partitions
):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    line = random_text(rng, 25)
    base_text = random_text(rng, 300)
    texts = [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(120)
    ]
    affixes = [random_text(rng, 10) for _ in range(60)]
    texts += [f"{rng.choice(affixes)} {line} {rng.choice(affixes)}" for _ in range(80)]
    texts += [make_near_duplicate(rng, base_text, 12) for _ in range(20)] + [
        random_text(rng, 50)
    ] * 150
    texts += [random_text(rng, 100) for _ in range(20)] + [passage[:150], passage[150:]]
    assert_matches_brute_force(spark, texts, 200, block_bytes=2_000)


def test_long_and_periodic_texts(spark):
    rng = random.Random(3)
    passage = random_text(rng, 15_000)
    texts = [
        f"{passage}|{random_text(rng, 9_000)}|{passage}",
        "a" * 70_000,
        "b" * 200,
        "c" * 201,
    ]
    texts += ["x" + "ab\0" * 900 + "y", ("=" * 80 + "\n") * 40, "ü" * 100 + "!"]
    assert_matches_brute_force(spark, texts, 200)


def test_handles_null_empty_and_duplicate_rows(spark):
    text = random_text(random.Random(4), 60)
    docs = documents(
        spark, [None, "", "short", "short", text, text], [1, None, 2, 2, 3, 3]
    )
    deduplicated = remove_duplicate_substrings(with_clashing_columns(docs))
    assert deduplicated.columns == ["doc_id", "n_bytes", "spans", "kept"]
    assert Counter((row.doc_id, bytes(row.kept)) for row in deduplicated.collect()) == {
        (1, b""): 1,
        (None, b""): 1,
        (2, b"short"): 2,
        (3, b""): 2,
    }
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_sample_documents_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").to_pydict()
    actual = collect_by_id(repeated_passages(spark, str(data_dir)))
    for doc_id, (spans, kept) in zip(
        docs["doc_id"], brute_force_dedup(docs["text"], 200), strict=True
    ):
        row = actual[doc_id]
        assert (row["n_spans"], row["n_bytes"] - row["n_removed"]) == (
            len(spans),
            len(kept),
        )
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
