import hashlib
import random
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_text,
    table,
    with_clashing_columns,
)
from tillflow.llm import bpe
from tillflow.llm.queries import encoded_documents

BYTE_RANKS = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer(bpe.read_ranks())


@pytest.fixture(scope="module")
def public():
    options = {"pat_str": bpe.SPLIT_PATTERN, "special_tokens": {}}
    return tiktoken.Encoding(
        "public", mergeable_ranks=bpe.read_ranks(), **options
    ).encode_ordinary


def assert_matches_reference(tokenizer, reference_encode, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    small_tokenizer = bpe.Tokenizer(BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258})
    actual = small_tokenizer.encode(pa.array(["abc", "aaa", "aaab"])).to_pylist()
    assert actual == [[97, 256], [258, 97], [258, 257]]


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text(" \n\t\x1c\x85\xa0 's1é漢!"), max_size=8))
def test_matches_tiktoken_on_arbitrary_text(tokenizer, public, texts):
    assert_matches_reference(tokenizer, public, texts)


def test_matches_tiktoken_on_assigned_unicode_characters(tokenizer, public):
    characters = map(chr, range(0x40000))
    lines = [
        f"{char}'s"
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    assert_matches_reference(tokenizer, public, lines)


def test_matches_tiktoken_on_long_pretokens_and_texts(tokenizer, public):
    rng = random.Random(0)
    sizes = [bpe.MAX_ROW_LENGTH - 1, bpe.MAX_ROW_LENGTH, bpe.MAX_ROW_LENGTH + 1, 30_000]
    texts = ["".join(rng.choices("etaoin", k=size)) for size in sizes]
    texts += [char * size for char in "a= " for size in sizes] + [
        random_text(rng, 200_000)
    ]
    assert_matches_reference(tokenizer, public, texts)


def test_handles_edge_case_rows(spark, tokenizer, public):
    texts = [None, "", "<|endoftext|> hi", "twice\0", "twice\0"]
    docs = with_clashing_columns(documents(spark, texts, [0, None, 2, 3, 3]))
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.token_ids, row.decoded.decode()) == (
            public(row.text or ""),
            row.text or "",
        )
    assert bpe.encode(documents(spark, []), tokenizer).count() == 0


def test_decode_treats_nulls_as_empty_and_rejects_unknown_ids(spark, tokenizer):
    df = table(spark, [(None,), ([None],)], "token_ids array<int>")
    assert [bytes(row.decoded) for row in bpe.decode(df, tokenizer).collect()] == [
        b"",
        b"",
    ]
    with pytest.raises(IndexError):
        tokenizer.decode(pa.array([[999_999]]))


def test_matches_tiktoken_on_sample_documents(spark, small_data, public):
    actual = collect_by_id(encoded_documents(spark, small_data))
    for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        ids = public(doc["text"])
        assert actual[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
