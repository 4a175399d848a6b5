"""Byte-level byte-pair encoding (BPE) and decoding, vectorised over padded matrices.

Each task pre-tokenises its texts into pieces, deduplicates the pieces and buckets them by length.
Each bucket is a padded matrix in which every row merges its leftmost lowest-ranked pair on each
iteration. Ranks are looked up in a hash table of token pairs, and the matrix is compacted after
each iteration to drop merged positions and finished rows.
"""

import base64
import heapq
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    ODD_MULTIPLIER,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tillflow.llm.columns import annotate

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenisation pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging is quadratic in row length, so the rare longer pieces use a heap instead.
MAX_ROW_LENGTH = 1024
# Sentinel for padding in token arrays and for unmergeable pairs in rank arrays.
_NO_TOKEN = np.iinfo(np.int32).max

_TOKEN_IDS_FIELD = pa.field("token_ids", pa.list_(pa.int32()))
_DECODED_FIELD = pa.field("decoded", pa.binary())


class PairTable:
    """An open-addressing hash table that maps a pair of token ids to the merged token id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._bits = len(merged).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_TOKEN, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (keys.view(np.uint64) * ODD_MULTIPLIER >> (64 - self._bits)).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, which is also the id of the merged token."""
        keys, slots = self._hash(left, right)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] = self._next(slots[pending])
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self._merged[slots].reshape(left.shape)


class Tokenizer:
    """A byte-level BPE tokenizer with regex pre-tokenisation. Token ids are also merge ranks.

    Letter and digit classes follow the Unicode version of the ``regex`` package, so libraries built
    on another version may split differently on characters defined in only one of the versions.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        split_texts = [self._pattern.findall(text) for text in texts.to_pylist()]
        pieces = pa.array(split_texts, pa.list_(pa.large_binary()))
        distinct = pieces.flatten().dictionary_encode()
        ids = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return list_array(ids.values, ids.offsets.to_numpy()[pieces.offsets.to_numpy()])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        return binary_array(
            data, offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece, writing its ids into its own byte range of a shared buffer.

        Pieces that are already in the vocabulary skip merging.
        """
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        ids[starts[lengths > 0]] = vocab_ids[lengths > 0]
        needs_merge = (vocab_ids == _NO_TOKEN) & (lengths > 0)

        # Use two buckets per doubling in length to keep padding below one third.
        buckets = np.ceil(2 * np.log2(np.maximum(lengths, 4)))
        use_matrix = needs_merge & (lengths <= MAX_ROW_LENGTH)
        for bucket in np.unique(buckets[use_matrix]):
            in_bucket = use_matrix & (buckets == bucket)
            positions = concat_ranges(starts[in_bucket], lengths[in_bucket])
            columns = np.arange(lengths[in_bucket].max() + 2)
            token_mask = (columns > 0) & (columns <= lengths[in_bucket, None])
            matrix = np.full(token_mask.shape, _NO_TOKEN, np.int32)
            matrix[token_mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[token_mask]
        for index in np.flatnonzero(needs_merge & ~use_matrix):
            merged = self._merge_long_piece(pieces[index].as_py())
            ids[starts[index] : starts[index] + len(merged)] = merged
        return list_array(
            ids[ids != _NO_TOKEN], lengths_to_offsets(ids != _NO_TOKEN)[offsets]
        )

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Merge until no row has a mergeable pair. The first and last columns are padding."""
        result = np.full_like(tokens, _NO_TOKEN)
        source_rows = np.arange(len(tokens))
        ranks = self._pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        while len(tokens):
            width = tokens.shape[1]
            best = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(tokens)), best]
            is_active = merged != _NO_TOKEN
            result[source_rows[~is_active], :width] = tokens[~is_active]

            keep_mask = is_active[:, None] & (np.arange(width) != best[:, None])
            tokens = tokens[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width - 2)
            source_rows = source_rows[is_active]
            best = best[is_active]
            merged = merged[is_active]
            rows = np.arange(len(tokens))
            tokens[rows, best] = merged
            ranks[rows, best - 1] = self._pairs.ranks(tokens[rows, best - 1], merged)
            ranks[rows, best] = self._pairs.ranks(merged, tokens[rows, best + 1])
        return result

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Merge a long piece using a min-heap of pairs, in the same order as ``_merge_rows``."""
        size, heap = len(piece), []
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def push_pair(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < size:
                if (rank := self._ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line.

    Defaults to ``DEFAULT_RANK_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment
    variable. The file is only required on the machine that starts the session.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    lines = (line.rpartition(b" ") for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each row's full ``text`` into a ``token_ids`` column, without special tokens.

    Null and empty texts produce no tokens, duplicate rows produce identical tokens, and empty input
    produces empty output. Rank ties are broken by merging the leftmost pair first. An existing
    ``token_ids`` column is replaced and all other columns are preserved.
    """
    return annotate(
        docs, lambda texts: [tokenizer.encode(texts)], pa.schema([_TOKEN_IDS_FIELD])
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` to a binary ``decoded`` column. Nulls are skipped; unknown ids raise."""
    ids = F.coalesce(F.array_compact("token_ids"), F.array())
    return annotate(
        df, lambda batch: [tokenizer.decode(batch)], pa.schema([_DECODED_FIELD]), ids
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one pass, avoiding a JVM round trip for the ids."""

    def encode_and_decode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    return annotate(
        docs, encode_and_decode_batch, pa.schema([_TOKEN_IDS_FIELD, _DECODED_FIELD])
    )
