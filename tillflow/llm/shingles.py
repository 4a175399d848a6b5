"""Word shingle sets for a corpus, sorted by ascending document frequency."""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.arrays import (
    ODD_MULTIPLIER,
    lower_ascii,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    word_bounds,
)
from tillflow.llm.blocks import Block, TextBlocks, corpus_counts
from tillflow.llm.columns import build_arrow_table

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "copies": pa.int64(),
        "size": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "home": pa.int64(),
    }
)


def build_ordered_shingle_sets(
    blocks: TextBlocks, words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text with its ``key``, ``copies`` and shingle set ``size``.

    Prefix filtering: two sets can meet the threshold only if their prefixes (the
    ``size - ceil(threshold * size) + 1`` rarest shingles of each) intersect. The following columns
    exclude shingles unique to one text, and are null if that leaves the prefix empty:

    - ``shared``: the 64-bit shingle hashes, rarest first.
    - ``prefix``: the hashes in ``shared`` that belong to the prefix.
    - ``home``: the minimum hash from the last prefix shingle onward. Near-duplicates usually have
      the same value.
    """
    totals = blocks.totals(lambda block: _build_shingle_sets(block, words)[0])
    return blocks.combine(
        totals,
        partial(_order_block_shingles, words=words, threshold=threshold),
        _SHINGLE_SET_SCHEMA,
    )


def _order_block_shingles(
    block: Block, totals: pa.Table, words: int, threshold: Fraction
) -> pa.Table:
    shingles, offsets = _build_shingle_sets(block, words)
    counts = corpus_counts(shingles, totals)
    sizes = np.diff(offsets)
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = np.diff(lengths_to_offsets(counts > 1)[offsets]) - min_overlaps + 1

    shared, prefixes, min_hashes = ([None] * len(sizes) for _ in range(3))
    for i in np.flatnonzero((prefix_sizes > 0) & (sizes > 0)):
        text_slice = slice(offsets[i], offsets[i + 1])
        order = np.argsort(counts[text_slice], kind="stable")
        shared[i] = shingles[text_slice][order[counts[text_slice][order] > 1]].view(
            np.int64
        )
        prefixes[i] = shared[i][: prefix_sizes[i]]
        min_hashes[i] = shared[i][prefix_sizes[i] - 1 :].min()
    return build_arrow_table(
        [block.keys, block.copies, sizes, shared, prefixes, min_hashes],
        _SHINGLE_SET_SCHEMA,
    )


def _build_shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    data = lower_ascii(block.data)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts, ends = word_bounds(~is_space, block.offsets)
    word_counts = np.diff(np.searchsorted(starts, block.offsets))

    # Zero-pad each text so that texts shorter than the shingle size still produce one shingle.
    padded_offsets = lengths_to_offsets(word_counts + words)
    padded = np.zeros(padded_offsets[-1] + words, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = _hash_words(
        data, starts, ends
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(words):
        hashes = hashes * ODD_MULTIPLIER + padded[i : i + len(hashes)]
    counts = np.maximum(word_counts - words + 1, word_counts > 0)
    shingles = mix64(hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each full word by summing position-dependent hashes of its 8-byte chunks."""
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1
    )
    offsets = lengths_to_offsets((ends - starts + 7) // 8)
    word_idx = parent_indices(offsets)
    chunk_starts = starts[word_idx] + 8 * (np.arange(len(word_idx)) - offsets[word_idx])
    remaining_bytes = (ends[word_idx] - chunk_starts).astype(np.uint64)
    chunks = uint64_windows[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(mix64(mix64(chunks) + remaining_bytes), offsets[:-1])
