"""Exact substring deduplication with a distributed, sparse suffix array.

A *window* is a substring of ``length`` bytes. Every byte in a window that occurs more than once is
removed (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022). Shuffling
every suffix would move ``length`` times the corpus, so the array is pruned in two lossless ways:

- A window is unique if it contains a byte *n-gram* (a few words long) that occurs only once. A
  content-defined sample of n-grams is counted over the whole corpus to filter out such windows.
- Each remaining window is anchored at its minimizer, the n-gram with the smallest hash. Equal
  windows have the same anchor offset and adjacent windows usually share an anchor, so one suffix
  represents dozens of windows.

The anchored suffixes are range-partitioned into buckets by their leading bytes, using sampled
boundaries. Each bucket sorts its suffixes and their left contexts with multikey quicksort, and
finds duplicates from the longest common prefix (LCP) of adjacent entries. Windows at either edge of
a bucket are then compared across buckets. Hashes only select candidates: duplicates are always
confirmed by comparing bytes.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.arrays import (
    ODD_MULTIPLIER,
    binary_array,
    list_array,
    merge_spans,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    mix64,
)
from tillflow.llm.blocks import BLOCK_BYTES, Block, TextBlocks, corpus_counts
from tillflow.llm.columns import build_arrow_table, text_key
from tillflow.llm.string_sort import sort_strings
from tillflow.operators.joins import lookup_join
from tillflow.session import shuffle_partitions

_MAX_NGRAM_BYTES = 32
_NGRAM_SAMPLE_INTERVAL = 24
_HASH_CHUNK_BYTES = 1 << 15
# If all text were duplicated, its anchored suffixes would take about 3.4 times its size.
_BLOCKS_PER_BUCKET = 3

_SUFFIX_SCHEMA = pa.schema(
    {
        "suffix": pa.binary(),
        "before": pa.binary(),
        "block": pa.int32(),
        "anchors": pa.list_(pa.int64()),
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edge_window": pa.binary(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_DEDUPED_TEXT_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte
    offsets (end exclusive) and the ``kept`` bytes. All occurrences of a duplicate are removed,
    matches never cross documents, and a span boundary may fall inside a UTF-8 character.

    Null text is treated as empty, text shorter than ``length`` is unchanged, and long text is
    searched in full. IDs are not used for matching, so they may be null or repeated; a repeated row
    counts as a duplicate. Other columns are ignored, and empty input gives an empty result.
    """
    deduped_df = remove_duplicate_substrings_by_text(docs, length, block_bytes)
    return lookup_join(docs.select("doc_id", text_key()), deduped_df, ["key"]).drop(
        "key"
    )


def remove_duplicate_substrings_by_text(
    docs: DataFrame, length: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like ``remove_duplicate_substrings``, but one row per distinct text, keyed by ``text_key``."""
    if length < 2:
        raise ValueError("a repeat must be at least 2 bytes long")
    blocks = TextBlocks(docs, block_bytes)
    totals = blocks.totals(lambda block: _sample_ngrams(block.data, length)[1])
    suffixes_df = blocks.combine(
        totals, partial(_build_anchored_suffixes, length=length), _SUFFIX_SCHEMA
    )

    # Break ties by block to avoid skew: a very frequent passage is spread over many buckets.
    num_buckets = max(
        shuffle_partitions(docs.sparkSession), blocks.count // _BLOCKS_PER_BUCKET
    )
    matches_df = suffixes_df.repartitionByRange(
        num_buckets, "suffix", "block"
    ).mapInArrow(
        partial(_find_bucket_duplicates, length=length),
        from_arrow_schema(_MATCH_SCHEMA),
    )
    duplicates_df = _resolve_cross_bucket_matches(matches_df)
    return blocks.combine(
        duplicates_df,
        partial(_remove_duplicate_spans, length=length),
        _DEDUPED_TEXT_SCHEMA,
    )


def _resolve_cross_bucket_matches(matches_df: DataFrame) -> DataFrame:
    """Keep duplicates found within a bucket, and edge windows reported by more than one bucket.

    Each bucket reports a window once, so an edge window's group has at most one row per bucket.
    """
    is_confirmed = F.col("edge_window").isNull()
    window_spec = Window.partitionBy(
        "edge_window", F.when(is_confirmed, F.col("block"))
    )
    return (
        matches_df.withColumn("reports", F.count("*").over(window_spec))
        .where(is_confirmed | (F.col("reports") > 1))
        .select("block", "start", "end")
    )


def _ngram_width(length: int) -> int:
    """Return the largest power of two that is at most half a window and ``_MAX_NGRAM_BYTES``."""
    return min(_MAX_NGRAM_BYTES, 1 << (length.bit_length() - 2))


def _hash_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram at every position by prefix doubling. Only the upper bits are well mixed."""
    hashes = data + np.uint64(1)
    step = 1
    factor = int(ODD_MULTIPLIER)
    while step < width:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        step, factor = 2 * step, factor * factor % 2**64
    return hashes * ODD_MULTIPLIER


def _sample_ngrams(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and fingerprints of the n-grams sampled for counting."""
    width = _ngram_width(length)
    positions, fingerprints = [], []
    for start in range(0, len(data) + 1, _HASH_CHUNK_BYTES):
        hashes = _hash_ngrams(
            data[start : start + _HASH_CHUNK_BYTES + width - 1], width
        )
        sampled = np.flatnonzero(hashes < 2**64 // _NGRAM_SAMPLE_INTERVAL)
        positions.append(start + sampled)
        fingerprints.append(hashes[sampled])
    return np.concatenate(positions), mix64(np.concatenate(fingerprints))


def _find_candidate_ranges(
    block: Block, totals: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and window count of each run of candidate duplicate windows."""
    positions, fingerprints = _sample_ngrams(block.data, length)
    unique_positions = positions[corpus_counts(fingerprints, totals) == 1]
    excluded_starts, excluded_ends = merge_spans(
        np.concatenate([unique_positions + _ngram_width(length), block.offsets + 1])
        - length,
        np.concatenate([unique_positions + 1, block.offsets]),
    )
    starts = excluded_ends[:-1]
    ends = excluded_starts[1:]
    chunk_counts = -((starts - ends) // _HASH_CHUNK_BYTES)
    starts = np.repeat(starts, chunk_counts) + _HASH_CHUNK_BYTES * concat_ranges(
        0, chunk_counts
    )
    return starts, np.minimum(np.repeat(ends, chunk_counts) - starts, _HASH_CHUNK_BYTES)


def _find_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the position of each window's minimizer (its leftmost minimum-hash n-gram)."""
    width = _ngram_width(length)
    hashes = _hash_ngrams(data, width)
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered, ngrams_per_window = 1, length - width + 1
    while step := min(covered, ngrams_per_window - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _build_anchored_suffixes(block: Block, totals: pa.Table, length: int) -> pa.Table:
    """Build each anchor's suffix and reversed left context, truncated to the windows it anchors.

    Anchors in the block with the same suffix and left context are grouped into one row.
    """
    starts, counts = _find_candidate_ranges(block, totals, length)
    sizes = counts + length - 1
    text = block.data.tobytes()
    anchors_by_context = defaultdict(list)
    for chunk in batch_slices(sizes, _HASH_CHUNK_BYTES):
        positions = concat_ranges(starts[chunk], sizes[chunk])
        windows = concat_ranges(lengths_to_offsets(sizes[chunk])[:-1], counts[chunk])
        anchors = _find_anchors(block.data[positions], length)[windows]
        first_idx = np.flatnonzero(np.diff(anchors, prepend=-1))
        last_idx = np.append(first_idx[1:], len(windows)) - 1
        runs = positions[
            np.column_stack([windows[first_idx], anchors[first_idx], windows[last_idx]])
        ]
        for first, anchor, last in runs.tolist():
            context = text[anchor : last + length], text[first:anchor][::-1]
            anchors_by_context[context].append(anchor)
    columns = [
        [suffix for suffix, _ in anchors_by_context],
        [left_context for _, left_context in anchors_by_context],
        np.full(len(anchors_by_context), block.number),
        list(anchors_by_context.values()),
    ]
    return build_arrow_table(columns, _SUFFIX_SCHEMA)


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within a bucket, and the edge windows that may match in another.

    Two windows that start ``offset`` bytes before their anchors are equal if their suffixes share
    ``length - offset`` leading bytes and their reversed left contexts share ``offset``.
    """
    if not (batches := list(batches)):
        return
    bucket = pa.concat_batches(batches)
    suffix_array, suffix_lcp = sort_strings(bucket["suffix"])
    bucket = bucket.take(suffix_array)
    left_order, left_lcp = sort_strings(bucket["before"])
    left_rank = np.argsort(left_order)
    min_offset = length - pc.binary_length(bucket["suffix"]).to_numpy()
    max_offset = pc.binary_length(bucket["before"]).to_numpy()
    occurrences = pc.list_value_length(bucket["anchors"]).to_numpy()

    min_dup_offset = np.full(len(bucket), length)
    max_dup_offset = np.full(len(bucket), -1)
    edge_rows = []
    for offset in range(max_offset.max() + 1):
        rows = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        suffix_group = np.cumsum(suffix_lcp < length - offset)
        left_group = np.cumsum(left_lcp < offset)[left_rank[rows]]
        _, first_idx, window_ids = np.unique(
            suffix_group[rows] * (len(bucket) + 1) + left_group,
            return_index=True,
            return_inverse=True,
        )
        dup_rows = rows[np.bincount(window_ids, occurrences[rows])[window_ids] > 1]
        min_dup_offset[dup_rows], max_dup_offset[dup_rows] = (
            np.minimum(min_dup_offset[dup_rows], offset),
            offset,
        )
        rows = rows[first_idx]
        edge_rows.append(
            rows[
                (suffix_group[rows] == suffix_group[0])
                | (suffix_group[rows] == suffix_group[-1])
            ]
        )

    row_idx = pc.list_parent_indices(bucket["anchors"]).to_numpy()
    anchors = bucket["anchors"].flatten().to_numpy()
    spans = [
        anchors - max_dup_offset[row_idx],
        anchors + length - min_dup_offset[row_idx],
    ]
    matches = build_arrow_table(
        [bucket["block"].take(row_idx), *spans, pa.nulls(len(row_idx))], _MATCH_SCHEMA
    )
    yield from matches.filter(max_dup_offset[row_idx] >= 0).to_batches()
    yield from _emit_edge_windows(bucket, edge_rows, length)


def _emit_edge_windows(
    bucket: pa.RecordBatch, rows_by_offset: list[np.ndarray], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one occurrence of each edge window, with its bytes for cross-bucket comparison."""
    all_rows = np.concatenate(rows_by_offset)
    all_offsets = np.repeat(
        np.arange(len(rows_by_offset)), list(map(len, rows_by_offset))
    )
    for chunk in batch_slices(np.full(len(all_rows), length), BLOCK_BYTES):
        rows = bucket.take(all_rows[chunk])
        offsets = all_offsets[chunk]
        parts = zip(
            rows["before"].to_pylist(), rows["suffix"].to_pylist(), offsets, strict=True
        )
        windows = [
            left[:offset][::-1] + right[: length - offset]
            for left, right, offset in parts
        ]
        starts = pc.list_element(rows["anchors"], 0).to_numpy() - offsets
        yield from build_arrow_table(
            [rows["block"], starts, starts + length, windows], _MATCH_SCHEMA
        ).to_batches()


def _remove_duplicate_spans(block: Block, repeats: pa.Table, length: int) -> pa.Table:
    """Remove duplicate spans from a block's texts, including every window of a duplicated text."""
    sizes = np.diff(block.offsets)
    duplicate_texts = np.flatnonzero((block.copies > 1) & (sizes >= length))
    starts = np.concatenate(
        [repeats["start"].to_numpy(), block.offsets[duplicate_texts]]
    )
    ends = np.concatenate(
        [repeats["end"].to_numpy(), block.offsets[duplicate_texts + 1]]
    )

    # Leave a one-byte gap between texts so that spans from adjacent texts don't merge.
    text_idx = np.searchsorted(block.offsets, starts, "right") - 1
    text_starts = block.offsets + np.arange(len(block.offsets))
    starts, ends = merge_spans(starts + text_idx, ends + text_idx)
    text_idx = np.searchsorted(text_starts, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - text_starts[text_idx], ends - text_starts[text_idx]], type=_SPAN_TYPE
    )
    span_offsets = np.searchsorted(starts, text_starts)

    boundaries = np.column_stack([starts - text_idx, ends - text_idx]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(block.data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    deduped = binary_array(
        block.data[keep_mask],
        block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    return build_arrow_table(
        [block.keys, sizes, list_array(spans, span_offsets), deduped],
        _DEDUPED_TEXT_SCHEMA,
    )
