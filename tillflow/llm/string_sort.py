"""Multikey quicksort (Bentley and Sedgewick, 1997) for short byte strings within a single task."""

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import flatten_bytes, concat_ranges


def sort_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the longest common prefix (LCP) array.

    Each LCP entry is the number of leading bytes a sorted string shares with its predecessor.
    """
    data, offsets = flatten_bytes(strings)
    lengths = np.diff(offsets)
    width = 8 * (lengths.max() // 8 + 1)
    padded = np.zeros((len(strings), width + 8), np.uint8)
    padded[np.arange(width + 8) < lengths[:, None]] = data
    # Pack 8 bytes per sort key. The last key is the length, to distinguish padding from zero bytes.
    keys = padded.view(">u8")
    keys[:, -1] = lengths
    order = multikey_quicksort(keys)

    padded, lengths = padded[order], lengths[order]
    is_mismatch = padded[1:] != padded[:-1]
    is_mismatch[:, -1] = True
    lcp = np.minimum(is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.concatenate([[0], lcp])


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically.

    Each segment is three-way partitioned around a pivot in one column, and only the equal partition
    advances to the next column. Each iteration partitions all active segments at once.
    """
    num_rows, num_cols = keys.shape
    order = np.arange(num_rows)
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while (is_active := (sizes > 1) & (depths < num_cols)).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        values = keys[order[positions], depths[segment_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][segment_ids]
        partition_ids = 3 * segment_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
