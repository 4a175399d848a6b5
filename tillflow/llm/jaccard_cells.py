"""Per-task logic for the grouped prefix join, run on a *cell* of at most three chunks.

A cell has one row per text, with the columns from ``build_ordered_shingle_sets``. Texts flagged
``probes`` are compared with those flagged ``is_indexed``. Links are returned as pairs, counts or
star edges.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillflow.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from tillflow.llm.columns import build_arrow_table

PAIRS_SCHEMA = pa.schema({"a": pa.binary(), "b": pa.binary(), "jaccard": pa.float64()})
COUNTS_SCHEMA = pa.schema({"key": pa.binary(), "links": pa.int64()})
STAR_EDGES_SCHEMA = pa.schema({"a": pa.binary(), "b": pa.binary()})


def pairs(cell: pa.Table, ratio: Fraction) -> pa.Table:
    """Return every linked pair, with the key of the earlier row as ``a``."""
    keys = cell["key"].to_pylist()
    links = [
        {"a": keys[min(row, match)], "b": keys[max(row, match)], "jaccard": jaccard}
        for row, matches, similarities in _verify_candidates(
            cell, ratio, np.arange(len(cell))
        )
        for match, jaccard in zip(matches, similarities, strict=True)
    ]
    return pa.Table.from_pylist(links, PAIRS_SCHEMA)


def counts(cell: pa.Table, ratio: Fraction) -> pa.Table:
    """For each linked text, count the documents with one of the texts it links to."""
    copies = cell["copies"].to_numpy()
    n_links = np.zeros(len(cell), np.int64)
    for row, matches, _ in _verify_candidates(cell, ratio, np.arange(len(cell))):
        n_links[row] += copies[matches].sum()
        n_links[matches] += copies[row]
    return build_arrow_table([cell["key"], n_links], COUNTS_SCHEMA).filter(n_links > 0)


def stars(cell: pa.Table, ratio: Fraction) -> pa.Table:
    """Return star edges from the first text of each connected component to its other texts."""
    component_ids = np.arange(len(cell))
    for row, matches, _ in _verify_candidates(cell, ratio, component_ids):
        ids_to_merge = component_ids[np.append(matches, row)]
        component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    edges = build_arrow_table(
        [cell["key"].take(component_ids), cell["key"]], STAR_EDGES_SCHEMA
    )
    return edges.filter(component_ids != np.arange(len(cell)))


def meets_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, ratio: Fraction
):
    """Return whether two sets with this overlap and combined size meet the Jaccard threshold."""
    return overlap * ratio.denominator >= (size_sum - overlap) * ratio.numerator


def _generate_candidates(
    cell: pa.Table, ratio: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Filter the group pairs, then yield each probe row with its candidate rows."""
    sizes = cell["size"].to_numpy()
    prefixes = cell["prefix"].to_numpy()
    is_probe = cell["probes"].to_numpy()
    is_indexed = cell["is_indexed"].to_numpy()
    groups = {}
    for row, (size, prefix, side) in enumerate(
        zip(sizes, prefixes, is_probe, strict=True)
    ):
        groups.setdefault((size, prefix.tobytes(), side), []).append(row)
    members = np.concatenate(list(groups.values()))
    member_counts = np.array(list(map(len, groups.values())))
    member_starts = lengths_to_offsets(member_counts)[:-1]
    representatives = members[member_starts]

    # One posting per group and prefix shingle. ``suffix_len`` counts shingles from that one onward.
    shingles = np.concatenate(prefixes[representatives])
    offsets = lengths_to_offsets(list(map(len, prefixes[representatives])))
    group_ids = parent_indices(offsets)
    size = sizes[representatives][group_ids]
    min_overlap = -(-size * ratio.numerator // ratio.denominator)
    suffix_len = min_overlap + offsets[group_ids + 1] - 1 - np.arange(len(group_ids))
    index = np.flatnonzero(is_indexed[representatives][group_ids])
    index = index[np.argsort(shingles[index])]
    list_starts = np.searchsorted(shingles[index], shingles, "left")
    list_sizes = np.searchsorted(shingles[index], shingles, "right") - list_starts

    for group_id, rows in enumerate(groups.values()):
        if is_probe[rows[0]]:
            probes = np.arange(offsets[group_id], offsets[group_id + 1])
            hits = index[concat_ranges(list_starts[probes], list_sizes[probes])]
            probes = np.repeat(probes, list_sizes[probes])
            is_candidate = meets_threshold(
                np.minimum(suffix_len[probes], suffix_len[hits]),
                size[probes] + size[hits],
                ratio,
            )
            hit_groups = np.flatnonzero(np.bincount(group_ids[hits[is_candidate]]))
            candidates = members[
                concat_ranges(member_starts[hit_groups], member_counts[hit_groups])
            ]
            for row in rows:
                yield row, (
                    candidates[candidates < row] if is_indexed[row] else candidates
                )


def _verify_candidates(
    cell: pa.Table, ratio: Fraction, component_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield rows with their verified matches and the Jaccard similarity to each.

    Rows in the same component aren't compared. The caller may merge components between iterations
    by updating ``component_ids`` in place.
    """
    shingle_sets = cell["shared"].chunk(0)
    vocabulary, shingles = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )
    lengths = shingle_sets.value_lengths().to_numpy()
    sizes = cell["size"].to_numpy()
    offsets = lengths_to_offsets(lengths)
    last_seen_row = np.full(len(vocabulary), -1, np.int32)
    for row, candidates in _generate_candidates(cell, ratio):
        candidates = candidates[component_ids[candidates] != component_ids[row]]
        if not len(candidates):
            continue
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        is_common = (
            last_seen_row[
                shingles[concat_ranges(offsets[candidates], lengths[candidates])]
            ]
            == row
        )
        overlaps = np.add.reduceat(
            is_common, lengths_to_offsets(lengths[candidates])[:-1], dtype=np.int64
        )
        size_sum = sizes[row] + sizes[candidates]
        if (is_linked := meets_threshold(overlaps, size_sum, ratio)).any():
            yield row, candidates[is_linked], (overlaps / (size_sum - overlaps))[
                is_linked
            ]
