"""Hashed token features for sequence tagging, and weak token labels from document labels."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import (
    ODD_MULTIPLIER,
    flatten_code_points,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    translate,
    word_bounds,
)
from tillflow.llm.crf import FEATURE_BITS

# Feature matrix rows: the word, its prefixes of these lengths, and the bigram ending at the word.
STEM_LENGTHS = (4, 5, 7)
_LEXICAL_ROWS = 1 + len(STEM_LENGTHS)
# Expected fraction of a toxic word's occurrences that are in documents labelled toxic.
_CUE_PRECISION = 0.97


class Tokens(NamedTuple):
    """A batch of tokenized texts. Starts and ends are code point offsets within each text."""

    features: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def first_token_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first token of each text."""
    is_first = np.zeros(offsets[-1] + 1, bool)
    is_first[offsets] = True
    return is_first[:-1]


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercased alphanumeric tokens and compute their hashed features."""
    code_points, text_offsets = flatten_code_points(texts)
    normalized = translate(
        code_points, lambda char: ord(char.lower()[0]) * char.isalnum()
    )
    starts, ends = word_bounds(normalized > 0, text_offsets)
    offsets = np.searchsorted(starts, text_offsets)
    lengths = ends - starts

    # Weight characters by position in the word, so any stem hash is a difference of prefix sums.
    position_weights = mix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
    weighted = normalized[normalized > 0] * position_weights[concat_ranges(0, lengths)]
    sums = np.cumsum(np.insert(weighted, 0, 0))
    start_idx = lengths_to_offsets(lengths)[:-1]
    unigrams = sums[start_idx + lengths] - sums[start_idx]
    stems = [
        sums[start_idx + np.minimum(lengths, length)] - sums[start_idx]
        for length in STEM_LENGTHS
    ]
    bigrams = (
        np.roll(unigrams, 1) * ~first_token_mask(offsets) * ODD_MULTIPLIER + unigrams
    )
    features = np.empty((_LEXICAL_ROWS + 1, len(unigrams)), np.int32)
    for row, hashes in enumerate([unigrams, *stems, bigrams]):
        features[row] = mix64(hashes + np.uint64(row)) >> (64 - FEATURE_BITS)
    text_starts = text_offsets[parent_indices(offsets)]
    return Tokens(features, offsets, starts - text_starts, ends - text_starts)


def infer_tags_from_doc_labels(
    features: np.ndarray, offsets: np.ndarray, doc_labels: np.ndarray
) -> np.ndarray:
    """Tag a word in a toxic document if it or one of its stems is rare in non-toxic documents.

    To correct for multiple comparisons, a word's likelihood ratio must outweigh the number of words
    that are at least as frequent, any of which could appear only in toxic documents by chance.
    Near-duplicate documents are down-weighted so that together they count once.
    """
    novelty = _novelty_scores(features[-1], offsets)
    is_first_occurrence = np.zeros(offsets[-1], bool)
    for start, end in pairwise(offsets):
        is_first_occurrence[
            start + np.unique(features[0, start:end], return_index=True)[1]
        ] = True
    distinct_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_first_occurrence), offsets)
    )
    weights = np.repeat(novelty, distinct_counts)
    is_toxic = np.repeat(doc_labels, distinct_counts)
    base_rate = (weights[is_toxic].sum() + 1) / (weights.sum() + 2)
    precision = max(_CUE_PRECISION, base_rate)
    log_ratios = weights * np.log(
        np.where(is_toxic, precision / base_rate, (1 - precision) / (1 - base_rate))
    )

    tags = np.zeros(offsets[-1], bool)
    for feature_ids in features[:_LEXICAL_ROWS]:
        tags |= _is_cue(feature_ids[is_first_occurrence], weights, log_ratios)[
            feature_ids
        ]
    return tags & np.repeat(doc_labels, np.diff(offsets))


def _is_cue(
    feature_ids: np.ndarray, weights: np.ndarray, log_ratios: np.ndarray
) -> np.ndarray:
    """Return a mask of the features whose total log-likelihood ratio exceeds their threshold."""
    seen = np.flatnonzero(np.bincount(feature_ids))
    is_cue = np.zeros(1 << FEATURE_BITS, bool)
    frequency = np.ceil(np.bincount(feature_ids, weights)[seen]).astype(int)
    frequency_rank = np.cumsum(np.bincount(frequency)[::-1])[::-1]
    is_cue[seen] = (
        np.bincount(feature_ids, log_ratios)[seen]
        > np.log(frequency_rank[frequency]) + 1
    )
    return is_cue


def _novelty_scores(bigrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Score each text by the inverse of the median frequency of its word 4-grams."""
    ngrams = bigrams.astype(np.int64) << FEATURE_BITS | np.roll(bigrams, 2)
    ordered = np.sort(ngrams)
    novelty = np.ones(len(offsets) - 1)
    duplicates, extra_counts = np.unique(
        ordered[1:][ordered[1:] == ordered[:-1]], return_counts=True
    )
    duplicates = np.append(duplicates, np.iinfo(np.int64).max)
    extra_counts = np.append(extra_counts, 0)
    for text_idx in np.flatnonzero(np.diff(offsets)):
        text_ngrams = ngrams[offsets[text_idx] : offsets[text_idx + 1]]
        idx = np.searchsorted(duplicates, text_ngrams)
        novelty[text_idx] = 1 / (
            1 + np.median(extra_counts[idx] * (duplicates[idx] == text_ngrams))
        )
    return novelty
