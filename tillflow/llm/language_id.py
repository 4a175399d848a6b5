"""Language identification using rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a language or document. Each document is
assigned the language whose profile has the smallest out-of-place distance to its own (Cavnar and
Trenkle, "N-Gram-Based Text Categorization", 1994).
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.arrays import flatten_code_points, translate
from tillflow.llm.columns import (
    annotate,
    iter_batches,
    limit_arrow_batches,
    build_arrow_table,
    temp_column_name,
    valid_text,
)

UNDETERMINED = "und"
DOCUMENT_NGRAMS = 400

# N-grams are encoded as a polynomial hash of their code points, using a prime base just above the
# maximum code point. The encoding is exact up to three characters and a 64-bit hash beyond that.
_HASH_BASE = np.uint64(1_114_117)
_SPACE = ord(" ")
_POSITIONS_PER_BATCH = 1 << 18
_LANES = 16

_Counts = tuple[np.ndarray, np.ndarray]
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "ngram": pa.int64(), "count": pa.int64()}
)
_PREDICTIONS_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


class LanguageProfiles(NamedTuple):
    """Per-language n-gram rankings.

    ``ranks[i, j]`` is the rank of ``ngrams[i]`` in ``languages[j]``, or -1 if it is absent.

    ``coverage`` approximates the fraction of a language's n-gram occurrences that its profile
    covers. Scripts with many characters have low coverage, and therefore low document scores.
    """

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    coverage: dict[str, float]
    size: int
    longest_ngram: int


def learn_profiles(
    docs: DataFrame, size: int = 1_000, longest_ngram: int = 4
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang`` from the full texts.

    Rows with a null language or no words are ignored. Duplicate rows are each counted, and ties
    are broken by n-gram hash. Only the profiles are collected to the driver.
    """
    limit_arrow_batches(docs.sparkSession)
    labelled = docs.select(F.col("lang").cast("string"), valid_text().alias("text"))
    counts = labelled.where(F.col("lang").isNotNull()).mapInArrow(
        partial(_count_ngrams, longest=longest_ngram), from_arrow_schema(_COUNTS_SCHEMA)
    )
    top = counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    # Take the top N per hash bucket first to bound the size of each language's window partition.
    for partition_cols in (["lang", F.pmod(F.hash("ngram"), F.lit(_LANES))], ["lang"]):
        rank = F.row_number().over(
            Window.partitionBy(partition_cols).orderBy(F.desc("count"), "ngram")
        )
        top = top.withColumn("place", rank).where(F.col("place") <= size)
    top = top.toArrow()
    languages, lang_idx = np.unique(top["lang"].to_numpy(), return_inverse=True)
    ngrams, ngram_idx = np.unique(top["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[ngram_idx, lang_idx] = top["place"].to_numpy() - 1

    counts = top["count"].to_numpy()
    is_unigram = top["ngram"].to_numpy().view(np.uint64) < _HASH_BASE
    ratios = np.bincount(lang_idx, counts) / np.maximum(
        np.bincount(lang_idx, counts * is_unigram), 1
    )
    coverage = dict(
        zip(languages, np.minimum(ratios / longest_ngram, 1).tolist(), strict=True)
    )
    return LanguageProfiles(
        languages.tolist(), ngrams, ranks, coverage, size, longest_ngram
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, based only on each row's full ``text``.

    The score is 1 if the document's top ``DOCUMENT_NGRAMS`` n-grams all have the same rank in the
    language profile, and 0 if none appear in it. Ties are broken alphabetically by language. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if there are no
    profiles. Duplicate rows get identical results, and empty input produces empty output.
    Existing columns with these names are overwritten; all others are preserved.
    """
    return annotate(docs, partial(_predict, profiles=profiles), _PREDICTIONS_SCHEMA)


def filter_by_language_fit(
    docs: DataFrame, profiles: LanguageProfiles, min_fit: float = 0.25
) -> DataFrame:
    """Keep rows whose text matches a profiled language, without modifying them.

    Drops texts that have no letters or that score below ``min_fit`` times the predicted language's
    coverage, such as gibberish or an unknown script. If there are no profiles, only texts without
    letters are dropped.
    """

    def is_accepted(texts: pa.Array) -> list[np.ndarray]:
        languages, scores = _predict(texts, profiles)
        coverage = np.array(
            [profiles.coverage.get(language, 0) for language in languages]
        )
        return [_has_letter(texts) & (scores >= min_fit * coverage)]

    accepted_col = temp_column_name()
    flagged_df = annotate(docs, is_accepted, pa.schema({accepted_col: pa.bool_()}))
    return flagged_df.where(accepted_col).drop(accepted_col)


def _normalize_character(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or a space otherwise."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()], bool)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points with spaces around each text, and those spaces' offsets."""
    code_points, offsets = flatten_code_points(texts)
    normalized = np.insert(
        translate(code_points, _normalize_character), offsets, _SPACE
    )
    return normalized, offsets + np.arange(len(offsets))


def _ngram_frequencies(normalized: np.ndarray, longest: int) -> _Counts:
    """Return the sorted distinct n-grams of a normalized text and their counts."""
    padded = np.concatenate([normalized, np.full(longest - 1, _SPACE, np.uint32)])
    chunks = (
        padded[start : start + _POSITIONS_PER_BATCH + longest - 1]
        for start in range(0, len(normalized), _POSITIONS_PER_BATCH)
    )
    return _merge_counts(
        [
            np.unique(_extract_ngrams(chunk, longest), return_counts=True)
            for chunk in chunks
        ]
    )


def _extract_ngrams(chunk: np.ndarray, longest: int) -> np.ndarray:
    """Return hashes of the n-grams that start before the last ``longest - 1`` characters.

    An n-gram may include the space on either side of a word but never spans multiple words.
    """
    num_starts = len(chunk) - longest + 1
    in_word = chunk != _SPACE
    hashes = chunk[:num_starts].astype(np.uint64)
    is_valid = in_word[:num_starts]
    ngrams = [hashes[is_valid]]
    for offset in range(1, longest):
        hashes = hashes * _HASH_BASE + chunk[offset : offset + num_starts]
        if offset == 1:
            is_valid = is_valid | in_word[1 : 1 + num_starts]
        else:
            is_valid = is_valid & in_word[offset - 1 : offset - 1 + num_starts]
        ngrams.append(hashes[is_valid])
    return np.concatenate(ngrams).view(np.int64)


def _merge_counts(partial_counts: list[_Counts]) -> _Counts:
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(ngram_idx, counts).astype(np.int64)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            text_batches = iter_batches(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            ngrams, counts = _merge_counts(
                [
                    _ngram_frequencies(_normalize_texts(texts)[0], longest)
                    for texts in text_batches
                ]
            )
            columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
            yield from build_arrow_table(columns, _COUNTS_SCHEMA).to_batches()


def _predict(
    texts: pa.Array, profiles: LanguageProfiles
) -> tuple[list[str], np.ndarray]:
    languages = [UNDETERMINED] * len(texts)
    scores = np.zeros(len(texts))
    if not profiles.languages:
        return languages, scores
    normalized, offsets = _normalize_texts(texts)
    for i in np.flatnonzero(_has_letter(texts)):
        code_points = normalized[offsets[i] : offsets[i + 1] + 1]
        ngrams, counts = _ngram_frequencies(code_points, profiles.longest_ngram)
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[:DOCUMENT_NGRAMS]]
        distances = out_of_place_distance(doc_profile, profiles)
        languages[i] = profiles.languages[distances.argmin()]
        scores[i] = 1 - distances.min() / (len(doc_profile) * profiles.size)
    return languages, scores


def out_of_place_distance(
    doc_profile: np.ndarray, profiles: LanguageProfiles
) -> np.ndarray:
    """Compute the distance to each language, penalizing missing n-grams by the profile size."""
    ngram_idx = np.minimum(
        np.searchsorted(profiles.ngrams, doc_profile), len(profiles.ngrams) - 1
    )
    ranks = profiles.ranks[ngram_idx]
    is_known = (profiles.ngrams[ngram_idx] == doc_profile)[:, None] & (ranks >= 0)
    rank_diff = np.minimum(
        np.abs(ranks - np.arange(len(doc_profile))[:, None]), profiles.size
    )
    return np.where(is_known, rank_diff, profiles.size).sum(axis=0)
