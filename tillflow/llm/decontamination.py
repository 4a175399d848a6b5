"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Texts are tokenised into lowercase words, and each benchmark word is assigned an integer id. One
automaton over those ids holds every n-gram of the test items. Each document is scanned once, and
matches are mapped back to offsets in the original text. The corpus is never shuffled.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillflow.functions.names import quoted
from tillflow.llm.arrays import (
    binary_array,
    flatten_bytes,
    lower_ascii,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    word_bounds,
)
from tillflow.llm.automaton import Automaton, build_automaton
from tillflow.llm.columns import annotate, temp_column_name, valid_text
from tillflow.workspace import IterationState

# With 10-grams, each byte of benchmark prose uses about 25 bytes of memory per Python worker.
AUTOMATON_TEXT_BYTES = 8 << 20

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "first_word", "end_word"], pa.int64())
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window: int = 10,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
    output: str = "overlap",
) -> DataFrame:
    """Add a struct column ``output`` describing how each row's ``text`` overlaps the test items.

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters. An n-gram is
    ``window`` consecutive words from one of an item's ``item_columns``, such as its question or
    answer, or all of the words if there are fewer. The struct contains:

    - ``n_words`` and ``n_hit``: the word count, and the number covered by any matching n-gram;
    - ``item_ids``: the distinct ``item_id`` values of those n-grams, as sorted strings;
    - ``spans``: each maximal run of matched words, as end-exclusive code point and word offsets.

    Null texts have no words. Items with a null id still match but aren't listed, and items that
    share an id are listed once. Long texts are scanned in full, duplicate rows get identical
    results, and an empty benchmark matches nothing. All rows and other columns are preserved.

    A benchmark larger than ``automaton_text_bytes`` is split across several automata. The result is
    the same, but each needs a pass over the corpus, so set the limit as high as memory allows.
    """
    overlap_col = temp_column_name()
    state = IterationState(docs.sparkSession)
    docs = docs.withColumn(
        overlap_col, F.lit(None).cast(from_arrow_type(_OVERLAP_TYPE))
    )
    source = F.struct(valid_text().alias("text"), F.col(overlap_col).alias("earlier"))
    for batch_id, items in enumerate(
        _iter_benchmark_batches(benchmark, item_columns, automaton_text_bytes)
    ):
        if batch_id:
            docs, _ = state.advance(docs, F.lit(True))
        scan = _build_scanner(docs.sparkSession, items, window)
        docs = annotate(docs, scan, pa.schema({overlap_col: _OVERLAP_TYPE}), source)
    return docs.withColumn(output, F.col(overlap_col)).drop(overlap_col)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that overlap the benchmark. ``options`` are passed to ``find_contamination``."""
    overlap_col = temp_column_name()
    annotated = find_contamination(docs, benchmark, output=overlap_col, **options)
    return annotated.where(F.col(overlap_col)["n_hit"] == 0).drop(overlap_col)


def _iter_benchmark_batches(
    benchmark: DataFrame, columns: Sequence[str], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark texts as Arrow tables of up to roughly ``max_bytes`` each."""
    texts = F.explode(
        F.array(*(F.col(quoted(name)).cast("string") for name in columns))
    )
    items = benchmark.select(F.col("item_id").cast("string"), texts.alias("text"))
    items = items.select("item_id", valid_text().alias("text")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_batches = math.ceil(total_bytes / max_bytes)
    for batch_id in range(n_batches):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_batches)) == batch_id
        ).toArrow()


class _Words(NamedTuple):
    """Normalised words for a batch of texts, with per-text offsets and per-word byte ranges."""

    spellings: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _normalise(data: np.ndarray, offsets: np.ndarray) -> _Words:
    data = lower_ascii(data)
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    starts, ends = word_bounds(in_word, offsets)
    tokens = binary_array(data[in_word], lengths_to_offsets(ends - starts))
    return _Words(tokens, np.searchsorted(starts, offsets), starts, ends)


class _ItemIndex(NamedTuple):
    """The benchmark vocabulary and an n-gram-to-item index, as sorted ``pattern << 32 | item``."""

    vocabulary: pa.Array
    holders: np.ndarray
    item_ids: pa.Array

    def items_with(self, patterns: np.ndarray) -> set[str]:
        lower_bounds = np.unique(patterns).astype(np.int64) << 32
        starts, ends = np.searchsorted(
            self.holders, [lower_bounds, lower_bounds + (1 << 32)]
        )
        items = np.unique(
            self.holders[concat_ranges(starts, ends - starts)].astype(np.uint32)
        )
        return set(self.item_ids.take(items).drop_null().to_pylist())


def _encode_words(words: _Words, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its 1-based vocabulary id, or 0 if it is out of vocabulary."""
    return pc.index_in(words.spellings, vocabulary).fill_null(-1).to_numpy() + 1


def _compile(items: pa.Table, window: int) -> tuple[Automaton, _ItemIndex]:
    words = _normalise(*flatten_bytes(items["text"].combine_chunks()))
    vocabulary = words.spellings.unique()
    n_words = np.diff(words.offsets)
    ngram_counts = np.maximum(n_words - window + 1, n_words > 0)
    item_idx = np.repeat(np.arange(len(items)), ngram_counts)
    starts = concat_ranges(words.offsets[:-1], ngram_counts)
    lengths = np.minimum(n_words, window)[item_idx]
    automaton, patterns = build_automaton(
        _encode_words(words, vocabulary), starts, lengths
    )
    postings = np.sort(patterns << 32 | item_idx)
    return automaton, _ItemIndex(
        vocabulary, postings, items["item_id"].combine_chunks()
    )


def _build_scanner(
    spark: SparkSession, items: pa.Table, window: int
) -> Callable[[pa.Array], list]:
    """Build the automaton once and broadcast it as plain arrays that workers cache across tasks."""
    broadcast = spark.sparkContext.broadcast(list(map(tuple, _compile(items, window))))

    def scan(batch: pa.StructArray) -> list[list[dict]]:
        automaton, index = broadcast.value
        return [list(_find_overlaps(batch, Automaton(*automaton), _ItemIndex(*index)))]

    return scan


def _find_overlaps(
    batch: pa.StructArray, automaton: Automaton, index: _ItemIndex
) -> Iterator[dict]:
    """Yield the overlap for each ``text``, merged with previous passes' results in ``earlier``."""
    data, offsets = flatten_bytes(batch.field("text"))
    words = _normalise(data, offsets)
    # Insert an out-of-vocabulary id before each text so that matches can't cross text boundaries.
    symbols = np.insert(_encode_words(words, index.vocabulary), words.offsets, 0)
    text_starts = words.offsets + np.arange(1, len(offsets) + 1)
    starts, ends, patterns = automaton.matches(symbols)
    match_offsets = np.searchsorted(ends, text_starts)

    for row, previous in enumerate(batch.field("earlier").to_pylist()):
        first, end = words.offsets[row : row + 2]
        match_slice = slice(*match_offsets[row : row + 2])
        word_ranges = []
        item_ids = set()
        if match_slice.start < match_slice.stop:
            word_ranges.append(
                np.column_stack([starts[match_slice], ends[match_slice]])
                - text_starts[row]
            )
            item_ids = index.items_with(patterns[match_slice])
        if previous:
            word_ranges += [
                (span["first_word"], span["end_word"]) for span in previous["spans"]
            ]
            item_ids.update(previous["item_ids"])
        spans = []
        if word_ranges:
            content = data[offsets[row] : offsets[row + 1]]
            bounds = (
                pos[first:end] - offsets[row] for pos in (words.starts, words.ends)
            )
            spans = _original_spans(np.vstack(word_ranges), content, *bounds)
        n_hit = sum(span["end_word"] - span["first_word"] for span in spans)
        yield {
            "n_words": end - first,
            "n_hit": n_hit,
            "item_ids": sorted(item_ids),
            "spans": spans,
        }


def _original_spans(
    word_ranges: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[dict]:
    """Merge word ranges and map them to code point offsets in the original text."""
    first_words, end_words = merge_spans(*word_ranges.T)
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    char_offsets = np.searchsorted(
        char_starts, [starts[first_words], ends[end_words - 1]]
    )
    spans = np.vstack([char_offsets, first_words, end_words]).T.tolist()
    return [dict(zip(_SPAN_TYPE.names, span, strict=True)) for span in spans]
