"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags every word as toxic or not. Its forward-backward marginals identify the toxic spans and
sum to an expected toxic word count, which logistic calibration turns into a score. The model is
fitted on a bounded sample of labelled documents, and scoring needs no shuffle.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    word_bounds,
)
from tillflow.llm.columns import annotate, iter_batches, valid_text
from tillflow.llm.crf import FEATURE_BITS, Crf, fit_crf, forward_backward
from tillflow.llm.token_features import (
    Tokens,
    first_token_mask,
    infer_tags_from_doc_labels,
    tokenize,
)

# The CRF trains on snippets, capped separately for positives (with a toxic word) and negatives.
_SNIPPET_WORDS = 12
_MAX_SNIPPETS = 16_000
_NUM_FOLDS = 3
# Smaller marginals are excluded from the sum, otherwise any long enough text would score as toxic.
_MIN_MARGINAL = 0.2
# Prior for small training sets: about even odds at one toxic word, regardless of text length.
_DEFAULT_CALIBRATION_WEIGHTS = np.array([0.0, 3.0, 0.0])

_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()}
)
_SCORE_SCHEMA = pa.schema(
    {
        "score": pa.float64(),
        "toxic_words": pa.float64(),
        "toxic_spans": pa.list_(_SPAN_TYPE),
    }
)


class ToxicityModel(NamedTuple):
    """A CRF tagger and calibration weights (intercept, log toxic word count, log length)."""

    tagger: Crf
    curve: np.ndarray


class _Examples(NamedTuple):
    """Tokenized texts with their labels. ``tags`` is ``None`` if there are no token labels."""

    features: np.ndarray
    offsets: np.ndarray
    toxic: np.ndarray
    tags: np.ndarray | None

    def subset(self, doc_mask: np.ndarray) -> "_Examples":
        lengths = np.diff(self.offsets)
        token_mask = np.repeat(doc_mask, lengths)
        tags = None if self.tags is None else self.tags[token_mask]
        offsets = lengths_to_offsets(lengths[doc_mask])
        return _Examples(
            self.features[:, token_mask], offsets, self.toxic[doc_mask], tags
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    span_column: str | None = None,
    sample_rows: int = 8_000,
    sample_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    ``span_column`` optionally names a column of toxic spans in ``labels`` (``start`` and ``end`` in
    code points). Without it, token labels are inferred from the document labels.

    Training uses a pseudo-random sample of distinct, untruncated texts, limited to ``sample_rows``
    and ``sample_bytes``. Texts larger than a quarter of ``sample_bytes`` are skipped, as are rows
    with a null ID or label. A text with conflicting labels is treated as toxic. Without toxic
    examples, all scores are near 0.
    """
    spans = F.col(span_column) if span_column else F.lit(None).cast("int")
    labels = labels.select("doc_id", F.col("toxic").cast("int"), spans.alias("spans"))
    texts_df = docs.select(
        "doc_id", valid_text().alias("text"), F.xxhash64("text").alias("hash")
    )
    sampled_labels_df = (
        texts_df.select("doc_id", "hash", F.octet_length("text").alias("bytes"))
        .filter(F.col("bytes") <= sample_bytes // 4)
        .join(labels.filter(F.col("toxic").isNotNull()).distinct(), "doc_id")
        .groupBy("hash", "bytes")
        .agg(F.max("toxic").alias("toxic"), F.max("spans").alias("spans"))
        .orderBy("hash")
        .limit(sample_rows)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("hash")))
        .filter(F.col("bytes") <= sample_bytes)
    )
    sample_df = (
        texts_df.drop("doc_id").join(F.broadcast(sampled_labels_df), "hash").distinct()
    )
    return _fit_model(
        _build_examples(sample_df.toArrow().sort_by("hash"), span_column is not None)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add three toxicity columns, computed independently for each row from its full ``text``.

    - ``score``: the probability, from 0 to 1, that the document would be labelled toxic.
    - ``toxic_words``: the sum of the token marginals, excluding negligible ones.
    - ``toxic_spans``: runs of words with a toxicity probability above 0.5, as code point offsets
      (end exclusive), each with the mean probability of its words.

    Text that is null or has no words scores 0 and has no spans. Duplicate rows get the same score,
    and empty input gives an empty result. Existing columns with these names are replaced and all
    others are preserved.
    """
    return annotate(docs, partial(_score_texts, model=model), _SCORE_SCHEMA)


def _score_texts(texts: pa.Array, model: ToxicityModel) -> list:
    tokens = tokenize(texts)
    marginals = _predict_marginals(model.tagger, tokens.features, tokens.offsets)
    lengths = np.diff(tokens.offsets)
    toxic_counts = _expected_toxic_words(marginals, tokens.offsets)
    scores = _sigmoid(_calibration_features(toxic_counts, lengths) @ model.curve) * (
        lengths > 0
    )

    starts, ends = word_bounds(marginals > 0.5, tokens.offsets)
    sums = np.add.reduceat(
        marginals[marginals > 0.5], lengths_to_offsets(ends - starts)[:-1]
    )
    spans = [tokens.starts[starts], tokens.ends[ends - 1], sums / (ends - starts)]
    spans = pa.StructArray.from_arrays(spans, type=_SPAN_TYPE)
    return [
        scores,
        toxic_counts,
        list_array(spans, np.searchsorted(starts, tokens.offsets)),
    ]


def _predict_marginals(
    tagger: Crf, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each token's marginal probability of being toxic, given its full text."""
    weights = tagger.weight_table()
    is_first = first_token_mask(offsets)
    marginals = np.empty(offsets[-1])
    for text_slice in batch_slices(np.diff(offsets), 1 << 15):
        token_slice = slice(offsets[text_slice.start], offsets[text_slice.stop])
        scores = weights[features[:, token_slice]].sum(axis=0)
        pair_marginals = forward_backward(
            scores, is_first[token_slice], tagger.transitions
        )
        marginals[token_slice] = pair_marginals[0, 1] + pair_marginals[1, 1]
    return marginals


def _expected_toxic_words(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    thresholded = marginals * (marginals >= _MIN_MARGINAL)
    return np.bincount(parent_indices(offsets), thresholded, len(offsets) - 1).astype(
        np.float64
    )


def _build_examples(sample: pa.Table, has_spans: bool) -> _Examples:
    texts = sample["text"].combine_chunks()
    spans = iter(sample["spans"].to_pylist())
    features, lengths, tags = [], [], []
    for batch in [texts[:0], *iter_batches(texts)]:
        tokens = tokenize(batch)
        features.append(tokens.features)
        lengths.append(np.diff(tokens.offsets))
        tags.append(_tags_from_spans(tokens, [next(spans) for _ in batch]))
    return _Examples(
        np.hstack(features),
        lengths_to_offsets(np.concatenate(lengths)),
        sample["toxic"].to_numpy() > 0,
        np.concatenate(tags) if has_spans else None,
    )


def _tags_from_spans(
    tokens: Tokens, spans_by_text: list[list[dict] | None]
) -> np.ndarray:
    tags = np.zeros(len(tokens.starts), bool)
    for text_idx, spans in enumerate(spans_by_text):
        token_slice = slice(tokens.offsets[text_idx], tokens.offsets[text_idx + 1])
        for span in spans or []:
            tags[token_slice] |= (tokens.starts[token_slice] < span["end"]) & (
                tokens.ends[token_slice] > span["start"]
            )
    return tags


def _fit_model(examples: _Examples) -> ToxicityModel:
    """Fit the calibration on out-of-fold predictions, then the final tagger on all examples."""
    toxic_counts = np.zeros(len(examples.toxic))
    for fold in range(_NUM_FOLDS):
        is_holdout = np.arange(len(toxic_counts)) % _NUM_FOLDS == fold
        toxic_counts[is_holdout] = _out_of_fold_toxic_words(examples, is_holdout)
    weights = _fit_calibration(
        _calibration_features(toxic_counts, np.diff(examples.offsets)), examples.toxic
    )
    return ToxicityModel(_fit_tagger(examples), weights)


def _out_of_fold_toxic_words(examples: _Examples, is_holdout: np.ndarray) -> np.ndarray:
    tagger = _fit_tagger(examples.subset(~is_holdout))
    holdout = examples.subset(is_holdout)
    return _expected_toxic_words(
        _predict_marginals(tagger, holdout.features, holdout.offsets), holdout.offsets
    )


def _fit_tagger(examples: _Examples) -> Crf:
    """Fit the CRF on snippets, preferring hard negatives that share a feature with a toxic word."""
    features, offsets, doc_labels, tags = examples
    if tags is None:
        tags = infer_tags_from_doc_labels(features, offsets, doc_labels)
    is_first = first_token_mask(offsets)
    is_first[::_SNIPPET_WORDS] = True
    snippet_ids = np.cumsum(is_first) - 1
    is_positive = np.bincount(snippet_ids[tags], minlength=is_first.sum()) > 0
    is_toxic_feature = np.zeros(1 << FEATURE_BITS, bool)
    is_toxic_feature[features[:, tags]] = True
    sort_keys = np.random.default_rng(0).random(len(is_positive))
    sort_keys[snippet_ids[is_toxic_feature[features].any(axis=0)]] -= 1
    order = np.argsort(sort_keys)
    is_sampled = np.zeros(len(is_positive), bool)
    for class_mask in (is_positive, ~is_positive):
        is_sampled[order[class_mask[order]][:_MAX_SNIPPETS]] = True
    token_mask = is_sampled[snippet_ids]
    return fit_crf(features[:, token_mask], is_first[token_mask], tags[token_mask])


def _calibration_features(toxic_counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(lengths)), np.log(toxic_counts + 0.1), np.log1p(lengths / 100)]
    )


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards the default weights.

    Updates use a fixed upper bound on the Hessian, so they can't overshoot.
    """
    weights = _DEFAULT_CALIBRATION_WEIGHTS
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(weights)))
    for _ in range(1_000):
        gradient = features.T @ (labels - _sigmoid(features @ weights)) - (
            weights - _DEFAULT_CALIBRATION_WEIGHTS
        )
        weights = weights + inv_hessian_bound @ gradient
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
