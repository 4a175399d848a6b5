"""Random projections for locality-sensitive hashing: calibration, bucketing and collision counting.

Directions are Gaussian, so the projections of two unit vectors are standard normal with correlation
equal to their cosine similarity. Calibration is therefore independent of the data and its
dimensionality.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PROJECTIONS = 48
# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
_WINDOW_DEVIATIONS = 1.5
_MAX_DIRECTIONS = 256
_TRIAL_PAIRS = 10_000


class Calibration(NamedTuple):
    """LSH parameters that achieve the target recall for pairs at the similarity threshold.

    ``routes`` is the number of hash tables. In each table, a vector's bucket (cell) combines
    ``levels`` hashes, each identifying the nearest of ``directions`` random directions or their
    negations (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).
    """

    threshold: float
    seed: int
    half_window: float
    least_collisions: int
    levels: int
    directions: int
    routes: int

    def cells(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return each vector's bucket ID in the given hash table."""
        rng = np.random.default_rng([self.seed, 1, table_idx])
        bucket_ids = 0
        for _ in range(self.levels):
            projected = vectors @ rng.standard_normal(
                (vectors.shape[1], self.directions)
            )
            bucket_ids = 2 * self.directions * bucket_ids + _nearest_direction(
                projected
            )
        return bucket_ids

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors for collision counting, returning one column per projection."""
        rng = np.random.default_rng([self.seed, 0])
        return unit_vectors @ rng.standard_normal((unit_vectors.shape[1], PROJECTIONS))


def calibrate(
    threshold: float, recall: float, num_buckets: float, seed: int = 0
) -> Calibration:
    """Choose LSH parameters for the given threshold, recall and number of buckets.

    The false negative budget is split evenly between bucketing and collision counting.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold and the recall must lie strictly between 0 and 1"
        )
    max_miss_rate = (1 - recall) / 2
    p_collision = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
    collision_pmf = [
        math.comb(PROJECTIONS, k)
        * p_collision**k
        * (1 - p_collision) ** (PROJECTIONS - k)
        for k in range(PROJECTIONS + 1)
    ]
    min_collisions = int(np.searchsorted(np.cumsum(collision_pmf), max_miss_rate))
    half_window = _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold)

    levels = math.ceil(math.log(max(num_buckets, 2), 2 * _MAX_DIRECTIONS))
    directions = math.ceil(max(num_buckets, 2) ** (1 / levels) / 2)
    p_same_bucket = _same_direction_probability(threshold, directions) ** levels
    num_tables = math.ceil(math.log(max_miss_rate) / math.log1p(-p_same_bucket))
    return Calibration(
        threshold, seed, half_window, min_collisions, levels, directions, num_tables
    )


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_window: float
) -> np.ndarray:
    """Count the projections (columns) on which each query-point pair is within ``half_window``."""
    counts = np.zeros((len(queries), len(points)), np.uint8)
    rank_dtype = np.min_scalar_type(2 * len(points))
    ranks = np.empty(len(points), rank_dtype)
    for centres, values in zip(queries.T, points.T, strict=True):
        order = np.argsort(values)
        ranks[order] = np.arange(len(points))
        starts = np.searchsorted(values[order], centres - half_window, "left").astype(
            rank_dtype
        )
        ends = np.searchsorted(values[order], centres + half_window, "right").astype(
            rank_dtype
        )
        # Ranks before the window wrap around to large unsigned values.
        counts += (ranks - starts[:, None] < (ends - starts)[:, None]).view(np.uint8)
    return counts


def scale_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length lists to a scaled float64 matrix and return it with its row norms.

    Each row is scaled by a power of two, which adds no rounding error and keeps its squared values
    within floating-point range.
    """
    vectors = (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _nearest_direction(projected: np.ndarray) -> np.ndarray:
    nearest = np.abs(projected).argmax(axis=1)
    return 2 * nearest + (projected[np.arange(len(projected)), nearest] < 0)


def _same_direction_probability(cosine: float, directions: int) -> float:
    """Estimate the probability that a pair with this cosine has the same nearest direction.

    There is no closed form, so this returns a Monte Carlo estimate minus three standard errors.
    """
    first, noise = np.random.default_rng(0).standard_normal(
        (2, _TRIAL_PAIRS, directions)
    )
    second = cosine * first + math.sqrt(1 - cosine**2) * noise
    num_matches = np.count_nonzero(
        _nearest_direction(first) == _nearest_direction(second)
    )
    return max(num_matches - 3 * math.sqrt(num_matches), 1) / _TRIAL_PAIRS
