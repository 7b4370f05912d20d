"""Find strongly correlated series without an all-pairs comparison, using random hyperplane LSH (Charikar 2002).

Pearson's r is the cosine similarity of two centred series, so the signs of their random projections agree with
probability 1 - acos(r) / pi. The search has three stages, and only the last one moves full series:

1. Generate candidate pairs whose bits are identical or exactly inverted in at least one band.
2. Keep candidates whose full 128-byte signatures are close or nearly opposite by Hamming distance.
3. Filter the remaining pairs by their exact correlation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.matrices import to_matrix
from tickertone.functions.stats import CONSTANT_TOLERANCE
from tickertone.operators.skew import Lookup, explode_tile_pairs, collect_tile_sides
from tickertone.session import materialize

SIGNATURE_BITS = 1024
BUCKET_SIZE = 256
# Limits the per-band collision rate of uncorrelated pairs to 1 in 128, even when there are few series.
MIN_BITS_PER_BAND = 8
# Probability that a pair exactly at the threshold collides in no band. Stronger pairs are missed less often.
MISS_RATE = 0.005


def choose_lsh_bands(
    n_series: int, threshold: float, bucket_size: int
) -> tuple[int, int]:
    """Return the bits per band that keep buckets near `bucket_size`, and the band count needed for `MISS_RATE`."""
    bits_per_band = max(MIN_BITS_PER_BAND, 1 + (n_series // bucket_size).bit_length())
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits_per_band
    return bits_per_band, math.ceil(math.log(MISS_RATE) / math.log1p(-collision_prob))


def find_correlated_pairs(
    packed_df: DataFrame,
    n_days: int,
    threshold: float,
    bucket_size: int = BUCKET_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Find pairs `a` < `b` of the `series` in `packed_df` whose absolute correlation is at least `threshold`.

    Missing days are treated as 0, and constant series are excluded.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not at {threshold}")
    values_expr = f"if(size(days) < {n_days}, array_append(values, 0D), values)"
    vectors = Lookup.of(
        packed_df.where(
            f"array_max({values_expr}) - array_min({values_expr}) >= {CONSTANT_TOLERANCE}"
        )
    )
    sketch = _compute_lsh_sketch(
        n_days, *choose_lsh_bands(vectors.n_rows, threshold, bucket_size), seed
    )
    members_df = materialize(
        vectors.table.select("series", sketch.alias("sketch"))
    ).selectExpr(
        "struct(series, sketch.signature) AS member",
        "posexplode(sketch.buckets) AS (band, bucket)",
    )
    candidates_df = (
        explode_tile_pairs(
            collect_tile_sides(
                members_df, ["band", "bucket"], "member", 2 * bucket_size
            )
        )
        .where(_signatures_are_close(threshold))
        .selectExpr(
            "least(one.series, other.series) AS a",
            "greatest(one.series, other.series) AS b",
        )
        .distinct()
    )
    candidates_df = materialize(candidates_df)
    for side in "ab":
        candidates_df = vectors.named(side, f"days_{side}", f"values_{side}").join_to(
            candidates_df, [side]
        )
    correlations_df = candidates_df.select(
        "a", "b", _exact_correlation(n_days).alias("correlation")
    )
    return correlations_df.where(f"abs(correlation) >= {threshold}")


def _to_unit_vectors(days: pd.Series, values: pd.Series, n_days: int) -> np.ndarray:
    matrix = to_matrix(days, values, n_days, 0.0)
    matrix -= matrix.mean(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_lsh_sketch(
    n_days: int, bits_per_band: int, n_bands: int, seed: int
) -> Column:
    def compute_sketch(days: pd.Series, values: pd.Series) -> pd.DataFrame:
        rng = np.random.default_rng(seed)
        sign_bits = (
            _to_unit_vectors(days, values, n_days)
            @ rng.standard_normal((n_days, SIGNATURE_BITS))
            > 0
        )
        bands = sign_bits[
            :,
            [
                rng.choice(SIGNATURE_BITS, bits_per_band, replace=False)
                for _ in range(n_bands)
            ],
        ]
        # XOR each band with its first bit so that a series and its negation hash to the same bucket.
        buckets = (bands ^ bands[:, :, :1]) @ (1 << np.arange(bits_per_band))
        signatures = np.packbits(sign_bits, axis=1).view(np.int64)
        return pd.DataFrame({"signature": list(signatures), "buckets": list(buckets)})

    return F.pandas_udf(
        compute_sketch, "signature array<bigint>, buckets array<bigint>"
    )("days", "values")


def _signatures_are_close(threshold: float) -> str:
    """Build a Hamming distance predicate that allows four standard deviations above the mean at `threshold`."""
    p_mismatch = math.acos(threshold) / math.pi
    max_distance = math.ceil(
        SIGNATURE_BITS * p_mismatch
        + 4 * math.sqrt(SIGNATURE_BITS * p_mismatch * (1 - p_mismatch))
    )
    hamming_distance = " + ".join(
        f"bit_count(one.signature[{word}] ^ other.signature[{word}])"
        for word in range(SIGNATURE_BITS // 64)
    )
    return f"abs({hamming_distance} - {SIGNATURE_BITS // 2}) >= {SIGNATURE_BITS // 2 - max_distance}"


def _exact_correlation(n_days: int) -> Column:
    def correlate(
        days_a: pd.Series, values_a: pd.Series, days_b: pd.Series, values_b: pd.Series
    ) -> pd.Series:
        a = _to_unit_vectors(days_a, values_a, n_days)
        b = _to_unit_vectors(days_b, values_b, n_days)
        return pd.Series(np.einsum("ij,ij->i", a, b).clip(-1, 1))

    # Mark the UDF nondeterministic so the filter on its result does not evaluate it a second time.
    return F.pandas_udf(correlate, "double").asNondeterministic()(
        "days_a", "values_a", "days_b", "values_b"
    )
