"""Column expressions shared by the correlation, prediction and scoring steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative size below which a variance built from sums counts as zero; sums of
# whole- and half-star ratings are exact, averages of repeated ratings are not.
ZERO_VARIANCE_REL = 1e-12

# Error histogram bucket labels and their lower bounds, in report order.
ERROR_BUCKETS = (("err_0_1", 0.0), ("err_1_2", 1.0), ("err_2_3", 2.0),
                 ("err_3_4", 3.0), ("err_4_up", 4.0))


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxx: Column,
                      syy: Column, sxy: Column) -> Column:
    """Pearson correlation of paired values from their count and sums.

    Each side is centred on its own mean over the pairs. Null when either
    side has (numerically) zero variance; clamped to [-1, 1] against rounding.
    """
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    cov = n * sxy - sx * sy
    usable = (vx > F.lit(ZERO_VARIANCE_REL) * n * sxx) & (vy > F.lit(ZERO_VARIANCE_REL) * n * syy)
    w = cov / F.sqrt(vx * vy)
    return F.when(usable, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), w)))


def fold_out_of_range(estimate: Column, mean: Column, low: float = 0.0,
                      high: float = 5.0, digits: int = 9) -> Column:
    """Bring an estimate back towards the scale once; not a clamp.

    Above ``high`` subtract half the mean, below ``low`` add it. The estimate
    is rounded to ``digits`` places first so that rounding noise in a
    weighted sum cannot decide the branch.
    """
    e = F.round(estimate, digits)
    return (F.when(e > F.lit(high), e - mean / 2)
             .when(e < F.lit(low), e + mean / 2)
             .otherwise(e))


def round_half_up(values: np.ndarray, digits: int) -> np.ndarray:
    """Round as Spark's ``round`` does: halves go away from zero."""
    return np.copysign(np.floor(np.abs(values) * 10.0**digits + 0.5) / 10.0**digits, values)


def fold_estimates(estimate: np.ndarray, mean: np.ndarray, low: float = 0.0, high: float = 5.0, digits: int = 9) -> np.ndarray:
    """``fold_out_of_range`` for arrays, for tasks that work on whole blocks."""
    e = round_half_up(estimate, digits)
    return np.where(e > high, e - mean / 2, np.where(e < low, e + mean / 2, e))


def error_bucket_counts(error: Column) -> list[Column]:
    """Five aggregate columns counting errors in [0,1), [1,2), [2,3), [3,4), [4,inf)."""
    out = []
    bounds = [b for _, b in ERROR_BUCKETS] + [None]
    for (name, lo), hi in zip(ERROR_BUCKETS, bounds[1:]):
        cond = error >= F.lit(lo)
        if hi is not None:
            cond = cond & (error < F.lit(hi))
        out.append(F.count_if(cond).cast("bigint").alias(name))
    return out
