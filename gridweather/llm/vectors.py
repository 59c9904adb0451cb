"""Vectors that can be compared, and equal ones as one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Two hashes that stand for a vector; different vectors share both once in 2**128 pairs.
PRINT = ["one", "two"]


def prints(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, one, two) for each row; one and two are null if the vector has no direction.

    That is so if it is null, empty or zero, or has null or non-finite components.
    """
    e = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(e, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = finite & F.exists(e, lambda x: x != 0)
    return vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64(e)).alias("one"), F.when(usable, F.xxhash64(e, F.lit(1))).alias("two"))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, as rows in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """The same directions with length 1, in single precision; scaled first, so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return (scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))).astype(np.float32)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in double precision; the same pair always gives the same number."""
    top = np.abs(a).max(1), np.abs(b).max(1)
    extreme = (np.maximum(*top) > 1e100) | (np.minimum(*top) < 1e-100)
    if extreme.any():
        a, b = np.where(extreme[:, None], a / top[0][:, None], a), np.where(extreme[:, None], b / top[1][:, None], b)
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
