"""Embedding columns: which vectors can be compared, and their whole components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(name: str) -> Column:
    """Whether the vector and all its components are known and finite."""
    bad = F.exists(name, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(name).isNotNull() & ~bad


def whole_components(name: str, scale: int) -> Column:
    """``floor(scale * x)`` for each component x, as doubles."""
    return F.transform(name, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def whole_matrix(column: pa.Array, scale: int, width: int) -> np.ndarray:
    """The same as rows of a matrix; a vector shorter than ``width`` ends in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out
