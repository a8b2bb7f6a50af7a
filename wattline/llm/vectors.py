"""Exact integer arithmetic on tables of vectors.

Vectors become whole numbers first, so sums and distances do not depend on the
order in which tasks add them up, and a repeated run gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT_FLOAT = 1 << 53


def whole_components(vector: Column, scale: int, length: int) -> Column:
    """Each component x as floor(``scale`` * x); null unless all ``length`` components are finite.

    Components are limited so that a squared distance always fits 64 bits:
    to 134 million for 64 components.
    """
    limit = isqrt((1 << 62) // length) // 2
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-limit)), F.lit(limit)).cast("int"))
    return F.when((F.size(vector) == length) & ~unusable, whole)


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists, each of ``width`` numbers, as a matrix of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def as_lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The matrix as a column of lists, one per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()).cast(kind))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact matrix product of integers; in floating point, which is faster, if all sums fit its 53 bits."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < _EXACT_FLOAT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def moved_sums(state: DataFrame, parts: int, entries: int, width: int) -> np.ndarray:
    """How the members' sum and number changed for each entry of each part.

    ``state`` has ``x`` (``parts`` * ``width`` integers), ``codes`` (an entry
    per part) and ``before`` (the previous codes, -1 for none). Only vectors
    with a changed code are read into numpy. Each task adds up its own rows, so
    a popular entry is no larger than others. Returns an array of shape
    (parts, entries, width + 1); the last value is the change in number.
    """
    shape = (parts, entries, width + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            x = as_matrix(batch.column("x"), parts * width).reshape(-1, parts, width)
            codes, before = as_matrix(batch.column("codes"), parts), as_matrix(batch.column("before"), parts)
            members = np.concatenate([x, np.ones((*x.shape[:2], 1), np.int64)], axis=2)
            for part in range(parts):
                moved = codes[:, part] != before[:, part]
                left = moved & (before[:, part] >= 0)
                np.add.at(total[part], codes[moved, part], members[moved, part])
                np.subtract.at(total[part], before[left, part], members[left, part])
        changed = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(changed), pa.array(total.ravel()[changed])], ["cell", "value"])

    moved = state.where("codes <> before").select("x", "codes", "before")
    cells = moved.mapInArrow(add_up, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(shape, np.int64)
    for cell, value in cells:
        total.flat[cell] = value
    return total


def means(members: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Each entry's componentwise floor(sum / number); an entry without members stays."""
    number = members[..., -1:]
    return np.where(number > 0, members[..., :-1] // np.maximum(number, 1), entries)
