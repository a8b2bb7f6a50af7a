"""Learning from every labelled document, with the work split over tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.llm.pooled_network import PooledNetwork
from wattline.llm.words import slices

# Texts per step, and texts that one task goes through in all passes together if there are few, or in each pass if there are many.
BATCH = 32
TASK_TEXTS = 9_600
_PIECE = 1 << 16
# Weights are added up as whole multiples of this, so that the order of adding does not matter.
_UNIT = 2.0**-32

TokenIds = Callable[[pa.Array], list[np.ndarray]]


def fold(folds: int) -> Column:
    """Stable fold of a row: CRC-32 of ``doc_id`` as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, usable: Column) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of every whole text that has a usable label.

    Labels of other documents than these add no rows. Texts and labels always
    meet by shuffle: the labels grow with the texts, so they may not fit a broadcast.
    """
    known = labels.where(usable & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    return store_stage(documents.where("text is not null").select("doc_id", "text").join(known.hint("merge"), "doc_id"), "labelled")


def tokens_and_labels(batches: Iterator[pa.RecordBatch], token_ids: TokenIds) -> Iterator[tuple[np.ndarray, int]]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield from zip(token_ids(part.column("text")), part.column("label").to_pylist(), strict=True)


def _in_pieces(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i, start in enumerate(range(0, len(vector), _PIECE)):
        yield pa.RecordBatch.from_pydict({"piece": pa.array([i], pa.int32()), "data": [vector[start : start + _PIECE].tobytes()]})


def _add_up(vectors: DataFrame, kind: type, unit: float = 1) -> np.ndarray:
    """Sum of the tasks' vectors of ``kind``, in whole multiples of ``unit``.

    Vectors come in pieces; no task sees more than one sum per piece at a time.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, data in zip(batch.column("piece").to_pylist(), batch.column("data"), strict=True):
                values = np.frombuffer(data.as_buffer(), kind).astype(np.float64) / unit
                sums[piece] = sums.get(piece, 0) + np.rint(values).astype(np.int64)
        for piece, total in sums.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "data": [total.tobytes()]})

    rows = vectors.repartition("piece").mapInArrow(add, "piece int, data binary").collect()
    return np.concatenate([np.frombuffer(row.data, np.int64) for row in sorted(rows, key=lambda row: row.piece)])


def count_tokens(texts: DataFrame, token_ids: TokenIds, tokens: int) -> np.ndarray:
    """How many of the texts hold each token, one row per label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, tokens), np.int32)
        for ids, label in tokens_and_labels(batches, token_ids):
            counts[label, np.unique(ids)] += 1
        yield from _in_pieces(counts.ravel())

    return _add_up(texts.select("text", "label").mapInArrow(count, "piece int, data binary"), np.int32).reshape(2, tokens)


def label_totals(texts: DataFrame) -> np.ndarray:
    """Number of texts of label 0 and of label 1."""
    counts = {row.label: row["count"] for row in texts.groupBy("label").count().collect()}
    return np.array([counts.get(0, 0), counts.get(1, 0)])


def fit_network(network: PooledNetwork, texts: DataFrame, totals: np.ndarray, token_ids: TokenIds, passes: int = 1) -> None:
    """Fit ``network`` to all ``texts``; both labels weigh the same in total.

    In each pass the texts are dealt out anew to tasks, whose number follows
    from the number of texts alone. Every task starts from the same weights and
    goes through its own texts; the next pass starts from the mean of their
    weights. Few texts are gone through several times in a pass. A task holds
    only some texts at once.
    """
    rows = int(totals.sum())
    if not rows:
        return
    tasks, repeats = math.ceil(rows / TASK_TEXTS), max(1, round(TASK_TEXTS / passes / rows))
    label_weights = [rows / 2 / max(n, 1) if n < rows else 0.5 for n in totals.tolist()]
    updates = math.ceil(rows * repeats / tasks / BATCH)
    for i in range(passes):
        key = F.xxhash64("doc_id", F.lit(i))
        repeated = texts.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
        dealt = repeated.repartitionById(tasks, F.pmod(F.hash(key), F.lit(tasks)))
        shares = dealt.sortWithinPartitions("repeat", F.xxhash64("doc_id", F.lit(i), "repeat"), "text", "label")
        _run_pass(network, shares.select("text", "label"), label_weights, i * updates, passes * updates, token_ids)


def _run_pass(network: PooledNetwork, shares: DataFrame, label_weights: list[float], done: int, updates: int, token_ids: TokenIds) -> None:
    """Set the weights to the mean of those that the tasks reach, each on its partition of ``shares``."""
    names = list(network.weights)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        texts_of_task = tokens_and_labels((b for part in ([first], batches) for b in part), token_ids)
        network.fit(texts_of_task, label_weights, BATCH, done, updates)
        weights = np.concatenate([network.weights[name].ravel() for name in names])
        yield from _in_pieces(np.append(weights, np.float32(1)))

    total = _add_up(shares.mapInArrow(fit, "piece int, data binary"), np.float32, _UNIT)
    mean, start = total[:-1] / total[-1], 0
    for name in names:
        old = network.weights[name]
        network.weights[name] = mean[start : start + old.size].reshape(old.shape).astype(np.float32)
        start += old.size
