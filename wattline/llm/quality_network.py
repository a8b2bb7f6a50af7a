"""Text quality by a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.pooled_network import PooledNetwork
from wattline.llm.training_rows import fit_network, fold, label_totals, labelled_texts
from wattline.llm.words import slices, text_bytes


def new_network() -> PooledNetwork:
    return PooledNetwork(vocabulary=256, widths=(5,), filters=16, hop=256)


def token_ids(texts: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text, one id per position."""
    data, bounds = text_bytes(texts)
    return [data[low:high, None] for low, high in zip(bounds[:-1], bounds[1:], strict=True)]


def train(texts: DataFrame) -> PooledNetwork:
    """A network fitted to all labelled ``texts``; without rows it gives every text about 0.5."""
    network = new_network()
    fit_network(network, texts, label_totals(texts), token_ids, passes=3)
    return network


def score(documents: DataFrame, network: PooledNetwork) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null counts as an empty text, which is scored as well."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                logits = np.array([network.logit(ids) for ids in token_ids(part.column("text"))])
                scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def score_quality(documents: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """Quality of every document, learned from the ``quality`` labels of all rows where ``usable`` holds.

    Returns one row per input row: ``doc_id``, ``score`` (higher: good text
    likelier) and ``predicted`` (1 from 0.5 on). An empty table gives no rows.
    """
    network = train(labelled_texts(documents, labels, "quality", usable))
    return score(documents, network).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark, folder: str) -> DataFrame:
    """Quality of every document in ``folder``; a third of the rows is held out from learning."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = fold(3) == 1
    return score_quality(documents, labels, ~held_out).select("doc_id", held_out.alias("held_out"), "score", "predicted")
