"""Removing passages that occurred before, by prefix-free parsing.

A rolling hash over the bytes triggers phrase boundaries: in every stretch of
``length`` bytes the smallest hash is a trigger. Each phrase spans all
stretches that share one trigger and overlaps its neighbours, so no stretch is
cut. The parse is one row per phrase; equal phrases form the dictionary.

Sorting the parse by trigger and phrase tells most of the answer: a phrase seen
before is repeated as a whole, and one whose trigger occurs nowhere else is not
repeated at all. Only where one trigger has several phrases can they agree in
part. Those dictionary entries are expanded to the first ``length`` bytes of
each of their suffixes, and these are sorted across the corpus.

Repeats inside one batch are settled before the shuffle, so a passage that a
third of all documents share sends one row per batch, not one per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.llm.words import random_words, rolling_sums, slices, span_hashes, text_bytes

TRIGGER_BYTES = 32
_SEGMENT = 1 << 20
_VALUES = random_words(256, 21) | np.uint64(1)
_ROWS = "key long, phrase long, doc_id long, first int, last int, known boolean"


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring keys."""
    step = 1
    while step * 2 <= width:
        keys = np.minimum(keys[:-step], keys[step:])
        step *= 2
    return np.minimum(keys[: len(keys) - (width - step)], keys[width - step :]) if step < width else keys


def parse(data: np.ndarray, bounds: np.ndarray, length: int) -> list[np.ndarray]:
    """Trigger hash, phrase hash, text number, first and last stretch start of every phrase."""
    found = []
    width = length - TRIGGER_BYTES + 1
    last_start = np.repeat(bounds[1:] - length, np.diff(bounds))
    for low in range(0, len(data) - length + 1, _SEGMENT):
        block = data[low : low + _SEGMENT + length - 1]
        sums = rolling_sums(_VALUES[block])
        at = np.arange(len(block) - TRIGGER_BYTES + 1)
        hashes = span_hashes(sums, at, at + TRIGGER_BYTES)
        mask = np.uint64((1 << 21) - 1)
        trigger = (_smallest(hashes & ~mask | at.astype(np.uint64), width) & mask).astype(np.int64)
        starts = np.arange(len(trigger))
        valid = starts + low <= last_start[low : low + len(trigger)]
        new = np.concatenate([[True], (trigger[1:] != trigger[:-1]) | ~valid[:-1]]) & valid
        first = np.flatnonzero(new)
        if not len(first):
            continue
        change = np.flatnonzero(np.concatenate([new[1:] | ~valid[1:], [True]]) & valid)
        text = np.searchsorted(bounds, first + low, side="right") - 1
        phrase = span_hashes(sums, first, change + length)
        found.append([hashes[trigger[first]], phrase, text, first + low - bounds[text], change + low - bounds[text]])
    return [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5


def _settle(key: np.ndarray, phrase: np.ndarray, ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """The batch's rows; those that repeat an earlier row of the batch are joined to runs and marked as known."""
    order = np.lexsort((first, ids, phrase, key))
    key, phrase, ids, first, last = (c[order] for c in (key, phrase, ids, first, last))
    again = np.concatenate([[False], (key[1:] == key[:-1]) & (phrase[1:] == phrase[:-1])]) if len(key) else np.zeros(0, bool)
    # A row that is its own repeat (an id given twice) is no earlier occurrence.
    leader = np.maximum.accumulate(np.where(again, 0, np.arange(len(key)))) if len(key) else np.zeros(0, np.int64)
    again &= (ids != ids[leader]) | (first != first[leader])
    by_place = np.flatnonzero(again)[np.lexsort((first[again], ids[again]))]
    run_ids, run_first, run_last = ids[by_place], first[by_place], last[by_place]
    begins = np.concatenate([[True], (run_ids[1:] != run_ids[:-1]) | (run_first[1:] > run_last[:-1] + 1)]) if len(by_place) else np.zeros(0, bool)
    begin = np.flatnonzero(begins)
    run_last = np.maximum.reduceat(run_last, begin) if len(begin) else run_last
    run_ids, run_first = run_ids[begin], run_first[begin]
    # In order of place, neighbouring rows are alike and take less room in the shuffle.
    fresh = np.flatnonzero(~again)[np.lexsort((first[~again], ids[~again]))]
    spread = random_words(len(run_ids), 5) ^ run_ids.astype(np.uint64)
    columns = [
        np.concatenate([key[fresh], spread]).view(np.int64),
        np.concatenate([phrase[fresh], spread]).view(np.int64),
        np.concatenate([ids[fresh], run_ids]),
        np.concatenate([first[fresh], run_first]).astype(np.int32),
        np.concatenate([last[fresh], run_last]).astype(np.int32),
        np.repeat([False, True], [len(fresh), len(run_ids)]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in _ROWS.split(", ")])


def _phrases(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in slices(batch, "text"):
                key, phrase, text, first, last = parse(*text_bytes(part.column("text")), length)
                parts.append([key.astype(np.uint64), phrase.astype(np.uint64), part.column("doc_id").to_numpy()[text], first, last])
            if parts:
                yield _settle(*(np.concatenate(c) for c in zip(*parts, strict=True)))

    return run


def _suffixes(length: int):
    """Hash of each stretch that starts in the text's ``open`` ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                keys, ids, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for i, (doc_id, ranges) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("open").to_pylist(), strict=True)):
                    for r in ranges:
                        sums = rolling_sums(_VALUES[data[bounds[i] + r["first"] : bounds[i] + r["last"] + length]])
                        at = np.arange(r["last"] - r["first"] + 1)
                        keys.append(span_hashes(sums, at, at + length))
                        ids.append(np.full(len(at), doc_id))
                        starts.append(at + r["first"])
                key, start = np.concatenate(keys), np.concatenate(starts)
                yield _settle(key, key, np.concatenate(ids), start, start)

    return run


def _without(length: int):
    """Counts and digest of what remains of each text without its repeated stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, first, last in zip(*(batch.column(c) for c in ("text", "first", "last")), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                np.add.at(depth, np.minimum(first.values.to_numpy(), len(data)), 1)
                np.add.at(depth, np.minimum(last.values.to_numpy() + length, len(data)), -1)
                gone = np.cumsum(depth[:-1]) > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            removed, spans, digests = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return run


def remove_repeated_passages(documents: DataFrame, length: int = 100) -> DataFrame:
    """What is left of every text without the bytes of any ``length``-byte string that also starts earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text.
    Texts are UTF-8 bytes, strings never cross documents, and all are judged on
    the input. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed) and ``kept_sha256`` (of the bytes
    that remain). Null and empty texts have 0 bytes. Rows without an id are
    left whole and count as no occurrence; rows that repeat an id and text
    count once. An empty table gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    long_enough = documents.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    place = F.struct("doc_id", "first")
    equal, trigger = Window.partitionBy("key", "phrase"), Window.partitionBy("key")
    parsed = (
        long_enough.mapInArrow(_phrases(length), _ROWS)
        .repartition("key")
        .withColumn("repeated", F.col("known") | (place > F.min(place).over(equal)))
        .withColumn("partly", F.min("phrase").over(trigger) < F.max("phrase").over(trigger))
        .where("repeated or partly")
        .select("doc_id", "first", "last", "repeated")
    )
    span = F.struct("first", "last")
    per_text = store_stage(
        parsed.groupBy("doc_id").agg(
            F.collect_list(F.when(F.col("repeated"), span)).alias("closed"), F.collect_list(F.when(~F.col("repeated"), span)).alias("open")
        ),
        "ranges",
    )
    # Both uses below read the same shuffle of the texts.
    touched = long_enough.join(per_text, "doc_id")
    suffixes = (
        touched.where(F.size("open") > 0).select("doc_id", "text", "open").mapInArrow(_suffixes(length), _ROWS)
        .repartition("key")
        .withColumn("repeated", F.col("known") | (place > F.min(place).over(trigger)))
        .where("repeated")
    )
    more = suffixes.groupBy("doc_id").agg(F.collect_list(span).alias("more"))
    ranges = F.concat("closed", F.coalesce("more", F.array().cast("array<struct<first:int,last:int>>")))
    shortened = store_stage(
        touched.join(more, "doc_id", "left")
        .withColumn("ranges", ranges)
        .where(F.size("ranges") > 0)
        .select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"), F.col("ranges.first").alias("first"), F.col("ranges.last").alias("last"))
        .mapInArrow(_without(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
        .dropDuplicates(),
        "shortened",
    )
    whole = documents.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.encode("text", "UTF-8"), 256).alias("whole"))
    return whole.join(shortened, ["doc_id", "n_bytes"], "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )


def texts_without_repeats(spark, folder: str) -> DataFrame:
    """What is left of every document in ``folder`` without 100-byte passages that occurred before."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
