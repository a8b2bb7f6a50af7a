"""Toxicity by a convolutional network over hashed word embeddings.

Each word gets the sum of three embeddings, chosen by hashes of the whole word
and of its first four and six bytes. An inflected form that never occurred in
the labelled rows thus still shares the embeddings of its stem. Filters of one,
two and three words feed the output. Languages differ in how their texts score, so the threshold is set per
language on rows that the network did not learn from; the language is guessed
from the text's most common little words, never read from a column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.pooled_network import PooledNetwork
from wattline.llm.training_rows import count_tokens, fit_network, fold, label_totals, labelled_texts
from wattline.llm.words import byte_values, prefix_hashes, slices, text_bytes, word_hashes

BUCKETS = 1 << 15
LITTLE_WORDS = {
    "en": "the of and to in is that for it with",
    "fr": "le la les des et est que pour dans du",
    "de": "der die und das ist den von mit auf nicht",
    "es": "el los las que y en por con para una",
}
_PUNCTUATION = np.array([b <= 0x20 or (b < 0x80 and not chr(b).isalnum()) for b in range(256)])
_LETTERS = byte_values(_PUNCTUATION)


_STEMS = (4, 6)
_LANGUAGES = [np.sort(word_hashes(*text_bytes(pa.array([words])), _LETTERS)[0]) for words in LITTLE_WORDS.values()]


def new_network() -> PooledNetwork:
    return PooledNetwork(vocabulary=BUCKETS, widths=(1, 2, 3), filters=6, hop=1 << 12, slots=1 + len(_STEMS))


def token_ids(texts: pa.Array) -> list[np.ndarray]:
    """The embedding rows of each word of each text; words are split at ASCII punctuation and A-Z lower-cased."""
    data, bounds = text_bytes(texts)
    hashes, starts, words = word_hashes(data, bounds, _LETTERS)
    pieces = [hashes, *(prefix_hashes(data, bounds, starts, length, _LETTERS) for length in _STEMS)]
    ids = np.stack([(piece % np.uint64(BUCKETS)).astype(np.int32) + i * BUCKETS for i, piece in enumerate(pieces)], axis=1)
    return [ids[low:high] for low, high in zip(words[:-1], words[1:], strict=True)]


def language_guess(texts: pa.Array) -> np.ndarray:
    """Index into ``LITTLE_WORDS`` of the language whose little words are most frequent; the first on ties."""
    hashes, _, words = word_hashes(*text_bytes(texts), _LETTERS)
    counts = []
    for known in _LANGUAGES:
        found = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
        total = np.concatenate([[0], np.cumsum(found)])
        counts.append(total[words[1:]] - total[words[:-1]])
    return np.argmax(counts, axis=0)


def _threshold(counts: dict[float, list[int]], usual: float = 0.0, least: int = 20) -> float:
    """Logit that best separates the labels, halfway between rows; ``usual`` if either label has under ``least`` rows.

    ``counts`` has the number of rows of label 0 and of label 1 at each logit.
    """
    logits = np.array(sorted(counts))
    clean, toxic = np.array([counts[logit] for logit in logits]).reshape(-1, 2).T
    if min(clean.sum(), toxic.sum()) < least:
        return usual
    missed = np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum()
    alarms = 1 - np.concatenate([[0], np.cumsum(clean)]) / clean.sum()
    best = np.flatnonzero(np.isclose(missed + alarms, (missed + alarms).min()))
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    cut = best[len(best) // 2]
    return float((edges[cut] + edges[cut + 1]) / 2)


def learn_thresholds(texts: DataFrame, network: PooledNetwork) -> np.ndarray:
    """The network's threshold per language, from all ``texts``; their logits are counted in hundredths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                column = part.column("text")
                logits = np.clip([network.logit(ids) for ids in token_ids(column)], -30, 30).round(2)
                columns = [pa.array(language_guess(column), pa.int64()), pa.array(logits, pa.float64()), part.column("label")]
                yield pa.RecordBatch.from_arrays(columns, ["language", "logit", "label"])

    scored = texts.select("text", "label").mapInArrow(run, "language long, logit double, label int")
    everywhere: dict[float, list[int]] = {}
    by_language: list[dict[float, list[int]]] = [{} for _ in LITTLE_WORDS]
    for row in scored.groupBy("language", "logit", "label").count().collect():
        for counts in (everywhere, by_language[row.language]):
            counts.setdefault(row.logit, [0, 0])[row.label] += row["count"]
    usual = _threshold(everywhere)
    return np.array([_threshold(counts, usual) for counts in by_language])


def train(texts: DataFrame) -> tuple[PooledNetwork, np.ndarray]:
    """The network and its threshold per language, from all labelled ``texts``; a fifth of them sets the thresholds."""
    network = new_network()
    later = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    earlier = texts.where(~later)
    totals = label_totals(earlier)
    if totals.sum():
        network.start_from_counts(count_tokens(earlier, token_ids, len(network.weights["embedding"])), totals)
        fit_network(network, earlier, totals, token_ids)
    return network, learn_thresholds(texts.where(later), network)


def score(documents: DataFrame, network: PooledNetwork, thresholds: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` of every row, 0.5 at the threshold of the text's language; null counts as an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                logits = np.array([network.logit(ids) for ids in token_ids(texts)]) - thresholds[language_guess(texts)]
                scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def score_toxicity(documents: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """Toxicity of every document, learned from the ``toxic`` labels of all rows where ``usable`` holds.

    Returns one row per input row: ``doc_id``, ``score`` (higher: toxic
    likelier) and ``predicted`` (1 from 0.5 on). An empty table gives no rows;
    without labels every text scores about 0.5.
    """
    network, thresholds = train(labelled_texts(documents, labels, "toxic", usable))
    return score(documents, network, thresholds).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Toxicity of every document in ``folder``; a fifth of the rows is held out from learning."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = fold(5) == 0
    return score_toxicity(documents, labels, ~held_out).select("doc_id", held_out.alias("held_out"), "score", "predicted")
