"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector by shifting each by its place and multiplying. The sum over a
text is its profile; the sum over the texts of a language is that language's
prototype. A text gets the language whose prototype has the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.llm.training_rows import fold
from wattline.llm.words import slices

DIMENSIONS = 512
SYMBOLS = 256
UNKNOWN = "und"
# Bounds of the training sample: expected texts per language, and characters per text.
SAMPLE_ROWS = 400
SAMPLE_CHARACTERS = 20_000
_PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Symbol of every code point: 0 if it is no letter, the same for both cases of a letter."""
    symbols = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            symbols[code] = 1 + ord(letter.lower()[0]) * 2654435761 % 2**32 % (SYMBOLS - 1)
    return symbols


@cache
def _vectors() -> list[np.ndarray]:
    """The letters' vectors, shifted for the first, second and third place."""
    base = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return [np.roll(base, shift, axis=1) for shift in (2, 1, 0)]


def profile(text: str | None) -> np.ndarray | None:
    """The text's profile at length 1, or None if it has no letter. Other characters count as one gap."""
    total = np.zeros(DIMENSIONS, np.float64)
    seen = False
    for start in range(0, len(text or ""), _PIECE):
        piece = text[max(0, start - 2) : start + _PIECE]
        symbols = _letters()[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
        seen |= bool(symbols.any())
        symbols = np.concatenate([[0], symbols, [0]]).astype(np.int32)
        symbols = symbols[np.concatenate([[True], (symbols[1:] != 0) | (symbols[:-1] != 0)])]
        if len(symbols) > 2:
            grams, counts = np.unique(symbols[:-2] << 16 | symbols[1:-1] << 8 | symbols[2:], return_counts=True)
            first, second, third = _vectors()
            bound = first[grams >> 16] * second[grams >> 8 & 255] * third[grams & 255]
            total += counts.astype(np.float32) @ bound.astype(np.float32)
    length = np.sqrt(total @ total)
    return total / length if seen and length else None


def learn_prototypes(documents: DataFrame, usable: Column) -> dict[str, np.ndarray]:
    """A prototype per non-null ``lang`` of the rows where ``usable`` holds."""
    known = documents.where(usable & F.col("lang").isNotNull())
    sizes = store_stage(known.groupBy("lang").agg(F.count("*").alias("rows")), "languages")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(F.length("text") <= SAMPLE_CHARACTERS).join(sizes, "lang").where(draw * F.col("rows") < SAMPLE_ROWS)
    prototypes: dict[str, np.ndarray] = {}
    for row in sample.select("doc_id", "lang", "text").orderBy("doc_id").toLocalIterator():
        if (vector := profile(row.text)) is not None:
            prototypes[row.lang] = prototypes.get(row.lang, 0) + vector
    return {lang: vector / np.sqrt(vector @ vector) for lang, vector in sorted(prototypes.items())}


def identify_languages(documents: DataFrame, usable: Column) -> DataFrame:
    """Language of every text, learned from ``text`` and ``lang`` of the rows where ``usable`` holds.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score`` (the
    cosine with that language, 0 to 1). Null texts and texts without a letter
    get ``und`` and 0. If there was nothing to learn from, all other texts get
    null and 0.
    Ties go to the first language by name. An empty table gives no rows.
    """
    prototypes = learn_prototypes(documents, usable)
    names, matrix = list(prototypes), np.array(list(prototypes.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                languages, scores = [], []
                for text in part.column("text"):
                    vector = profile(text.as_py())
                    cosines = matrix @ vector if names and vector is not None else None
                    best = int(cosines.argmax()) if cosines is not None else 0
                    languages.append(UNKNOWN if vector is None else names[best] if names else None)
                    scores.append(float(np.clip(cosines[best], 0, 1)) if cosines is not None else 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def language_predictions(spark, folder: str) -> DataFrame:
    """Language of every document in ``folder``; a fifth of the rows is held out from learning."""
    held_out = fold(5) == 0
    found = identify_languages(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
