"""Finding benchmark items in documents, also when their numbers and names were changed.

Texts are reduced to templates: numbers, units and names become typed
placeholders, other words are lower-cased and lose their punctuation. Windows
of the words and of the template are hashed and joined with those of the
benchmark. The values
behind the placeholders then tell a changed copy from a chance match: each
value of the item must have one value throughout an occurrence.

A bit field of fixed size, set for the benchmark's windows, lets tasks drop
nearly all windows before the join; it never drops a match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.llm.words import byte_values, slices, text_bytes, windows, word_hashes

WINDOW = 8
# A window with changed values needs this many ordinary words to say anything about its origin.
LEAST_WORDS = 4
# An item too short for a full window needs so many words and letters or digits (in bytes); less stands in many texts by chance.
SHORT_ITEM_WORDS = 4
SHORT_ITEM_BYTES = 16
# Share of an item's windows that shows the item in a document.
LEAST_SHARE = 0.3
# So many of an item's words in a row show it too, however long it is.
LONG_RUN = 30
# Matches whose offsets between document and item differ by less than half of one of these may form one occurrence.
DRIFTS = (8, 64, 512)
FIELD_BITS = 1 << 22
UNITS = "mm cm m km mg g kg t ml l s min h ms kw kwh mph kmh percent dollars euros pounds miles feet inches hours minutes days years meters metres grams litres"

_SEPARATORS = np.array([b <= 0x20 or (b < 0x80 and not chr(b).isalnum()) for b in range(256)])
_LETTERS = byte_values(_SEPARATORS)
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?:\n"])
_DIGIT = np.isin(np.arange(256), np.arange(0x30, 0x3A))
_UNITS = np.sort(word_hashes(*text_bytes(pa.array([UNITS])), _LETTERS)[0])
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
_ROWS = "id long, place int, width int, key long, slots array<long>, telling boolean"
_TYPES = {"id": pa.int64(), "place": pa.int32(), "width": pa.int32(), "key": pa.int64(), "slots": pa.list_(pa.int64()), "telling": pa.bool_()}


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where words start in scripts written without spaces: at every Chinese character or Japanese letter, and after it."""
    if len(data) < 3:
        return np.zeros(len(data), bool)
    lead, second = data[:-2], data[1:-1]
    # UTF-8 of U+3000 to U+9FFF.
    starts = np.flatnonzero((lead >= 0xE3) & (lead <= 0xE9) & (second >= 0x80) & (second < 0xC0))
    breaks = np.zeros(len(data) + 1, bool)
    breaks[starts] = True
    breaks[starts + 3] = True
    return breaks[:-1]


def template(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, the same with placeholders, and offsets per text.

    A word that starts with a digit is a number. A capitalised word is a name
    unless it starts a text, a line or a sentence. In scripts without spaces,
    each character is a word.
    """
    hashes, starts, words = word_hashes(data, bounds, _LETTERS, _unspaced(data))
    if not len(hashes):
        return hashes, hashes, words
    ended = np.concatenate([[0], np.cumsum(_ENDS[data], dtype=np.int64)])[starts]
    opens = np.concatenate([[True], ended[1:] != ended[:-1]])
    opens[words[:-1][words[:-1] < len(hashes)]] = True
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    capital = ((first >= 0x41) & (first <= 0x5A)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    unit = _UNITS[np.minimum(np.searchsorted(_UNITS, hashes), len(_UNITS) - 1)] == hashes
    number = _DIGIT[first]
    unit &= np.concatenate([[False], number[:-1]])
    return hashes, np.select([number, unit, capital & ~opens], [_NUMBER, _UNIT, _NAME], hashes), words


def _windows(widths: Sequence[int], field: np.ndarray | None = None):
    """Windows of each text by their exact words, and by their template if that has placeholders and enough ordinary words.

    Items (no ``field``) have windows of ``WINDOW`` words, or one of all words
    if they are shorter but long enough to tell. Documents have windows of all ``widths``, as far as
    the bit in ``field`` is set; their exact windows carry no values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                hashes, typed, words = template(data, bounds)
                plain = np.concatenate([[0], np.cumsum(typed > _UNIT)])
                sizes, ids = np.diff(words), part.column("id").to_pylist()
                text = np.repeat(np.arange(len(sizes)), sizes)
                place = np.arange(len(hashes)) - words[:-1][text]
                letters = np.diff(np.concatenate([[0], np.cumsum(~_SEPARATORS[data])])[bounds])
                enough = (sizes >= WINDOW) | ((sizes >= SHORT_ITEM_WORDS) & (letters >= SHORT_ITEM_BYTES))
                rows = []
                for width in widths:
                    fits = place + width <= sizes[text]
                    if field is None:
                        fits &= (np.minimum(sizes[text], WINDOW) == width) & enough[text]
                    at = np.flatnonzero(fits)
                    if not len(at):
                        continue
                    ordinary = plain[at + width] - plain[at]
                    telling = ordinary >= min(LEAST_WORDS, width)
                    for source, good in ((hashes, ordinary >= 0), (typed, telling & (ordinary < width))):
                        keys = windows(source, width)[at]
                        if field is not None:
                            good &= field[keys % np.uint64(FIELD_BITS)]
                        for i in np.flatnonzero(good):
                            inside = slice(at[i], at[i] + width)
                            slots = None if field is not None and source is hashes else hashes[inside][typed[inside] <= _UNIT].view(np.int64)
                            rows.append((ids[text[at[i]]], place[at[i]], width, keys[i].view(np.int64), slots, telling[i]))
                columns = list(zip(*rows, strict=True)) or [[]] * len(_TYPES)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES.values(), strict=True)], list(_TYPES))

    return run


def _occurrences(offset: Column) -> Column:
    """The occurrences of an item that a match may belong to, by its place in the document less that in the item.

    Matches of one unchanged stretch share their offset; edits move it. So
    matches are grouped by equal offsets, by overlapping ranges of offsets, and
    over the whole document.
    """
    ranges = [F.struct(F.lit(drift).alias("drift"), (F.floor(offset / (drift // 2)) - k).alias("range")) for drift in DRIFTS for k in (0, 1)]
    exact, whole = (F.struct(F.lit(drift).alias("drift"), value.cast("long").alias("range")) for drift, value in ((0, offset), (-1, F.lit(0))))
    return F.array(exact, *ranges, whole)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``. A document holds an item if it has
    ``LEAST_SHARE`` of the item's windows, word by word or with values changed
    consistently, or ``LONG_RUN`` of its words in a row. Each occurrence of an
    item is judged by itself, so other versions in the same text do not hide
    it. Returns ``doc_id``, ``item_id``, and of the fullest such occurrence
    ``share`` (of the item's windows) and ``verbatim`` (numbers, units and
    names agree too).

    An item of fewer than ``WINDOW`` words is one window. With fewer than
    ``SHORT_ITEM_WORDS`` words or ``SHORT_ITEM_BYTES`` bytes of letters and
    digits it is found nowhere, as "Yes" stands in many texts. Windows with few
    ordinary words match by their exact words only. Null and empty texts and rows without an
    id match nothing. Repeated rows count once.
    """
    items = store_stage(
        benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("id"), "text").mapInArrow(_windows(range(1, WINDOW + 1)), _ROWS),
        "items",
    )
    widths = sorted(row.width for row in items.select("width").distinct().collect())
    field = np.zeros(FIELD_BITS, bool)
    # At most one row per 64 bits of the field, however large the benchmark is.
    bit = F.col("key").bitwiseAND(FIELD_BITS - 1)
    for row in items.select(bit.alias("bit")).distinct().groupBy(F.floor(F.col("bit") / 64)).agg(F.collect_list("bit").alias("bits")).toLocalIterator():
        field[row.bits] = True
    found = (
        documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(_windows(widths, field), _ROWS)
        .select(F.col("id").alias("doc_id"), F.col("place").alias("at"), "key", F.col("slots").alias("values"))
    )
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(
        F.countDistinct("place").alias("windows"), F.countDistinct(F.when(F.col("telling"), F.col("place"))).alias("telling_windows")
    )
    same = F.col("slots") == F.col("values")
    matches = (
        found.join(items.withColumnRenamed("id", "item_id"), "key")
        .withColumn("values", F.coalesce("values", "slots"))
        .withColumn("occurrence", F.explode(_occurrences(F.col("at") - F.col("place"))))
        .groupBy("doc_id", "item_id", "occurrence", "place")
        .agg(
            F.min_by(F.arrays_zip("slots", "values"), F.struct(~same, "at")).alias("pairs"),
            F.max(same).alias("verbatim"),
            F.max("telling").alias("telling"),
        )
        .groupBy("doc_id", "item_id", "occurrence")
        .agg(
            F.count("*").alias("found"),
            F.count_if("telling").alias("told"),
            F.min("verbatim").alias("verbatim"),
            F.sort_array(F.collect_list(F.when(F.col("verbatim"), F.col("place")))).alias("copied"),
            F.array_distinct(F.flatten(F.collect_list(F.when(F.col("telling"), F.col("pairs"))))).alias("pairs"),
        )
    )
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["slots"])))
    # So many windows in a row cover LONG_RUN words.
    row = LONG_RUN - WINDOW + 1
    long_run = F.exists(F.zip_with("copied", F.slice("copied", row, F.size("copied") + 1), lambda a, b: F.coalesce(b - a == row - 1, F.lit(False))), lambda x: x)
    told = F.coalesce(F.try_divide("told", "telling_windows"), F.lit(0.0))
    return (
        matches.join(sizes, "item_id")
        .where(((told >= LEAST_SHARE) & consistent) | (F.size("copied") / F.col("windows") >= LEAST_SHARE) | long_run)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(F.greatest(told, F.col("found") / F.col("windows")).alias("share"), "verbatim")).alias("best"))
        .select("doc_id", "item_id", "best.share", "best.verbatim")
    )


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Documents in ``folder`` that hold items of its benchmark."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_items(documents, benchmark)
