"""Near-duplicate documents by min-max hashing of word shingles.

Each document becomes the set of its distinct word shingles. A random
permutation orders the shingles; both the first and the last one are kept, so
``PERMUTATIONS`` hash functions give twice as many signature values. Bands of
values bring similar sets together; every link is then confirmed on the full
sets.

Hot groups stay bounded:

* Documents with equal sets collapse to one representative first.
* Within a band, members are compared with the band's smallest id, not with
  each other. Members that match it are in its group, whatever else they match.
* A member that does not match may still match another one. Similar members
  differ from the smallest id in nearly the same shingles, so they meet under
  the rarest of these. Texts from one template, alike but no duplicates, have
  rare shingles of their own and meet nobody.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.llm.components import connected_components
from wattline.llm.words import mix, random_words, slices, text_bytes, windows, word_hashes

PERMUTATIONS = 80
# Chance that two documents exactly at the threshold share no band.
MISS_RATE = 1e-5
_ROWS = 2048


def band_rows(similarity: float, values: int = 2 * PERMUTATIONS, miss: float = MISS_RATE) -> int:
    """Most signature values per band at which a pair at the threshold is missed at most at rate ``miss``."""
    fitting = [r for r in range(1, 17) if (1 - similarity**r) ** (values // r) <= miss]
    return max(fitting, default=1)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles of a text's word hashes."""
    return np.unique(windows(hashes, width))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value per permutation, then largest value per permutation."""
    factors, shifts = random_words(PERMUTATIONS, 11) | np.uint64(1), random_words(PERMUTATIONS, 12)
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), _ROWS):
        permuted = shingles[start : start + _ROWS, None] * factors + shifts
        low = np.minimum(low, permuted.min(axis=0))
        high = np.maximum(high, permuted.max(axis=0))
    return np.concatenate([low, high])


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` signature values."""
    bands = len(values) // rows
    keys = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys ^ values[i : bands * rows : rows])
    return keys.view(np.int64)


def _sketches(width: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                hashes, _, words = word_hashes(data, bounds)
                sizes, digests, keys = [], [], []
                for low, high in zip(words[:-1], words[1:], strict=True):
                    shingles = shingle_set(hashes[low:high], width)
                    sizes.append(len(shingles))
                    digests.append(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).view(np.int64) if len(shingles) else None)
                    keys.append(band_keys(signature(shingles), rows) if len(shingles) else [])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return sketch


_MEASURES = "a long, b long, size_a long, size_b long, shared long, lost array<long>, gained array<long>"


def _compare(width: int):
    """Exact overlap of the two texts in each row, and the shingles by which the second differs."""

    def shingles(texts: pa.Array) -> np.ndarray:
        return shingle_set(word_hashes(*text_bytes(texts))[0], width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_id, first = None, None
        for batch in batches:
            rows = []
            for i, (a, b) in enumerate(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True)):
                if a != last_id:
                    last_id, first = a, shingles(batch.column("text_a").slice(i, 1))
                second = shingles(batch.column("text_b").slice(i, 1))
                lost = first[~np.isin(first, second, assume_unique=True)]
                gained = second[~np.isin(second, first, assume_unique=True)]
                rows.append((a, b, len(first), len(second), len(first) - len(lost), lost.view(np.int64), gained.view(np.int64)))
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            types = [pa.int64()] * 5 + [pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [f.split()[0] for f in _MEASURES.split(", ")])

    return compare


def _measure(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Exact overlap of each pair (a, b) of document ids."""
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")
    return store_stage(both.mapInArrow(_compare(width), _MEASURES), "measured")


def _linked(shared, size_a, size_b, percent: int):
    return shared * 100 >= (size_a + size_b - shared) * percent


def _open_members(measured: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Documents compared with the same smallest id ``a``, where one did not match it and may link two groups."""
    placed = measured.join(groups, F.col("b") == F.col("node"), "left").select(
        "a",
        "b",
        F.col("size_b").alias("size"),
        "lost",
        "gained",
        F.coalesce("component", "b").alias("root"),
        (~_linked(F.col("shared"), F.col("size_a"), F.col("size_b"), percent)).alias("apart"),
    )
    unsettled = placed.groupBy("a").agg(F.max("apart").alias("any"), F.min("root").alias("low"), F.max("root").alias("high"))
    return store_stage(placed.join(store_stage(unsettled.where("any and low < high").select("a"), "unsettled"), "a"), "members")


def _partner_sizes(members: DataFrame) -> DataFrame:
    """Per ``a``, the classes of similar sizes among its members, with the least and largest size in each."""
    classes = members.groupBy("a", _size_class("size").alias("partner")).agg(F.min("size").alias("least"), F.max("size").alias("most"))
    return classes.groupBy("a").agg(F.collect_list(F.struct("partner", "least", "most")).alias("partners"))


def _size_class(size: str) -> Column:
    """Sizes in one class differ by 2% at most."""
    return F.floor(F.log(F.col(size)) / math.log(1.02))


def _lookups(percent: int) -> Column:
    """Shingles under which a member must be looked up, with the class of partners that it may meet there.

    Let linked documents x and y have n and m shingles. Then x has at most
    ``(100 n - percent m) / (100 + percent)`` that y lacks. If both gained a
    shingle that ``a`` lacks, they meet under one of so many plus one of the
    rarest that x gained. If not, x gained no more than that, and they lost a
    shingle in common; then the same holds for lost ones, with n and m swapped.
    """
    size = F.col("size")

    def shingles(partner: Column) -> Column:
        beyond = F.floor((100 * size - percent * partner["least"]) / (100 + percent)).cast("int")
        missing = F.floor((100 * partner["most"] - percent * size) / (100 + percent)).cast("int")
        gained = F.slice("gained", F.lit(1), beyond + 1)
        lost = F.slice("lost", F.lit(1), F.when(F.size("gained") <= beyond, missing + 1).otherwise(0))
        return F.transform(F.filter(F.concat(gained, lost), lambda x: x["useful"]), lambda x: F.struct(partner["partner"], x["shingle"]))

    possible = F.filter("partners", lambda x: (100 * x["most"] >= percent * size) & (percent * x["least"] <= 100 * size))
    return F.flatten(F.transform(possible, shingles))


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of members that share one of the rarest shingles by which they differ from ``a``.

    Two linked documents of which one does not match ``a`` have a difference
    from ``a`` in common. Each is looked up under as few as the sizes allow, so
    that shingles which many copies lost bring only few of them together. No
    link is lost.
    """

    def marked(side: str, new: bool) -> Column:
        return F.transform(side, lambda x: F.struct(x.alias("shingle"), F.lit(new).alias("new")))

    each = members.select("a", "b", "root", "apart", F.inline(F.concat(marked("lost", False), marked("gained", True))))
    # A shingle is of use where an unmatched document meets one of another group.
    useful = F.max("apart") & (F.min("root") < F.max("root"))
    counted = each.groupBy("a", "shingle").agg(F.count("*").alias("n"), useful.alias("useful"))

    def rarest_first(side: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(side, F.struct("n", "shingle", "useful"))))

    looked_up = (
        each.join(counted, ["a", "shingle"])
        .groupBy("a", "b")
        .agg(rarest_first(F.col("new")).alias("gained"), rarest_first(~F.col("new")).alias("lost"))
        .join(members.select("a", "b", "size", "root", "apart"), ["a", "b"])
        .join(_partner_sizes(members), "a")
        .select("a", "b", "root", "apart", _size_class("size").alias("own"), F.inline(_lookups(percent)))
    )
    looked_up = store_stage(looked_up, "looked-up")
    other = looked_up.where("apart").select(
        "a", "shingle", F.col("own").alias("partner"), F.col("partner").alias("own"), F.col("b").alias("x_b"), F.col("root").alias("x_root")
    )
    met = looked_up.join(other, ["a", "shingle", "own", "partner"]).where("root <> x_root and (not apart or b < x_b)")
    return met.select("a", "b", "x_b").distinct()


def _links_between_members(measured: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links among documents compared with the same smallest id ``a``, where one of them did not match it.

    What two documents share follows from the shingles by which each differs
    from ``a``, so their texts are not needed again.
    """
    members = _open_members(measured, groups, percent)
    candidates = _candidates(members, percent)
    members = members.select("a", "b", "size", F.concat("lost", "gained").alias("differences"))
    x = members.select("a", *(F.col(c).alias(f"x_{c}") for c in ("b", "size", "differences")))
    both = candidates.join(members, ["a", "b"]).join(x, ["a", "x_b"])
    apart = F.size("differences") + F.size("x_differences") - 2 * F.size(F.array_intersect("differences", "x_differences"))
    shared = (F.col("size") + F.col("x_size") - apart) / 2
    links = both.where(_linked(shared, F.col("size"), F.col("x_size"), percent))
    return store_stage(links.select(F.col("b").alias("a"), F.col("x_b").alias("b")), "links")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets that overlap by ``percent`` or more.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. Words are runs of characters other than ASCII white space, with
    A-Z lower-cased. A text of fewer than ``shingle_words`` words is one
    shingle. Returns one row per input row: ``doc_id``, ``n_shingles`` (size of
    its set), ``component_id`` (smallest id it is linked with through any
    number of links, itself included) and ``kept`` (it has that id).

    Null, empty and blank texts have an empty set and are linked with nothing.
    Rows that repeat an id are one document: linked, and kept or dropped
    together. A row without an id is linked with nothing and kept, with a null
    ``component_id``. An empty table gives no rows.
    """
    rows = band_rows(percent / 100)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = store_stage(
        documents.mapInArrow(_sketches(shingle_words, rows), "doc_id long, n_shingles long, digest long, bands array<long>"), "sketches"
    )
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    same = ["digest", "n_shingles"]
    copies = store_stage(usable.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")), "copies")

    keyed = copies.select(F.explode("bands").alias("band"), F.col("first_id").alias("b"))
    anchors = store_stage(keyed.groupBy("band").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last").select("band", "a"), "anchors")
    pairs = store_stage(keyed.join(anchors, "band").where("a < b").select("a", "b").distinct(), "pairs")
    needed = store_stage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "needed")
    texts = store_stage(documents.join(needed, "doc_id"), "texts")
    measured = _measure(pairs, texts, shingle_words)

    groups = connected_components(measured.where(_linked(F.col("shared"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b"))
    extra = _links_between_members(measured, groups, percent)
    if not extra.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(extra))

    # Ids seen with several texts join the groups of all of them.
    repeated = usable.groupBy("doc_id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low < high")
    if not repeated.isEmpty():
        own = usable.join(repeated.select("doc_id"), "doc_id").join(copies.select(*same, "first_id"), same)
        groups = connected_components(
            groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(own.select("doc_id", "first_id"))
        )

    labelled = store_stage(
        copies.join(groups, F.col("first_id") == F.col("node"), "left").select(*same, F.coalesce("component", "first_id").alias("root")), "labels"
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return (
        sketches.select("doc_id", *same)
        .join(labelled, same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def duplicate_classes(spark, folder: str) -> DataFrame:
    """Groups of the documents in ``folder`` whose three-word shingles overlap by 85% or more."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, percent=85)
