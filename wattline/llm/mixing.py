"""Mixing sources to target weights by Pareto order sampling.

Sizes are counted in words. A source whose target exceeds its size is taken
whole as often as it fits; the rest of the target comes from a sample of its
documents. Documents that are certain to be included come first. Each other one
draws a random number, and they are ranked by the odds of that number divided by
the odds of being included. Taking them in rank order until the target is
reached gives a sample of fixed size in which a document's chance is close to
its inclusion probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage

WORD = r"[^\x20\x09-\x0D]+"
# Ranks are summed in this many slices per source, so no task ranks a whole source.
SLICES = 1024
PREFERENCE = "_preference"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_preference(documents: DataFrame) -> DataFrame:
    """Adds ``PREFERENCE``, the square root of the text's words: long texts say more, but the longest must not fill the sample."""
    return documents.withColumn(PREFERENCE, F.sqrt(word_count(F.col("text"))))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Sources
    in code-point order, null last, get the ``weights`` in turn and share the
    sum of all sizes by them. A target stops at ``most`` times the source's
    size, and the others share the excess by weight until none is above.

    Adds ``target`` (double). The result has one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    # Sources reach their limit in the order of limit per weight. The level is
    # what one unit of weight gets once all sources before this one are full.
    full = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn(
        "level", (F.sum("source_size").over(everything) - full) / (F.sum("weight").over(everything) - used)
    )
    # The first source that would not exceed its limit sets the level for all that follow.
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.struct(limit / F.col("weight"), "level"))
    share = F.coalesce(F.min(fits).over(everything)["level"], F.lit(float("inf"))) * F.col("weight")
    return levels.withColumn("target", F.least(limit, share)).select("source", "source_size", "target")


def with_scale(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds ``scale`` to ``sources``: a document's inclusion probability is ``scale`` times its ``liking``.

    Documents for which that reaches 1 are certain and leave less for the
    others, whose probabilities then rise and may reach 1 in turn. This repeats
    until no more become certain, usually two or three times.
    """
    sources = sources.withColumn("scale", F.try_divide("extra", "liked"))
    certain, before = F.coalesce(F.col("scale") * F.col("liking") >= 1, F.lit(False)), 0
    while True:
        totals = store_stage(
            sized.join(sources, F.col("source").eqNullSafe(F.col("of")))
            .groupBy(F.col("of").alias("_of"))
            .agg(
                F.count_if(certain).alias("certain"),
                F.sum(F.when(certain, F.col("size")).otherwise(0)).alias("sure"),
                F.sum(F.when(certain, 0.0).otherwise(F.col("size") * F.col("liking"))).alias("left"),
            ),
            "certain",
        )
        found = totals.agg(F.sum("certain")).first()[0] or 0
        if found == before:
            return sources
        before = found
        rescaled = F.coalesce(F.try_divide(F.greatest(F.col("extra") - F.col("sure"), F.lit(0)), "left"), "scale")
        sources = store_stage(
            sources.join(totals, F.col("of").eqNullSafe(F.col("_of"))).withColumn("scale", F.greatest("scale", rescaled)).select(*sources.columns), "scaled"
        )


def plan_mix(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    preference: str | None = None,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How many words of each document the mix takes.

    ``documents`` needs ``doc_id``, ``source`` and ``text``. ``preference``
    names a column of positive numbers that raise a document's odds of an
    extra copy over others of its source; without it (or where it is null) all
    have the same odds. Returns one row per input row: ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` (its source's), ``taken``
    (words, repeats counted) and the columns named by ``keep``.

    A source's ``taken`` adds up to its target, rounded to a word: the last
    sampled document is taken in part. No document is taken more than ``most``
    times. Draws depend on ``seed``, ``doc_id`` and ``text`` alone, so reruns
    agree and different texts under one id, or without an id, are drawn apart.
    Documents so preferred that their inclusion is certain are taken first.
    Null, empty and blank texts have size 0 and nothing is taken of them. A
    null source is a source of its own. An empty table gives no rows.
    """
    liking = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    drawn = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = store_stage(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), liking.alias("liking"), drawn.alias("drawn"), *keep), "sizes"
    )
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked"))
    targets = source_targets(by_source.select("source", "source_size"), weights, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = store_stage(
        by_source.select(F.col("source").alias("of"), "liked")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .select("of", "liked", "source_size", "target", copies.alias("copies"))
        .withColumn("extra", F.round("target").cast("long") - F.col("copies") * F.col("source_size")),
        "sources",
    )
    sources = with_scale(sized, sources)

    def odds(p: Column) -> Column:
        return p / (1 - p)

    def inside(p: Column) -> Column:
        return F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))

    chance = F.coalesce(F.col("scale") * F.col("liking"), F.lit(0.0))
    usual = inside(F.try_divide("extra", "source_size"))
    # Certain documents come first, in random order, with ranks below 0.
    rank = (
        F.when(F.col("size") == 0, odds(F.col("drawn")))
        .when(chance >= 1, F.col("drawn") - 1)
        .otherwise(odds(F.col("drawn")) / odds(inside(chance)) * odds(usual))
    )
    ranked = (
        sized.join(sources, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rank", rank)
        .withColumn("slice", F.floor(F.when(F.col("rank") < 0, F.col("rank")).otherwise(F.col("rank") / (1 + F.col("rank"))) * SLICES))
    )
    slices = ranked.groupBy("of", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = store_stage(
        slices.select(F.col("of").alias("o"), F.col("slice").alias("s"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")), "slices"
    )
    within = Window.partitionBy("of", "slice").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("extra") - F.col("start") - F.coalesce(F.sum("size").over(within), F.lit(0))
    return (
        ranked.join(starts, F.col("of").eqNullSafe(F.col("o")) & (F.col("slice") == F.col("s")))
        .withColumn("part", F.greatest(F.least(room, F.col("size")), F.lit(0)))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).cast("long").alias("taken"), *keep)
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, one row per copy, with the columns of ``documents`` and ``copy`` (from 1).

    A document taken in part has its leading words, joined by single spaces, as
    its last copy. Takes the options of ``plan_mix``. Rows that repeat an id or
    have none are taken each by itself.
    """
    # Stored, so that every later read gives a row the same number.
    rows = store_stage(documents.withColumn("_row", F.monotonically_increasing_id()), "rows")
    plan = plan_mix(rows, keep=["_row"], **options).where("taken > 0").select("_row", F.col("taken").alias("_taken"), F.col("size").alias("_size"))
    taken = rows.join(plan, "_row")
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))))
    left = (F.col("_taken") - (F.col("copy") - 1) * F.col("_size")).cast("int")
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left), " ")
    return copies.withColumn("text", F.when(left < F.col("_size"), cut).otherwise(F.col("text"))).drop("_row", "_taken", "_size")


def source_mix(spark, folder: str) -> DataFrame:
    """The mix of all documents in ``folder`` with source weights 5, 2, 1 in turn; longer texts are likelier to be sampled."""
    return plan_mix(with_preference(spark.read.parquet(f"{folder}/documents.parquet")), preference=PREFERENCE).drop("source")
