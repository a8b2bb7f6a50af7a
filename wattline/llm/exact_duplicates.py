"""Exact duplicates: documents whose texts are equal but for white space.

Texts are compared by the SHA-256 of their normalised form, so they are read
once and never shuffled. A few texts may make up much of a crawl: error pages,
licences, empty texts. Sending all rows of such a text to one task would stop
a large run, so frequent digests take another way than the rest:

1. Misra-Gries counters, merged over all tasks, name every digest that may be
   frequent. Their number is fixed, however large the table.
2. One exact pass over these candidates finds each one's size and first row.
3. These winners are broadcast: rows of frequent texts are settled where they
   are read. All other rows are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage

# Every digest with more than about a thousandth of all rows is found.
COUNTERS = 4096
# Sketches are merged in this many tasks before the last one.
_MERGING_TASKS = 256

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def normalised_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _may_be_frequent(digests: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, among them all that hold a large share of the rows."""
    parts = digests.select("text_sha256", (F.spark_partition_id() % _MERGING_TASKS).alias("part"))
    return (
        parts.groupBy("part")
        .agg(F.expr(f"approx_top_k_accumulate(text_sha256, {counters})").alias("sketch"))
        # Spark cannot combine no sketches at all; grouped, an empty table gives no row instead.
        .groupBy(F.lit("all"))
        .agg(F.expr(f"approx_top_k_combine(sketch, {counters})").alias("sketch"))
        .select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {counters})")).alias("found"))
        .where("found.count > 1")
        .select("found.item")
    )


def _groups(digests: DataFrame) -> DataFrame:
    """Size and first row of each text; rows without an id come last."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    return digests.groupBy("text_sha256").agg(F.count("*").alias("group_size"), first.alias("first"))


def exact_duplicates(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """For each document, the one that stays of all with an equal text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of its
    group), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    Exactly one row of each group is kept, also if rows repeat an id. A null
    text counts as empty, and all empty texts are one group; a blank text
    becomes one space and is not empty. A row without an id is kept only if no
    row of its group has one; ``keep_id`` is null then. An empty table gives no
    rows.
    """
    digests = store_stage(
        documents.select(
            "doc_id", F.sha2(normalised_text(F.col("text")), 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")
        ),
        "digests",
    )
    candidates = F.broadcast(_may_be_frequent(digests, counters))
    winners = store_stage(_groups(digests.join(candidates, F.col("text_sha256") == F.col("item"), "left_semi")), "winners")
    frequent = digests.join(F.broadcast(winners), "text_sha256")
    others = digests.join(F.broadcast(winners), "text_sha256", "left_anti")
    settled = frequent.unionByName(others.join(_groups(others), "text_sha256"))
    return settled.select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among the documents in ``folder``."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
