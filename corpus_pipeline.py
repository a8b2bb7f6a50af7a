"""Preparing a training corpus from ``documents``, stage by stage.

Each stage takes the session, the documents its predecessor kept and the input
folder, and returns the documents it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.llm import decontamination, language_profiles, mixing, near_duplicates, secret_ledger

# Characters from which a text's language is judged, and the least cosine with the profile of a known language.
# Texts in a known language score above 0.9 as a rule, those in a related unknown one below 0.2.
LONG_TEXT = 200
LEAST_RESEMBLANCE = 0.2


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in ``rejected``; rows without an id stay."""
    return docs.join(store_stage(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in other languages than the labelled ones, and texts without a letter.

    A text is in another language if it resembles none of the learned profiles.
    Short texts say too little for that and stay. So do all others if there are
    no labelled texts to learn from. Null and empty texts go. Of rows that
    repeat an id, long texts go only together.
    """
    long_text = F.length("text") >= LONG_TEXT
    found = language_profiles.identify_languages(docs.where(long_text), F.lit(True)).where("lang_pred is not null")
    other = found.groupBy(F.col("doc_id").alias("_other")).agg(F.max("score").alias("_score")).where(F.col("_score") < LEAST_RESEMBLANCE)
    known = docs.join(store_stage(other, "other-languages"), long_text & (F.col("doc_id") == F.col("_other")), "left_anti")
    return known.where(F.col("text").rlike(r"\p{L}")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80% or more.

    Of rows that repeat both id and text, one stays. Texts without words and
    rows without an id have no copies.
    """
    copies = store_stage(near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id").distinct(), "copies")
    repeated = store_stage(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    once = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    again = docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return once.union(again).join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark.

    All rows that repeat such a document's id go with it. Null and empty texts
    and rows without an id stay; a benchmark without items drops nothing.
    """
    return _without(docs, decontamination.find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays.

    Rows that repeat an id are each redacted by their own text. Null and empty
    texts stay as they are.
    """
    found, _ = secret_ledger.find_secrets(docs)
    spans = store_stage(
        found.where("size(spans) > 0")
        .select(F.col("doc_id").alias("_secret_id"), F.col("blob").alias("_secret_blob"), F.col("spans").alias("_secret_spans"))
        .dropDuplicates(["_secret_id", "_secret_blob"]),
        "spans",
    )
    text, found_spans = F.col("text"), F.col("_secret_spans")
    same = F.col("doc_id").eqNullSafe(F.col("_secret_id")) & (secret_ledger.blob_address(text) == F.col("_secret_blob"))
    redacted = F.when(found_spans.isNotNull(), secret_ledger.redact(text, found_spans)).otherwise(text)
    return docs.join(spans, same, "left").withColumn("text", redacted).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents so that the sources share the corpus by weights 5, 2, 1 in turn.

    Longer texts are likelier to be sampled. Null and blank texts have no words
    and are never taken. Rows that repeat an id, or have none, are taken each by
    itself. An empty table gives no rows, here as in every stage.
    """
    return mixing.mixed_documents(mixing.with_preference(docs), preference=mixing.PREFERENCE).drop(mixing.PREFERENCE)


STAGES = [
    ("language ID", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prepared corpus from the documents in ``sf_dir``; each stage reads what the one before stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store_stage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
