"""Stages of the corpus pipeline on small rows; texts and credentials are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# The extra columns carry names that the stages could use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, blob string, size long, component_id long, kept string"
EXTRA = ("s", "b", 1, 2, "k")


def _prose(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilmnorst", k=rng.randint(2, 8))) for _ in range(n))


ITEM = _prose("item", 20)
SECRET = "password=hunter2hunter2"
TEXTS = [
    (1, _prose(1), "en"),
    (2, _prose(1), "en"),
    (3, _prose(1) + " more", "fr"),
    (4, _prose(4) + " " + SECRET, "en"),
    (5, _prose(5) + " " + ITEM + " " + _prose(55), "fr"),
    (6, _prose(6), None),
    (7, _prose(7), "en"),
    (7, _prose(7), "en"),
    (8, _prose(8), "en"),
    (8, _prose(88) + " " + SECRET, "en"),
    (None, _prose(9) + " " + SECRET, "en"),
    (None, None, None),
    (10, None, "en"),
    (11, "", "en"),
    (12, " 12 !? ", "en"),
    (13, _prose(13, 30_000), "fr"),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, lang, "ab"[n % 2] if n % 5 else None, len(text or ""), *EXTRA) for n, (i, text, lang) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_texts_without_letters_are_rejected(spark, documents, folder):
    assert _ids(corpus_pipeline.identify_language(spark, documents, folder)) == [1, 2, 3, 4, 5, 6, 7, 7, 8, 8, 13, None]


def test_texts_stay_without_labels_to_learn_from(spark, documents, folder):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert _ids(corpus_pipeline.identify_language(spark, unlabelled, folder)) == [1, 2, 3, 4, 5, 6, 7, 7, 8, 8, 13, None]


def test_one_document_of_each_group_stays(spark, documents, folder):
    assert _ids(corpus_pipeline.drop_near_duplicates(spark, documents, folder)) == [1, 4, 5, 6, 7, 8, 8, 10, 11, 12, 13, None, None]


def test_benchmark_items_go(spark, documents, folder):
    assert _ids(corpus_pipeline.drop_benchmark_items(spark, documents, folder)) == sorted(
        (i for i, *_ in TEXTS if i != 5), key=lambda i: (i is None, i or 0)
    )


def test_only_secrets_are_replaced(spark, documents, folder):
    got = corpus_pipeline.redact_secrets(spark, documents, folder).select("doc_id", "text").collect()
    want = [(i, text and text.replace(SECRET, "[secret]")) for i, text, _ in TEXTS]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_stages_keep_columns_and_take_empty_tables(spark, documents, folder):
    for name, stage in corpus_pipeline.STAGES:
        for docs in (documents, documents.where(F.lit(False))):
            result = stage(spark, docs, folder)
            assert result.columns[: len(docs.columns)] == docs.columns, name
            assert (result.count() > 0) == (docs is documents), name


def test_whole_pipeline(spark, folder):
    text = " ".join(r.text for r in corpus_pipeline.run(spark, folder).collect())
    assert text and SECRET not in text and ITEM not in text


def test_texts_in_unknown_languages_go(spark, documents, folder):
    # The labelled texts use few letters; these use others, and are letters nonetheless.
    others = [(20, "Ελληνικό κείμενο για δοκιμή " * 20), (21, "zqxy ückw hjfpg vkzx " * 20), (22, "zqxy")]
    docs = documents.union(spark.createDataFrame([(i, text, None, "a", 1, *EXTRA) for i, text in others], documents.schema))
    kept = _ids(corpus_pipeline.identify_language(spark, docs, folder))
    assert [i for i in kept if i is not None and i >= 20] == [22]
    assert [i for i in kept if i is None or i < 20] == _ids(corpus_pipeline.identify_language(spark, documents, folder))
