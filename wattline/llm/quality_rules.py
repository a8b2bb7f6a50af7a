"""Quality rules whose cutoffs follow the data of each language and source.

Every document gets a few measures of its form. Quantile sketches of each
measure are built per language and source; they combine before the shuffle and
merge, so a group of any size costs one small sketch per task. The cutoff lies
far above the bulk of the group: texts of an even source are held to a stricter
one than those of a mixed source. A join brings it back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5
# A group's cutoff is its upper quartile plus this many times the distance from its median.
SPREAD = 12.0
# Measures and their cutoff in a group where most texts have the same value, which shows no spread.
MEASURES = {"other_share": 0.3, "letters_per_word": 12.0, "dup_line_share": 0.5}


def _repeated_words(hashes: str) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more; ``hashes`` holds one value per word."""
    last = F.size(hashes) - WINDOW
    windows = F.transform(
        F.sequence(F.lit(1), last + 1),
        lambda i: F.struct(F.xxhash64(*(F.element_at(hashes, i + k) for k in range(WINDOW))).alias("key"), i.alias("at")),
    )
    return F.when(last >= 1, windows)


def measure_documents(documents: DataFrame) -> DataFrame:
    """Counts that describe the form of each text.

    Adds ``n_words``; ``word_chars`` (characters in words); ``n_symbols``
    (characters of ``#*$%&|<>``); ``n_lines`` (lines with a word);
    ``n_dup_lines`` (those that equal an earlier line); ``n_repeat_words`` (words in five-word windows that occur
    twice or more in the text, the first time included); and ``n_letters``
    (letters of any script). Null, empty and blank texts have 0 throughout.
    """
    text = F.coalesce("text", F.lit(""))
    words = documents.withColumn("text", text).withColumn("_words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    hashed = words.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))).withColumn(
        "_joined", F.array_join("_words", "")
    )
    keyed = hashed.withColumn("_windows", _repeated_words("_hashes"))
    lines = F.transform(F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)), lambda line: F.xxhash64(line))
    keys = F.transform("_windows", lambda w: w["key"])
    counted = keyed.withColumn("_lines", lines).withColumn(
        "_repeats", F.when(F.size(F.array_distinct(keys)) < F.size("_windows"), F.array_sort("_windows"))
    )
    # In key order, a window that equals a neighbour occurs more than once.
    def same(i: Column) -> Column:
        return F.element_at("_repeats", i)["key"]

    n = F.size("_repeats")
    repeated = F.filter(
        F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.when(
                ((i > 1) & (same(i) == same(F.greatest(i - 1, F.lit(1))))) | ((i < n) & (same(i) == same(F.least(i + 1, n)))),
                F.element_at("_repeats", i)["at"],
            ),
        ),
        lambda at: at.isNotNull(),
    )
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))

    def cover(state: Column, at: Column) -> Column:
        end = at + WINDOW
        return F.struct(end.alias("end"), (state["covered"] + end - F.greatest(at, state["end"])).alias("covered"))

    covered = F.when(F.col("_repeats").isNotNull(), F.aggregate(F.array_sort(repeated), start, cover, lambda s: s["covered"])).otherwise(0)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length("_joined"),
        "n_symbols": F.length("_joined") - F.length(F.regexp_replace("_joined", r"[#*$%&|<>]+", "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": covered,
        "n_letters": F.length(F.regexp_replace("_joined", r"\P{L}+", "")),
    }
    return counted.withColumns({name: value.cast("long") for name, value in counts.items()}).drop(
        "_words", "_hashes", "_joined", "_windows", "_lines", "_repeats"
    )


def _shares(measured: DataFrame) -> DataFrame:
    """The measures that cutoffs apply to; null for a text without words."""
    chars, words = F.col("word_chars"), F.col("n_words")
    return measured.withColumns(
        {
            "other_share": 1 - F.try_divide("n_letters", chars),
            "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
            "letters_per_word": F.try_divide(chars, words),
        }
    )


def adaptive_cutoffs(shares: DataFrame) -> DataFrame:
    """One row per ``lang`` and ``source`` with the highest accepted value of each measure, as ``max_<measure>``."""
    sketches = shares.groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(name).alias(name) for name in MEASURES))

    def cutoff(name: str, without_spread: float) -> Column:
        has_values = F.kll_sketch_get_n_double(name) > 0

        def quantile(q: float) -> Column:
            return F.when(has_values, F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)))

        spread = quantile(0.75) - quantile(0.5)
        return F.when(spread > 0, quantile(0.75) + SPREAD * spread).otherwise(without_spread)

    return sketches.select("lang", "source", *(cutoff(name, value).alias(f"max_{name}") for name, value in MEASURES.items()))


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """Measures and verdict for every document.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``. Returns
    one row per input row with the counts of ``measure_documents``,
    ``base_failed`` (under 10 words, or over 20% of the words in repeated
    windows) and ``kept``: neither that nor a measure above its group's cutoff.
    A null language or source forms a group of its own. Null and empty texts
    fail; an empty table gives no rows.
    """
    measured = store_stage(measure_documents(documents.select("doc_id", "text", "lang", "source")).drop("text"), "measures")
    shares = _shares(measured)
    cutoffs = store_stage(adaptive_cutoffs(shares), "cutoffs").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    base_failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    above = F.greatest(*(F.coalesce(F.col(m) > F.col(f"max_{m}"), F.lit(False)) for m in MEASURES))
    joined = shares.join(cutoffs, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    return joined.select(*measured.columns, base_failed.alias("base_failed"), (~base_failed & ~above).alias("kept"))


def quality_verdicts(spark, folder: str) -> DataFrame:
    """Form measures and verdict for every document in ``folder``."""
    rules = apply_quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
    return rules.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
