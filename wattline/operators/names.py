"""Matching site names to buildings although they are misspelt.

Comparing every name with every other grows with the square of their number.
Two names that differ in few characters must share several runs of three
letters, though. Each name is therefore looked up under its rarest runs only,
just as many as few differences can spoil, so that close names always meet and
runs such as "hal" or "cen" bring nobody together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.functions.text import name_key
from wattline.operators.enrichment import building_key_index

# Characters of the longer name per allowed edit.
PER_EDIT = 7
_RUN = 3


def _runs(key: Column) -> Column:
    """Runs of three characters, each numbered if it repeats; a shorter key is one run."""
    runs = F.transform(F.sequence(F.lit(1), F.length(key) - _RUN + 1), lambda i: key.substr(i, F.lit(_RUN)))
    numbered = F.transform(runs, lambda run, i: F.concat(run, F.size(F.filter(F.slice(runs, 1, i), lambda earlier: earlier == run))))
    return F.when(F.length(key) >= _RUN, numbered).otherwise(F.array(key))


def rarest_runs(keys: DataFrame, per_edit: int = PER_EDIT) -> DataFrame:
    """``key`` and ``run``: keys with at most one edit per ``per_edit`` characters share at least one row.

    An edit spoils at most three runs, so of any 3k + 1 runs of a name one
    survives k edits. If all names choose by the same order, here the rarest
    first, two close names choose a common one.
    """
    runs = store_stage(keys.select("key").distinct().select("key", F.explode(_runs(F.col("key"))).alias("run")), "runs")
    found = runs.join(runs.groupBy("run").agg(F.count("*").alias("names")), "run")
    edits = F.floor(F.length("key") / (per_edit - 1))
    place = F.row_number().over(Window.partitionBy("key").orderBy("names", "run"))
    return found.withColumn("place", place).where(F.col("place") <= _RUN * edits + 1).select("key", "run")


def close_keys(left: DataFrame, right: DataFrame, per_edit: int = PER_EDIT) -> DataFrame:
    """Pairs of close keys with their ``similarity``: 1 less the share of edited characters.

    ``left`` and ``right`` have a column ``key``; the result has ``left_key``
    and ``right_key``. Equal keys have similarity 1.
    """
    runs = store_stage(rarest_runs(left.select("key").union(right.select("key")), per_edit), "rarest")
    one = left.select("key").distinct().join(runs, "key").select(F.col("key").alias("left_key"), "run")
    other = right.select("key").distinct().join(runs, "key").select(F.col("key").alias("right_key"), "run")
    longer = F.greatest(F.length("left_key"), F.length("right_key"))
    return (
        one.join(other, "run")
        .select("left_key", "right_key")
        .distinct()
        .withColumn("edits", F.levenshtein("left_key", "right_key"))
        .where(F.col("edits") * per_edit <= longer)
        .select("left_key", "right_key", (1 - F.coalesce(F.try_divide("edits", longer), F.lit(0.0))).alias("similarity"))
    )


def match_site_names(readings: DataFrame, buildings: DataFrame, per_edit: int = PER_EDIT) -> DataFrame:
    """The building that each site name of the readings means, if one alone is most similar.

    One row per normalised site name. ``n_buildings`` counts the buildings that
    reach the highest ``similarity``; with several, ``buildingname`` is null and
    the name is left for review. Without a close name, ``n_buildings`` is 0.
    """
    sites = store_stage(
        readings.groupBy("sitename")
        .agg(F.count("*").alias("n"))
        .groupBy(name_key(F.col("sitename")).alias("key"))
        .agg(F.sum("n").alias("n_readings"))
        .where("key is not null"),
        "sites",
    )
    names = store_stage(building_key_index(buildings).select(F.col("match_key").alias("key"), "buildingname").distinct(), "names")
    pairs = close_keys(sites, names, per_edit).join(names, F.col("right_key") == F.col("key"))
    reached = pairs.groupBy("left_key", "similarity").agg(
        F.countDistinct("buildingname").alias("n_buildings"), F.min("buildingname").alias("buildingname")
    )
    best = reached.groupBy("left_key").agg(F.max(F.struct("similarity", "n_buildings", "buildingname")).alias("best"))
    return sites.join(best, F.col("key") == F.col("left_key"), "left").select(
        F.col("key").alias("site_name_key"),
        "n_readings",
        "best.similarity",
        F.coalesce("best.n_buildings", F.lit(0)).alias("n_buildings"),
        F.when(F.col("best.n_buildings") == 1, F.col("best.buildingname")).alias("buildingname"),
    )
