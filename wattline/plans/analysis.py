"""The analysis as a graph of lazy stages over one set of raw inputs.

``EnergyAnalysis`` names every intermediate table once. Each attribute is a
DataFrame built on first use from earlier attributes. The two stages that
aggregate the raw readings, the daily trend and the distinct site names of
the period, are materialised when first built: later stages use them several times over
(baselines, ratios, excess, Pareto cut, flags), and Catalyst prunes each use
to different columns, so the copies would not share exchanges and every use
would scan the readings again. Everything after them is small and stays lazy.
A job that stores a stage can put the stored table back in its place
(``analysis.use("daily", stored)``); later stages then read the stored files.

Two ingest paths are kept apart on purpose: usage trends come from the clean
readings, while the enriched table (readings x building records x weather)
is used for building attributes and its own reports. Duplicate name matches
therefore never inflate usage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.operators import cleaning, efficiency, enrichment, regression, summaries, trends
from wattline.sources.readers import InputPaths, read_buildings, read_meter_readings, read_weather


class EnergyAnalysis:
    """Lazily built stages of the building-energy analysis."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: InputPaths,
        period: tuple[str, str] = (cleaning.PERIOD_START, cleaning.PERIOD_END),
        cutoff_pct: float = 80.0,
        split_seed: int = 42,
        train_fraction: float = 0.8,
        pareto_buckets: int = 64,
        strict_names: bool = False,
        unique_matches: bool = False,
    ):
        self.spark = spark
        self.inputs = inputs
        self.start, self.end = period
        self.cutoff_pct = cutoff_pct
        self.split_seed = split_seed
        self.train_fraction = train_fraction
        self.pareto_buckets = pareto_buckets
        # strict_names: trim keys again and never match blank names;
        # unique_matches: one building record per site, one weather row per hour.
        self.strict_names = strict_names
        self.unique_matches = unique_matches

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> EnergyAnalysis:
        """Inputs stored as ``<folder>/<table>.parquet``."""
        return cls(spark, InputPaths.in_folder(folder), **kwargs)

    def use(self, stage: str, df: DataFrame) -> DataFrame:
        """Replace a stage by an equivalent frame, such as its stored table."""
        self.__dict__[stage] = df
        return df

    # raw inputs -------------------------------------------------------------
    @cached_property
    def raw_readings(self) -> DataFrame:
        return read_meter_readings(self.spark, self.inputs.readings)

    @cached_property
    def buildings(self) -> DataFrame:
        return read_buildings(self.spark, self.inputs.buildings)

    @cached_property
    def weather(self) -> DataFrame:
        return read_weather(self.spark, self.inputs.weather)

    # cleaning and enrichment -----------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_readings(self.raw_readings)

    @cached_property
    def trend_input(self) -> DataFrame:
        return cleaning.trend_readings(self.raw_readings, self.start, self.end)

    @cached_property
    def period_sites(self) -> DataFrame:
        """Distinct site names of the period, materialised: several stages start from it."""
        return store_stage(enrichment.period_site_names(self.raw_readings, self.start, self.end))

    @cached_property
    def enriched(self) -> DataFrame:
        return enrichment.enrich_readings(
            self.raw_readings,
            self.buildings,
            self.weather,
            self.start,
            self.end,
            strict=self.strict_names,
            sites=self.period_sites,
            unique=self.unique_matches,
        )

    def matched_usage(self, which: Column) -> DataFrame:
        """Usage per site, building record and utility over the readings where ``which`` holds."""
        records = enrichment.site_index(self.period_sites, self.buildings, self.strict_names, self.unique_matches)
        hours = enrichment.prepare_weather(self.weather, self.unique_matches)
        return enrichment.matched_usage(self.raw_readings.where(which), records, hours, self.start, self.end)

    @cached_property
    def site_matches(self) -> DataFrame:
        """Site names of the period with each building record they match."""
        return enrichment.site_building_matches(self.period_sites, self.buildings, self.strict_names)

    @cached_property
    def dimension(self) -> DataFrame:
        return enrichment.building_dimension(self.site_matches)

    # trends -----------------------------------------------------------------
    @cached_property
    def daily(self) -> DataFrame:
        """The daily trend, materialised: every efficiency stage builds on it."""
        return store_stage(trends.daily_trend(self.trend_input))

    @cached_property
    def monthly(self) -> DataFrame:
        return trends.monthly_trend(self.daily)

    @cached_property
    def hourly(self) -> DataFrame:
        return trends.hourly_trend(self.trend_input)

    # efficiency -------------------------------------------------------------
    @cached_property
    def daily_eff(self) -> DataFrame:
        return efficiency.add_intensity(self.daily, self.dimension)

    @cached_property
    def monthly_eff(self) -> DataFrame:
        return efficiency.add_intensity(self.monthly, self.dimension)

    @cached_property
    def hourly_eff(self) -> DataFrame:
        return efficiency.hourly_efficiency(self.hourly, self.dimension)

    @cached_property
    def monthly_baseline(self) -> DataFrame:
        """One row, column ``baseline``: mean monthly intensity."""
        return efficiency.mean_intensity(self.monthly_eff)

    @cached_property
    def daily_baseline(self) -> DataFrame:
        """One row, column ``baseline``: mean daily intensity."""
        return efficiency.mean_intensity(self.daily_eff)

    @cached_property
    def baselines(self) -> DataFrame:
        return efficiency.intensity_baselines(self.monthly_eff, self.daily_eff, self.dimension)

    @cached_property
    def ratios(self) -> DataFrame:
        return efficiency.inefficiency_ratio(self.monthly_eff, self.monthly_baseline)

    @cached_property
    def excess(self) -> DataFrame:
        return efficiency.excess_energy(self.ratios, self.monthly_baseline)

    @cached_property
    def pareto(self) -> DataFrame:
        return efficiency.pareto_cumulative(self.excess, buckets=self.pareto_buckets)

    @cached_property
    def priority(self) -> DataFrame:
        return efficiency.priority_rows(self.pareto, self.cutoff_pct)

    @cached_property
    def flagged(self) -> DataFrame:
        return efficiency.flag_priority(self.daily_eff, self.priority)

    # dashboard summaries ----------------------------------------------------
    @cached_property
    def kpis(self) -> DataFrame:
        return summaries.daily_kpis(self.daily_eff)

    @cached_property
    def utility_summary(self) -> DataFrame:
        return summaries.utility_summary(self.daily_eff)

    @cached_property
    def building_summary(self) -> DataFrame:
        return summaries.building_summary(self.daily_eff)

    @cached_property
    def priority_comparison(self) -> DataFrame:
        return summaries.priority_comparison(self.flagged)

    # regression -------------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        """Feature rows, materialised once: the fit and the predictions both read them."""
        return store_stage(regression.model_features(self.flagged))

    @cached_property
    def split(self) -> tuple[DataFrame, DataFrame]:
        return regression.split_train_test(self.features, self.train_fraction, self.split_seed)

    @cached_property
    def fit(self) -> regression.LinearFit:
        """Fits the model; this runs a Spark job."""
        return regression.fit_linear_model(self.split[0])

    @cached_property
    def predictions(self) -> DataFrame:
        return regression.prediction_table(regression.predict(self.fit, self.split[1]))

    @cached_property
    def building_errors(self) -> DataFrame:
        return regression.error_by_building(self.predictions)

    @cached_property
    def daily_errors(self) -> DataFrame:
        return regression.error_by_day(self.predictions)

    @cached_property
    def error_distribution(self) -> DataFrame:
        return regression.error_histogram(self.predictions, 10, "abs_error_bucket")

    def coefficients(self) -> DataFrame:
        rows = regression.coefficient_rows(self.fit)
        return self.spark.createDataFrame(rows, "feature string, coefficient double, sign string")

    def evaluation(self) -> DataFrame:
        train, test = self.split
        return regression.model_evaluation(self.fit, train, test, self.daily_baseline)

    def baseline_prediction(self) -> DataFrame:
        return self.daily_eff.crossJoin(F.broadcast(self.daily_baseline)).select(
            "day", "sitename", "utility", "energy_per_sqm", F.col("baseline").alias("baseline_prediction")
        )
