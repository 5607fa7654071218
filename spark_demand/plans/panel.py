"""Daily panel results: product summary, daily demand, the gap-free panel, split and features.

The training job builds these from the clean sales table; the functions taking
``(spark, data_dir)`` run the cleaning job on the raw export in ``data_dir`` first.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.operators import cleaning as C
from spark_demand.operators import features as FE
from spark_demand.operators import gaps as G
from spark_demand.operators import model as M
from spark_demand.operators import panel as P
from spark_demand.plans.cleaning import stage_sales
from spark_demand.session import materialize
from spark_demand.sources.tables import read_raw_sales

MORE_THAN = 275
HOLDOUT_DAYS = 30
#: Days that a row's rolling features reach back.
FEATURE_WINDOW = 3


@dataclass
class PanelData:
    clean: DataFrame
    summary: DataFrame
    daily: DataFrame
    start: dt.date | None
    end: dt.date | None
    panel: DataFrame
    cutoff: dt.date | None
    more_than: int = MORE_THAN

    def split_panel(self) -> DataFrame:
        return P.holdout_split(self.panel, self.cutoff)

    def feature_days(self, include_current: bool = True, before_split: bool = False) -> FeatureDays:
        """Features for training and holdout, without a row for every day that nothing was sold."""
        recent = self.cutoff and self.cutoff - dt.timedelta(days=FEATURE_WINDOW)
        busy = P.busy_panel(self.daily, self.summary, self.start, self.end, recent, self.more_than, FEATURE_WINDOW)
        feats = FE.panel_features(P.holdout_split(busy, self.cutoff), include_current, before_split)
        return FeatureDays(self, materialize(feats, "features"), include_current, before_split)


@dataclass
class FeatureDays:
    """Features of the panel's days.  Training days long after a sale are alike and only counted, so that
    a model costs as much as there were sales, however long the calendar and the catalogue are."""

    data: PanelData
    busy: DataFrame
    include_current: bool
    before_split: bool

    def validation_rows(self) -> DataFrame:
        """Every holdout day of every product."""
        return self.busy.where("split = 'validation'").drop("split").dropna()

    def training_rows(self, through: dt.date | None = None) -> DataFrame:
        """All training rows up to ``through`` (default: the holdout's start) without their dates, each with the number of days it stands for."""
        data, last = self.data, through or self.data.cutoff
        inputs = ["producto", M.LABEL, *FE.NUMERIC_FEATURES, *FE.CATEGORICAL_FEATURES[1:]]
        days = self.busy.where(F.col("fecha") <= F.lit(last).cast("date")).dropna().select(*inputs, F.lit(1.0).alias(M.WEIGHT))
        quiet = P.quiet_days(self.busy, data.summary, data.start, last, data.more_than).withColumns({c: F.lit(0.0) for c in [M.LABEL, *FE.NUMERIC_FEATURES[1:]]})
        return M.weighted_rows(days.unionByName(quiet.select(*inputs, F.col("dias").cast("double").alias(M.WEIGHT)).dropna()))

    def folded_rows(self, folds: int = 3) -> DataFrame:
        """The training rows with their cross-validation ``fold``."""

        def listed(products: list[str]) -> DataFrame:
            panel = self.data.split_panel().where(F.col("producto").isin(products))
            return FE.training_features(panel, self.include_current, self.before_split).where("split = 'train'")

        return M.assign_counted_folds(materialize(self.training_rows(), "training-days"), listed, folds)


def build_panel(
    clean: DataFrame,
    more_than: int = MORE_THAN,
    holdout_days: int = HOLDOUT_DAYS,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> PanelData:
    """Summary, daily demand and panel of a clean sales table.

    ``start``/``end`` default to the first and last sales date over all products; pass them to
    keep a mistyped year from stretching every product's calendar.
    """
    summary = P.product_summary(clean)
    daily = P.daily_demand(clean)
    lo, hi = P.date_bounds(clean)
    start, end = start or lo, end or hi
    panel = P.daily_panel(daily, summary, start, end, more_than)
    return PanelData(clean, summary, daily, start, end, panel, P.holdout_cutoff(end, holdout_days), more_than)


def clean_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stages on the raw export and keep the clean lines as a written table."""
    return materialize(C.clean_lines(stage_sales(read_raw_sales(spark, data_dir)).staged), "clean-sales")


def panel_data(spark: SparkSession, data_dir: str, more_than: int = MORE_THAN) -> PanelData:
    return build_panel(clean_sales_table(spark, data_dir), more_than)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent price and line count per cleaned product."""
    return P.product_summary(clean_sales_table(spark, data_dir))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed quantity, mean price and log quantity per product and day with sales."""
    return P.daily_demand(clean_sales_table(spark, data_dir))


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than 275 sales lines."""
    return P.frequent_products(P.product_summary(clean_sales_table(spark, data_dir)), MORE_THAN)


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent product on every calendar day, gaps filled."""
    return panel_data(spark, data_dir).panel


def days_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of days without sales of every panel product."""
    data = panel_data(spark, data_dir)
    return G.days_without_sales(data.daily, P.frequent_products(data.summary, MORE_THAN), data.start, data.end)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or validation tag per panel row by one global 30-day holdout."""
    return panel_data(spark, data_dir).split_panel().select("producto", "fecha", "split")


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-split lag and rolling features with warm-up rows dropped (the training rows)."""
    return FE.training_features(panel_data(spark, data_dir).split_panel())


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling features over the three previous days only."""
    return FE.training_features(panel_data(spark, data_dir).split_panel(), include_current=False)


def features_before_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features over each product's whole panel, split attached afterwards."""
    return FE.training_features(panel_data(spark, data_dir).split_panel(), before_split=True)


def panel_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-style features for the day after the panel ends."""
    data = panel_data(spark, data_dir)
    return FE.panel_serving_features(data.panel, data.summary, data.end)


def training_features_for(spark: SparkSession, data_dir: str, more_than: int = MORE_THAN) -> DataFrame:
    """Training features with a chosen frequency threshold."""
    return FE.training_features(panel_data(spark, data_dir, more_than).split_panel())
