"""Reports on the data behind the forecasts and on the trained model.

They answer four questions: which products a daily model can forecast at all, how much demand comes from lines that
were exported twice, whether the forecasting service feeds the model what it was trained on, and which inputs the
model relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.functions.packs import base_product_name
from spark_demand.operators import cleaning as C
from spark_demand.operators import diagnostics as D
from spark_demand.operators import evaluation as E
from spark_demand.operators import orders as O
from spark_demand.operators import panel as P
from spark_demand.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from spark_demand.plans import training as T
from spark_demand.plans.cleaning import stage_sales
from spark_demand.plans.fixed import order_days
from spark_demand.plans.panel import clean_sales_table, panel_data, training_features
from spark_demand.session import materialize
from spark_demand.sources.models import SavedModel, load_model
from spark_demand.sources.tables import read_order_tables, read_raw_sales

#: Features that training and serving compute separately.
HISTORY_FEATURES = NUMERIC_FEATURES[1:]


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by how often and how evenly they sell, on the days from the first to the last order."""
    start, end = order_days(read_order_tables(spark, data_dir)[1])
    return D.demand_patterns(P.daily_demand(clean_sales_table(spark, data_dir)), start, end)


def review_double_exports(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean demand per product, and the lines that the export holds more than once.

    A line counts as exported again only where all its columns agree.  Each such line is listed once, with the number of
    surplus copies (``copias``) and the cleaning stage that drops them, null where they reach the clean sales.
    """
    staged = stage_sales(raw)
    products = C.clean_lines(staged.staged).groupBy("producto").agg(F.count(F.lit(1)).alias("lineas"), F.sum("cantidad").alias("cantidad"))
    products = materialize(products.where(F.col("producto").isNotNull()), "clean-products")
    surplus = raw.groupBy(*raw.columns).agg((F.count(F.lit(1)) - 1).alias("copias")).where(F.col("copias") > 0)
    tagged = C.outlier_stage(C.tag_row_stages(C.type_raw_sales(surplus, ["copias"]), keep=["copias"]), staged.fences)
    supported = products.select("producto", F.lit(True).alias("_supported"))
    lines = C.convert_packs(tagged).join(supported, "producto", "left")
    stage = F.coalesce("stage", F.when(F.col("_supported").isNull(), "low_support"))
    listed = lines.select("line_id", "producto_original", "producto", "fecha", "cantidad", "copias", stage.alias("stage"))
    return products, materialize(listed, "double-exports")


def double_exported_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line that was exported more than once, with its number of surplus copies."""
    return review_double_exports(read_raw_sales(spark, data_dir))[1]


def double_exported_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines and demand per product, and how much of both comes from lines exported again."""
    products, listed = review_double_exports(read_raw_sales(spark, data_dir))
    copies = listed.where(F.col("stage").isNull()).groupBy("producto").agg(
        F.sum("copias").alias("lineas_copia"), F.sum(F.col("copias") * F.col("cantidad")).alias("cantidad_copia")
    )
    return products.join(copies, "producto", "left").select(
        "producto", "lineas", "cantidad", F.coalesce("lineas_copia", F.lit(0)).alias("lineas_copia"), F.coalesce("cantidad_copia", F.lit(0.0)).alias("cantidad_copia")
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far features computed from order lines lie from those that the model was trained on."""
    train = T.train_rows(materialize(training_features(spark, data_dir), "features"))
    known = train.select(F.col("producto").alias("_known")).distinct()
    served = O.history_line_features(O.order_history(*read_order_tables(spark, data_dir)))
    served = served.join(known, base_product_name(F.col("product_name")) == F.col("_known"), "left_semi")
    return D.compare_distributions(train, served, HISTORY_FEATURES).select(
        "variable", F.col("a_n").alias("n_entrenamiento"), F.col("b_n").alias("n_servicio"),
        F.col("a_mean").alias("media_entrenamiento"), F.col("b_mean").alias("media_servicio"), F.col("distance").alias("distancia"),
    )


def model_reliance(saved: SavedModel, rows: DataFrame, variables: list[str], seed: int = 42) -> DataFrame:
    """R² of the model on ``rows``, and on the same rows with the values of one variable shuffled."""
    trials = rows.withColumn("variable", F.lit("")).unionByName(D.shuffle_inputs(rows, variables, ["producto", "fecha"], seed))
    scored = materialize(T.score_with_model(saved, trials).select("variable", "cantidad", "score"), "shuffled-scores")
    r2 = E.metrics(E.add_predictions(scored, F.col("score")), by=["variable"]).select("variable", "r2")
    whole = r2.where("variable = ''").select(F.col("r2").alias("_whole"))
    return r2.where("variable <> ''").join(whole).select(
        # Sums in another order differ in the last digits, which would make an unused variable count.
        "variable", F.col("_whole").alias("r2"), F.col("r2").alias("r2_permutado"), F.round(F.col("_whole") - F.col("r2"), 12).alias("importancia")
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout R² that the trained model loses when the values of one input are shuffled."""
    variables = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    feats = panel_data(spark, data_dir).feature_days()
    rows = feats.validation_rows()
    if rows.isEmpty() or feats.training_rows().isEmpty():
        schema = "variable string, r2 double, r2_permutado double, importancia double"
        return spark.createDataFrame([(v, None, None, None) for v in variables], schema)
    return model_reliance(load_model(spark, T.trained_model(spark, data_dir)[0]), rows, variables)
