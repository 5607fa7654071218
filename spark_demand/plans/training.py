"""Training job and model results: folds, layout, encoding, fits, cross-validation, search,
holdout scoring and metrics.

``python -m spark_demand.plans.training CLEAN_SALES_CSV OUTPUT`` reads a clean sales table,
writes the product summary, the panel and the feature tables, tunes and refits the model on
the training split, saves it with its layout and writes the scored holdout and its metrics.
"""

from __future__ import annotations

import argparse
import hashlib
import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.operators import evaluation as E
from spark_demand.operators import features as FE
from spark_demand.operators import model as M
from spark_demand.plans.panel import FeatureDays, PanelData, build_panel, clean_sales_table, panel_data
from spark_demand.session import build_session, checkpoint_root, materialize, shared_root
from spark_demand.sources.csv import read_clean_sales
from spark_demand.sources.models import SavedModel, is_saved, load_model, save_model
from spark_demand.sources.tables import read_raw_sales

# A small model and search budget for quick runs; the full search space stays the default
# of :func:`spark_demand.operators.model.search`.
QUICK_PARAMS = M.TreeParams(n_estimators=20, max_depth=4, learning_rate=0.1, subsample=1.0, colsample_bytree=1.0, seed=42)
QUICK_SPACE = {
    "n_estimators": (10, 20),
    "max_depth": (3, 4),
    "learning_rate": (0.05, 0.3),
    "subsample": (0.5, 1.0),
    "colsample_bytree": (0.5, 1.0),
}


@dataclass
class TrainingConfig:
    trials: int = 100
    seed: int = 42
    folds: int = 3
    parallelism: int = 4
    space: dict | None = None
    include_current: bool = True
    before_split: bool = False
    levels: str = "per_frame"


def feature_tables(data: PanelData, config: TrainingConfig) -> DataFrame:
    feats = FE.training_features(data.split_panel(), config.include_current, config.before_split)
    return materialize(feats, "features")


def train_rows(feats: DataFrame) -> DataFrame:
    return feats.where(F.col("split") == "train").drop("split")


def validation_rows(feats: DataFrame) -> DataFrame:
    return feats.where(F.col("split") == "validation").drop("split")


def encoded_training(feats: DataFrame, layout: M.Layout, folds: int = 3) -> DataFrame:
    """Distinct training rows per fold with their weight and ``features`` vector, cached for repeated fits."""
    return encoded_rows(M.training_table(M.assign_folds(train_rows(feats), folds), "fold"), layout)


def encoded_rows(rows: DataFrame, layout: M.Layout) -> DataFrame:
    return M.encode_for_trees(M.in_order(rows), layout).select("cantidad", M.WEIGHT, "fold", "features").persist()


def run_search(encoded: DataFrame, config: TrainingConfig) -> DataFrame:
    trials = M.search(encoded, config.trials, config.seed, config.folds, config.parallelism, config.space)
    return materialize(trials, "trials")


@dataclass
class TrainingResult:
    data: PanelData
    features: FeatureDays
    layout: DataFrame
    trials: DataFrame
    params: M.TreeParams
    model_path: str


def train(clean: DataFrame, model_path: str, config: TrainingConfig) -> TrainingResult:
    """Panel -> features -> layout -> search -> refit on all training rows -> save."""
    data = build_panel(clean)
    feats = data.feature_days(config.include_current, config.before_split)
    rows = M.training_table(feats.folded_rows(config.folds), "fold")
    layout_df = materialize(M.fit_layout(rows), "layout")
    encoded = encoded_rows(rows, M.Layout.from_frame(layout_df))
    try:
        trials = run_search(encoded, config)
        params = M.best_params(trials, config.seed)
        model = M.fit_model(encoded, params)
    finally:
        encoded.unpersist()
    save_model(model, layout_df, model_path)
    return TrainingResult(data, feats, layout_df, trials, params, model_path)


def score_with_model(saved: SavedModel, rows: DataFrame, levels: str = "per_frame") -> DataFrame:
    """Rows with the model's raw output as ``score``."""
    return M.score(saved.model, rows, saved.layout, levels)


def holdout_scores(saved: SavedModel, feats: FeatureDays, levels: str = "per_frame") -> DataFrame:
    scored = score_with_model(saved, feats.validation_rows(), levels).select("producto", "fecha", "cantidad", "score")
    return E.score_holdout(materialize(scored, "scores"), F.col("score"))


def run_training_job(spark: SparkSession, clean_path: str, output_dir: str, config: TrainingConfig) -> TrainingResult:
    """Write summary, panel, features, trials, model and scored holdout under ``output_dir``."""
    out = output_dir.rstrip("/")
    clean = read_clean_sales(spark, clean_path)
    result = train(clean, f"{out}/model", config)
    result.data.summary.write.mode("overwrite").parquet(f"{out}/product_summary")
    result.data.panel.write.mode("overwrite").parquet(f"{out}/daily_panel")
    feature_tables(result.data, config).write.mode("overwrite").partitionBy("split").parquet(f"{out}/training_features")
    result.trials.write.mode("overwrite").parquet(f"{out}/trials")
    saved = load_model(spark, f"{out}/model")
    scored = materialize(holdout_scores(saved, result.features, config.levels), "holdout")
    scored.write.mode("overwrite").parquet(f"{out}/holdout_scoring")
    E.metrics(scored).write.mode("overwrite").parquet(f"{out}/holdout_metrics")
    return result


# Named results over the raw export in ``data_dir``.


def _features(spark: SparkSession, data_dir: str, config: TrainingConfig | None = None) -> DataFrame:
    return feature_tables(panel_data(spark, data_dir), config or TrainingConfig())


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three contiguous folds over the training rows in product-then-date order."""
    return M.assign_folds(train_rows(_features(spark, data_dir))).select("producto", "fecha", "fold")


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered model feature columns fitted on the training rows."""
    return M.fit_layout(train_rows(_features(spark, data_dir)))


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero encoded values of the validation rows in the training layout."""
    feats = _features(spark, data_dir)
    layout = M.Layout.from_frame(M.fit_layout(train_rows(feats)))
    encoded = M.encode(validation_rows(feats), layout, "per_frame")
    return M.nonzero_features(encoded, ["producto", "fecha"])


def _encoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, M.Layout]:
    rows = M.training_table(panel_data(spark, data_dir).feature_days().folded_rows(), "fold")
    layout = M.Layout.from_frame(M.fit_layout(rows))
    return encoded_rows(rows, layout), layout


def fit_demand_model(spark: SparkSession, data_dir: str, params: M.TreeParams = QUICK_PARAMS) -> DataFrame:
    """Fit one model on all training rows; one row describing it and its training fit."""
    encoded, layout = _encoded(spark, data_dir)
    try:
        model = M.fit_model(encoded, params)
        fit = M.weighted_r2(model.transform(encoded))
    finally:
        encoded.unpersist()
    row = (params.n_estimators, params.max_depth, params.learning_rate, layout.width(), model.getNumTrees, *fit)
    schema = "n_estimators int, max_depth int, learning_rate double, features int, trees int, train_rows bigint, train_r2 double"
    return spark.createDataFrame([row], schema)


def cross_validation_r2(spark: SparkSession, data_dir: str, params: M.TreeParams = QUICK_PARAMS) -> DataFrame:
    """Three-fold cross-validated R² of one parameter set."""
    encoded, _ = _encoded(spark, data_dir)
    try:
        return materialize(M.cross_validate(encoded, params), "cv")
    finally:
        encoded.unpersist()


#: Parameter sets to compare: few deep trees, more shallow ones, and slower learning.
COMPARED_PARAMS = (M.TreeParams(10, 4, 0.3, 1.0, 1.0, 42), M.TreeParams(20, 3, 0.2, 0.8, 0.8, 42), M.TreeParams(20, 4, 0.1, 0.8, 1.0, 42))


def parameter_comparison(spark: SparkSession, data_dir: str, candidates: tuple[M.TreeParams, ...] = COMPARED_PARAMS) -> DataFrame:
    """Mean three-fold R² of every listed parameter set, the best one marked."""
    encoded, _ = _encoded(spark, data_dir)
    try:
        return materialize(M.score_trials(encoded, list(candidates)), "trials")
    finally:
        encoded.unpersist()


def hyperparameter_search(spark: SparkSession, data_dir: str, trials: int = 100, seed: int = 42) -> DataFrame:
    """Random search over the full space: mean three-fold R² of every trial, best marked.

    All trials run to their end, which takes hours for the default number on one machine.
    """
    encoded, _ = _encoded(spark, data_dir)
    try:
        return materialize(M.search(encoded, trials, seed, parallelism=4), "trials")
    finally:
        encoded.unpersist()


QUICK_CONFIG = TrainingConfig(trials=2, space=QUICK_SPACE)


def data_version(spark: SparkSession, data_dir: str) -> list[str]:
    """Name, size and time of every file of the sales export, as Spark's readers see them."""
    files = read_raw_sales(spark, data_dir).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return sorted("|".join(map(str, row)) for row in files.collect())


def trained_model(spark: SparkSession, data_dir: str, config: TrainingConfig = QUICK_CONFIG) -> tuple[str, TrainingResult | None]:
    """Path of a model trained on ``data_dir`` with ``config``, training it when not saved yet.

    The path names the files and settings, so changed data never meet an old model.  The result of the
    training is returned too if it took place.
    """
    made_from = json.dumps([asdict(config), data_version(spark, data_dir)], sort_keys=True, default=str)
    path = f"{shared_root(spark)}/models/{hashlib.sha1(made_from.encode()).hexdigest()[:16]}"
    if is_saved(spark, path):
        return path, None
    return path, train(clean_sales_table(spark, data_dir), path, config)


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job (quick search budget) and report the chosen model."""
    path = f"{checkpoint_root(spark)}/models/run-{uuid.uuid4().hex[:12]}"
    result = train(clean_sales_table(spark, data_dir), path, QUICK_CONFIG)
    best = result.trials.where(F.col("best"))
    return best.select(
        F.lit(path).alias("model_path"), "n_estimators", "max_depth", "learning_rate", "subsample",
        "colsample_bytree", "cv_r2", F.lit(result.trials.count()).cast("int").alias("trials"),
    )


def model_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the trained model with its layout; compare predictions before and after."""
    path, _ = trained_model(spark, data_dir)
    saved = load_model(spark, path)
    copy = f"{path}-copy-{uuid.uuid4().hex[:12]}"
    save_model(saved.model, saved.layout_frame, copy)
    again = load_model(spark, copy)
    rows = panel_data(spark, data_dir).feature_days().validation_rows()
    a = score_with_model(saved, rows).select("producto", "fecha", F.col("score").alias("a"))
    b = score_with_model(again, rows).select("producto", "fecha", F.col("score").alias("b"))
    same = a.join(b, ["producto", "fecha"]).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("a") != F.col("b")).alias("different")
    )
    layout_same = saved.layout_frame.exceptAll(again.layout_frame).count() == 0
    return same.select(
        F.lit(copy).alias("path"),
        F.lit(again.model.getNumTrees).alias("trees"),
        F.lit(again.layout.width()).alias("features"),
        F.lit(layout_same).alias("layout_equal"),
        F.col("rows").cast("long"),
        F.col("different").cast("long"),
    )


def holdout_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored by the saved model, with rounded predictions and error classes."""
    path, result = trained_model(spark, data_dir)
    return holdout_scores(load_model(spark, path), result.features if result else panel_data(spark, data_dir).feature_days())


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout R², MAE and SMAPE of the saved model's rounded predictions."""
    return E.metrics(materialize(holdout_scoring(spark, data_dir), "holdout"))


def baseline_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout scored with the moving-average baseline (mean of the current and two previous days)."""
    feats = _features(spark, data_dir)
    return E.score_holdout(validation_rows(feats), F.col("cantidad_rolling_mean_3"))


def holdout_error_labels_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_holdout(spark, data_dir)


def holdout_metrics_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.metrics(baseline_holdout(spark, data_dir))


def actual_vs_predicted_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.actual_vs_predicted(baseline_holdout(spark, data_dir))


def approx_error_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.95 quantile of absolute holdout error (baseline scorer)."""
    return E.approx_error_percentile(baseline_holdout(spark, data_dir))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("clean_sales")
    parser.add_argument("output")
    parser.add_argument("--trials", type=int, default=100)
    parser.add_argument("--seed", type=int, default=42)
    parser.add_argument("--parallelism", type=int, default=4)
    args = parser.parse_args(argv)
    spark = build_session()
    result = run_training_job(spark, args.clean_sales, args.output, TrainingConfig(args.trials, args.seed, parallelism=args.parallelism))
    print(json.dumps(asdict(result.params)))


if __name__ == "__main__":
    main()
