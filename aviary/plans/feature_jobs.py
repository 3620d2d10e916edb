"""Jobs over the keyed histogram lines: parsing, splits, profiles and models."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.functions.paths import digest_split_value
from aviary.operators import breakdown
from aviary.operators import features as fe
from aviary.operators import models as mo
from aviary.plans.catalog_jobs import load_catalog
from aviary.session import new_scratch_path, stored_once
from aviary.sources import files, writers
from aviary.sources.tables import read_table

SEED = 42
TRAIN_PERCENT = 70
SEPARATORS = {"space": " ", "comma": ","}


def parsed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every histogram line parsed into key, class label, features and reject reason."""
    return fe.parse_feature_lines(read_table(spark, base, "feature_lines"))


def split_rows(spark: SparkSession, base: str) -> DataFrame:
    """Valid labelled rows with their features and split."""
    return fe.with_split(fe.valid_rows(parsed_lines(spark, base)), SEED, TRAIN_PERCENT)


def labelled_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Histogram lines as labelled 64-value rows, invalid lines carrying their reason."""
    return fe.labelled_histograms(read_table(spark, base, "feature_lines"))


def feature_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Histogram lines that cannot become 64-value rows, with the reason."""
    return fe.feature_rejects(parsed_lines(spark, base))


def feature_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each histogram position per class."""
    return fe.feature_means(parsed_lines(spark, base))


def feature_maxima(spark: SparkSession, base: str) -> DataFrame:
    """Maximum of each histogram position per class."""
    return fe.feature_maxima(parsed_lines(spark, base))


def sample_per_class(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """A reproducible sample of n valid rows per class."""
    return fe.sample_per_class(parsed_lines(spark, base), n, SEED).drop("features")


def compare_sample_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Class mean profiles at 50 and 1,000 sampled rows, side by side."""
    return fe.compare_sample_profiles(parsed_lines(spark, base), 50, 1000, SEED)


def split_train_test(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible 70/30 split of the valid rows by a digest of the key."""
    return fe.split_train_test(parsed_lines(spark, base), SEED, TRAIN_PERCENT)


def shuffle_split(spark: SparkSession, base: str, n_train: int = 800) -> DataFrame:
    """A seeded shuffle of the valid rows; the first 800 train."""
    return fe.shuffle_split(parsed_lines(spark, base), n_train, SEED)


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Share of bird rows in the train split, the test split and overall."""
    return fe.class_balance(fe.split_train_test(parsed_lines(spark, base), SEED, TRAIN_PERCENT))


def _scaled(rows: DataFrame) -> DataFrame:
    """Rows with features divided by the train-split standard deviations."""
    sd = mo.fit_scaler(rows.filter(F.col("split") == "train"))
    return rows.select("file_name", "line_no", "split", mo.apply_scaler("features", sd).alias("scaled"))


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """Features divided by train-split standard deviations, without centring."""
    return _scaled(split_rows(spark, base))


def pca_project(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Scaled rows projected on the top-k components of the scaled train rows. The
    parsed rows are stored once for the scaler fit, the covariance and the projection."""
    scaled = _scaled(stored_once(split_rows(spark, base), "histogram-rows"))
    pc = mo.fit_components(scaled.filter(F.col("split") == "train"), k)
    return scaled.select("file_name", "line_no", "split", mo.project("scaled", pc).alias("pca"))


def _train(spark: SparkSession, base: str) -> DataFrame:
    """The train split of the valid rows."""
    return split_rows(spark, base).filter(F.col("split") == "train")


def train_logistic_gd(spark: SparkSession, base: str, steps: int = 100) -> DataFrame:
    """Logistic weights after full-batch gradient steps from zero, no intercept."""
    w = mo.fit_logistic_gd(_train(spark, base), steps=steps)
    return mo.weight_rows(spark, w)


def cross_validate_steps(spark: SparkSession, base: str) -> DataFrame:
    """Choose 1, 10 or 100 gradient steps by five-fold cross-validation on the train split."""
    fold = F.pmod(digest_split_value(SEED, F.col("key")), F.lit(5)).cast("int")
    return mo.cross_validate_steps(_train(spark, base).withColumn("fold", fold))


def model_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Weights of the one-step gradient model: mean((label - 0.5) * x) per position."""
    return train_logistic_gd(spark, base, steps=1)


def train_logistic_lbfgs(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Maximum-likelihood weights without intercept; train and test quality. With
    ``model_path`` the weights are saved with their metadata (64 features, 2 classes)."""
    rows = stored_once(split_rows(spark, base), "histogram-rows")
    w, _ = mo.fit_logistic_ml(rows.filter(F.col("split") == "train"), fit_intercept=False)
    if model_path:
        mo.save_linear_model(spark, model_path, w, 0.0, 0.5)
    return mo.split_metrics(mo.score(rows, w)).select("split", "rows", "accuracy", "log_loss")


def train_logistic_l2(spark: SparkSession, base: str) -> DataFrame:
    """L2 logistic weights (C = 1) and intercept fitted on the train split."""
    w, b = mo.fit_logistic_l2(_train(spark, base))
    return mo.weight_rows(spark, w, b)


def _fixed_test_scores(spark: SparkSession, base: str) -> DataFrame:
    """Test rows scored with the fixed check weights."""
    test = split_rows(spark, base).filter(F.col("split") == "test")
    return mo.score(test, mo.check_rule_weights())


def holdout_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, error rate and squared error of the fixed check model on the test split."""
    return mo.holdout_metrics(_fixed_test_scores(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Test-row counts by true and predicted label for the fixed check model."""
    return mo.confusion_matrix(_fixed_test_scores(spark, base))


def train_histogram_model(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """100 gradient steps on the bird/park histograms; accuracy per split.

    With ``model_path`` the weights and metadata are saved there.
    """
    rows = stored_once(split_rows(spark, base), "histogram-rows")
    train = rows.filter(F.col("split") == "train")
    mo.require_two_classes(train)
    w = mo.fit_logistic_gd(train, steps=100)
    if model_path:
        mo.save_linear_model(spark, model_path, w, 0.0, 0.5)
    return mo.split_metrics(mo.score(rows, w)).select("split", "rows", "accuracy")


def error_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out errors of the histogram model of 100 gradient steps by bird or park name, owner and camera."""
    rows = stored_once(split_rows(spark, base), "histogram-rows")
    train = rows.filter(F.col("split") == "train")
    mo.require_two_classes(train)
    scored = mo.score(rows.filter(F.col("split") == "test"), mo.fit_logistic_gd(train, steps=100))
    return breakdown.error_breakdown(scored.select("key", "label", "prediction"), load_catalog(spark, base), read_table(spark, base, "vocab_terms"))


def read_model_metadata(spark: SparkSession, base: str) -> DataFrame:
    """What each saved model says of itself, and whether its weights agree."""
    return mo.check_models(read_table(spark, base, "saved_models"))


def write_feature_matrix(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the valid histograms as text without keys, by class and separator, and read them back.

    ``path`` must be new; by default the files go to a fresh folder under the checkpoint folder.
    """
    path = path or new_scratch_path(spark, "feature-matrix")
    class_name = F.coalesce(*[F.when(F.col("label") == v, F.lit(k)) for k, v in fe.CLASS_LABELS.items()])
    rows = fe.valid_rows(parsed_lines(spark, base)).select(class_name.alias("class"), "features")
    for name, sep in SEPARATORS.items():
        writers.write_feature_matrix(rows, f"{path}/separator={name}", sep, partition_by="class")
    return files.read_feature_classes(spark, path)


def train_pca_model(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Scaler, ten-component projection and logistic model fitted on train rows as one pipeline."""
    rows = stored_once(split_rows(spark, base), "histogram-rows")
    model = mo.fit_pca_model(rows.filter(F.col("split") == "train"))
    if model_path:
        model.write().save(model_path)
    scored = mo.score_pipeline(model, rows)
    return mo.split_metrics(scored).select("split", "rows", "accuracy", "mse")


def fitted_models(rows: DataFrame) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Gradient descent (1 and 100 steps), L-BFGS and scale+PCA+L-BFGS fitted on the train split; each scores rows."""
    train = rows.filter(F.col("split") == "train")
    steps = {1: None}
    hundred = mo.fit_logistic_gd(train, steps=100, snapshots=steps)
    likely, _ = mo.fit_logistic_ml(train, fit_intercept=False)
    scaled = mo.fit_pca_model(train)
    return {"gd_1": lambda df: mo.score(df, steps[1]), "gd_100": lambda df: mo.score(df, hundred),
            "lbfgs": lambda df: mo.score(df, likely), "pca_lbfgs": lambda df: mo.score_pipeline(scaled, df)}


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out quality of four models on one shared split."""
    rows = stored_once(split_rows(spark, base), "histogram-rows")
    test = rows.filter(F.col("split") == "test")
    train_rows = rows.select(F.count_if(F.col("split") == "train")).scalar()
    test_rows = rows.select(F.count_if(F.col("split") == "test")).scalar()
    results = [mo.holdout_metrics(score(test)).select(F.lit(name).alias("model"), train_rows.alias("train_rows"), test_rows.alias("test_rows"),
                                                      "accuracy", "error_rate", "mse") for name, score in fitted_models(rows).items()]
    return reduce(DataFrame.unionByName, results)


def model_score_intervals(spark: SparkSession, base: str) -> DataFrame:
    """95% intervals of each model's hold-out accuracy, and of the difference of each pair of models."""
    rows = stored_once(split_rows(spark, base), "histogram-rows")
    return mo.score_intervals(rows.filter(F.col("split") == "test"), fitted_models(rows))


def suspect_labels(spark: SparkSession, base: str, review_path: str | None = None) -> DataFrame:
    """How much each histogram row looks like the other class to a model that never saw its picture.

    The suspect rows are also written as a list for review by hand, most doubtful first, to ``review_path``,
    which must be new; by default to a fresh folder under the checkpoint folder.
    """
    fold = F.pmod(digest_split_value(SEED, F.col("key")), F.lit(5)).cast("int")
    rows = stored_once(fe.valid_rows(parsed_lines(spark, base)).withColumn("fold", fold), "histogram-rows")
    judged = stored_once(mo.doubt_labels(rows), "judged-labels").select("file_name", "line_no", "key", "label", "doubt", "suspect")
    listed = judged.filter("suspect").orderBy(F.desc("doubt"), "file_name", "line_no")
    listed.write.mode("errorifexists").option("header", True).csv(review_path or new_scratch_path(spark, "suspect-labels"))
    return judged
