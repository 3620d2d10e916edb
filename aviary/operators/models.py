"""Binary logistic models on fixed-width feature arrays: full-batch gradient
descent, maximum likelihood (L-BFGS) with and without an L2 penalty, a
scale-then-PCA pipeline, scoring with fixed weights, hold-out metrics, and
saving/loading with metadata.

Scoring is a JVM-side expression over the ``features`` array. Fits add up gradients of
whole partitions with NumPy.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from aviary.functions.text import whole_json
from aviary.operators.features import WIDTH

MODEL_CLASS = "aviary.LogisticModel"
# Training rows per cached partition for iterative fits: enough to keep a task busy,
# few enough that a small table is not spread over idle tasks every step.
ROWS_PER_PARTITION = 200_000
MODEL_VERSION = "1.0"


def check_rule_weights(width: int = WIDTH) -> list[float]:
    """Fixed weights used to check scoring: for position i,
    (+1 if i mod 16 >= 8 else -1) * (i div 16 - 1.5)."""
    return [(1.0 if i % 16 >= 8 else -1.0) * (i // 16 - 1.5) for i in range(width)]


def array_literal_sql(values) -> str:
    """SQL text of a constant double array (folded to one literal by the optimizer)."""
    return "array(" + ", ".join(f"{float(x):.17g}D" for x in values) + ")"


def dot_sql(column: str, weights) -> str:
    """SQL dot product with constant weights. The weights form one folded array literal,
    which generated code references instead of inlining, so an iterative fit reuses
    the compiled code at every step."""
    return f"aggregate(zip_with({column}, {array_literal_sql(weights)}, (a, b) -> a * b), 0D, (s, x) -> s + x)"


def dot(column: str, weights) -> Column:
    """Dot product of an array column with constant weights, parsed JVM-side from SQL text
    (one call, whatever the width)."""
    return F.expr(dot_sql(column, weights))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log_loss(z: Column, y: Column) -> Column:
    """Numerically stable -[y log p + (1-y) log(1-p)] with p = sigmoid(z)."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def score(rows: DataFrame, weights: list[float], intercept: float = 0.0) -> DataFrame:
    """Add margin, prediction (1.0 when margin > 0) and probability."""
    m = dot("features", weights) + F.lit(float(intercept))
    return rows.withColumn("margin", m).withColumn(
        "prediction", F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    ).withColumn("probability", sigmoid(F.col("margin")))


def require_two_classes(train: DataFrame) -> int:
    """Row count of the training rows; refuses empty or one-class data."""
    r = train.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("k")).first()
    if r["n"] == 0 or r["k"] < 2:
        raise ValueError(f"training data must hold both classes (rows={r['n']}, classes={r['k']})")
    return r["n"]


def descend(train: DataFrame, steps: int, step_size: float = 1.0, reg: float = 0.0, width: int = WIDTH,
            left_out: Sequence[int] = (-1,), tasks: int | None = None) -> list[np.ndarray]:
    """Weights after each step of full-batch gradient descent from zero without intercept, step step_size/sqrt(t).

    w <- w*(1 - h*reg) - h * mean((sigmoid(w.x) - y) * x). Several fits share each pass over the
    rows: the one in column i leaves out the rows whose ``fold`` is ``left_out[i]``. Without rows the
    weights stay zero.

    The rows are packed once into at most ``tasks`` partitions, by default one for each core, and kept. Every
    step is a small job without a shuffle that brings one gradient of each partition to the driver.
    """
    fold = F.col("fold") if "fold" in train.columns else F.lit(-2)
    rows = train.filter(F.col("label").isNotNull()).select("features", "label", fold.cast("int").alias("fold"))
    skipped = np.array(left_out)

    def pack(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"x": [np.stack(pdf["features"]).astype(float).tobytes()], "y": [pdf["label"].to_numpy(float).tobytes()],
                                    "fold": [pdf["fold"].to_numpy(np.int32).tobytes()]})

    few = rows.coalesce(tasks or train.sparkSession.sparkContext.defaultParallelism)
    blocks = few.mapInPandas(pack, "x binary, y binary, fold binary").rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def gradient(w):
        def of_partition(packed):
            sums = np.zeros((width + 1, len(skipped)))  # the last row counts the rows
            for x, y, fold in packed:
                x, used = np.frombuffer(x).reshape(-1, width), np.frombuffer(fold, np.int32)[:, None] != skipped
                with np.errstate(over="ignore"):
                    error = 1.0 / (1.0 + np.exp(-(x @ w))) - np.frombuffer(y)[:, None]
                sums += np.vstack([x.T @ (error * used), used.sum(0)])
            yield sums
        return of_partition

    found = [np.zeros((width, len(skipped)))]
    try:
        for t in range(1, steps + 1):
            total = sum(blocks.mapPartitions(gradient(found[-1])).collect(), np.zeros((width + 1, len(skipped))))
            h = step_size / math.sqrt(t)
            found.append(found[-1] * (1.0 - h * reg) - h * total[:-1] / np.maximum(total[-1], 1))
    finally:
        blocks.unpersist()
    return found[1:]


def fit_logistic_gd(train: DataFrame, steps: int = 100, step_size: float = 1.0, reg: float = 0.0,
                    width: int = WIDTH, snapshots: dict | None = None) -> list[float]:
    """Weights after full-batch gradient descent (see ``descend``).

    Keys of ``snapshots`` name steps whose weights are stored into it along the way.
    """
    w = np.zeros((width, 1))
    for t, w in enumerate(descend(train, steps, step_size, reg, width), 1):
        if snapshots is not None and t in snapshots:
            snapshots[t] = w[:, 0].tolist()
    return w[:, 0].tolist()


def cross_validate_steps(train: DataFrame, steps: Sequence[int] = (1, 10, 100), folds: int = 5) -> DataFrame:
    """Quality of gradient-descent fits by number of steps on folds that they did not see.

    ``train`` holds features, label and ``fold`` (from 0). One row per number of steps and fold, if both
    the fold and the rest have rows; ``chosen`` marks the number with the least mean log loss, fewer
    steps first. All folds are fitted in the same passes.
    """
    fits = {t: w for t, w in enumerate(descend(train, max(steps), left_out=range(folds)), 1) if t in steps}
    weights = train.sparkSession.createDataFrame(
        [(t, k, w[:, k].tolist()) for t, w in fits.items() for k in range(folds)], "steps int, fold int, weights array<double>")
    margin = F.aggregate(F.zip_with("features", "weights", lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
    scored = train.filter(F.col("label").isNotNull()).join(F.broadcast(weights), "fold").select("steps", "fold", "label", margin.alias("margin"))
    by_fold = scored.groupBy("steps", "fold").agg(
        F.count(F.lit(1)).alias("fold_rows"),
        F.avg(((F.col("margin") > 0) == (F.col("label") == 1.0)).cast("double")).alias("accuracy"),
        F.avg(log_loss(F.col("margin"), F.col("label"))).alias("log_loss"))
    same_steps = Window.partitionBy("steps")
    rated = by_fold.withColumn("fit_rows", F.sum("fold_rows").over(same_steps) - F.col("fold_rows")).filter(F.col("fit_rows") > 0)
    rated = rated.withColumn("mean_loss", F.avg("log_loss").over(same_steps))
    best = F.min(F.struct("mean_loss", "steps")).over(Window.partitionBy())["steps"]
    return rated.select("steps", "fold", "fit_rows", "fold_rows", "accuracy", "log_loss", (F.col("steps") == best).alias("chosen"))


def doubt_labels(rows: DataFrame, steps: int = 100, folds: int = 5) -> DataFrame:
    """Judge each row by gradient-descent weights fitted on the other folds (``fold``, from 0).

    Adds ``doubt``, the probability of the other class, and ``suspect`` where it is above 0.5; both are null for
    rows without a label and where the other folds have no rows.
    """
    fits = descend(rows, steps, left_out=range(folds))[-1]
    sizes = {r.fold: r["count"] for r in rows.filter(F.col("label").isNotNull()).groupBy("fold").count().collect()}
    known = [k for k in range(folds) if sum(sizes.values()) > sizes.get(k, 0)]
    weights = rows.sparkSession.createDataFrame([(k, fits[:, k].tolist()) for k in known], "fold int, weights array<double>")
    margin = F.aggregate(F.zip_with("features", "weights", lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
    doubt = F.when(F.col("label") == 1.0, sigmoid(-margin)).when(F.col("label").isNotNull(), sigmoid(margin))
    judged = rows.join(F.broadcast(weights), "fold", "left").withColumn("doubt", doubt).drop("weights")
    return judged.withColumn("suspect", F.col("doubt") > 0.5)


def fit_logistic_ml(train: DataFrame, fit_intercept: bool, reg_param: float = 0.0,
                    max_iter: int = 500, tol: float = 1e-10) -> tuple[list[float], float]:
    """Maximum-likelihood logistic regression with spark.ml (L-BFGS); returns (weights, intercept)."""
    require_two_classes(train)
    lr = LogisticRegression(featuresCol="vec", labelCol="label", family="binomial", fitIntercept=fit_intercept,
                            regParam=reg_param, elasticNetParam=0.0, standardization=False,
                            maxIter=max_iter, tol=tol)
    model = lr.fit(train.select(array_to_vector("features").alias("vec"), "label"))
    return [float(x) for x in model.coefficients.toArray()], float(model.intercept)


def fit_logistic_l2(train: DataFrame, c: float = 1.0, max_iter: int = 50, tol: float = 1e-10) -> tuple[list[float], float]:
    """Minimise sum(log loss) + ||w||^2 / (2C) with an unpenalised intercept.

    The objective is strongly convex, so Newton steps converge to the optimum in a
    few passes. Each pass is one job: every partition adds up its gradient and
    Hessian with NumPy, and the partial sums are added JVM-side, so only one
    gradient and one (width+1)^2 Hessian reach the driver.
    """
    n = require_two_classes(train)
    width = train.select(F.size("features")).first()[0]
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
    data = train.select("features", "label").repartition(parts).persist()
    d = width + 1
    penalty = np.full(d, 1.0 / c)
    penalty[-1] = 0.0
    theta = np.zeros(d)
    try:
        for _ in range(max_iter):
            g, h = _newton_sums(data, theta)
            g = g + penalty * theta
            h = h + np.diag(penalty)
            step = np.linalg.solve(h + 1e-12 * np.eye(d), g)
            theta = theta - step
            if np.max(np.abs(step)) < tol:
                break
        else:
            raise RuntimeError(f"no convergence in {max_iter} Newton steps")
    finally:
        data.unpersist()
    return [float(x) for x in theta[:-1]], float(theta[-1])


NEWTON_SCHEMA = StructType([StructField("g", ArrayType(DoubleType())), StructField("h", ArrayType(DoubleType()))])


def _newton_sums(data: DataFrame, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum over rows of the log-loss gradient and Hessian at ``theta`` (intercept last)."""
    th = theta.copy()
    d = len(th)

    def partials(batches):
        g = np.zeros(d)
        h = np.zeros((d, d))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.hstack([np.stack(pdf["features"].to_numpy()), np.ones((len(pdf), 1))])
            y = pdf["label"].to_numpy(dtype=float)
            p = 1.0 / (1.0 + np.exp(-(x @ th)))
            g += x.T @ (p - y)
            h += (x * (p * (1.0 - p))[:, None]).T @ x
        yield pd.DataFrame({"g": [g], "h": [h.reshape(-1)]})

    sums = data.mapInPandas(partials, NEWTON_SCHEMA).agg(
        Summarizer.sum(array_to_vector("g")).alias("g"), Summarizer.sum(array_to_vector("h")).alias("h")).first()
    return sums["g"].toArray(), sums["h"].toArray().reshape(d, d)


def minimise(function: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int = 50, tol: float = 1e-6,
             memory: int = 10) -> np.ndarray:
    """Where a smooth convex ``function``, which returns its value and gradient, is least, by L-BFGS."""
    x, (f, g), pairs = start, function(start), []
    for _ in range(max_iter):
        d, used = -g, []
        for s, y in reversed(pairs):
            used.append(s @ d / (s @ y))
            d = d - used[-1] * y
        d = d * (pairs[-1][0] @ pairs[-1][1] / (pairs[-1][1] @ pairs[-1][1]) if pairs else 1 / max(1.0, np.linalg.norm(g)))
        for (s, y), a in zip(pairs, reversed(used)):
            d = d + (a - y @ d / (s @ y)) * s
        step, slope = 1.0, g @ d
        while True:
            there, (value, gradient) = x + step * d, function(x + step * d)
            if value <= f + 1e-4 * step * slope or step < 1e-9:
                break
            step /= 2
        if (there - x) @ (gradient - g) > 0:
            pairs = [*pairs, (there - x, gradient - g)][-memory:]
        gain, x, f, g = f - value, there, value, gradient
        if gain <= tol * max(abs(f), 1e-3):
            break
    return x


BYTE_ROWS = 128  # rows of a packed block


class ByteRows:
    """Training and test rows of many features from 0 to 255, kept as one byte each on the executors.

    ``rows`` hold features, label and ``split``. Every pass over them brings one sum of each partition together
    in a tree, so neither the rows nor all partitions' gradients meet in one place. Models see values from 0 to 1.
    """

    def __init__(self, rows: DataFrame, width: int):
        def pack(batches):
            for batch in batches:
                for i in range(0, batch.num_rows, BYTE_ROWS):
                    features, label, train = batch.slice(i, BYTE_ROWS).columns
                    columns = features.flatten().to_numpy().astype(np.uint8), label.to_numpy(), train.cast("int8").to_numpy()
                    yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names=["x", "y", "train"])

        wanted = rows.select("features", F.col("label").cast("double"), F.col("split") == "train")
        self.width, self.spark = width, rows.sparkSession
        self.blocks = wanted.mapInArrow(pack, "x binary, y binary, train binary").rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def total(self, of_block: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``of_block(x, y)`` over the training rows."""
        width = self.width

        def of_partition(blocks):
            found = None
            for x, y, train in blocks:
                kept = np.frombuffer(train, np.int8) == 1
                part = of_block(np.frombuffer(x, np.uint8).reshape(-1, width)[kept] / 255.0, np.frombuffer(y)[kept])
                found = part if found is None else found + part
            return [] if found is None else [found]

        return self.blocks.mapPartitions(of_partition).treeReduce(lambda a, b: a + b)

    def loss(self, w: np.ndarray, b: float) -> np.ndarray:
        """Sums over the training rows at weights ``w`` and intercept ``b``: the log loss, its derivative by b, and those by w."""
        def of_block(x, y):
            z = x @ w + b
            error = 1.0 / (1.0 + np.exp(-np.clip(z, -700, 700))) - y
            return np.concatenate([[np.sum(np.logaddexp(0, z) - y * z), error.sum()], x.T @ error])

        return self.total(of_block)

    def fit(self, reg_param: float) -> tuple[np.ndarray, float]:
        """Weights and intercept of least mean log loss plus ``reg_param`` / 2 times the squared weights of standardised features."""
        sums = self.total(lambda x, y: np.vstack([np.full(x.shape[1], len(x)), x.sum(0), (x * x).sum(0)]))
        n, mean = sums[0, 0], sums[1] / sums[0, 0]
        spread = np.sqrt(np.maximum(sums[2] - n * mean * mean, 0) / max(n - 1, 1))
        scale = np.where(spread > 1e-9, 1 / np.maximum(spread, 1e-9), 0)

        def objective(theta):
            w = theta[1:] * scale
            value, by_b, *_ = found = self.loss(w, theta[0] - mean @ w)
            by_w = (found[2:] - mean * by_b) * scale
            return value / n + reg_param / 2 * theta[1:] @ theta[1:], np.concatenate([[by_b / n], by_w / n + reg_param * theta[1:]])

        theta = minimise(objective, np.zeros(self.width + 1))
        w = theta[1:] * scale
        return w, float(theta[0] - mean @ w)

    def scored(self, w: np.ndarray, b: float) -> DataFrame:
        """(split, label, margin, prediction) of all rows."""
        width = self.width

        def of_block(block):
            margins = np.frombuffer(block[0], np.uint8).reshape(-1, width) / 255.0 @ w + b
            for z, y, train in zip(margins.tolist(), np.frombuffer(block[1]).tolist(), block[2]):
                yield "train" if train else "test", y, z, float(z > 0)

        return self.spark.createDataFrame(self.blocks.flatMap(of_block), "split string, label double, margin double, prediction double")

    def release(self) -> None:
        self.blocks.unpersist()


def split_metrics(scored: DataFrame, splits=("train", "test")) -> DataFrame:
    """Per split: rows, accuracy, log_loss and mse of the hard predictions."""
    g = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(log_loss(F.col("margin"), F.col("label"))).alias("log_loss"),
        F.avg(F.pow(F.col("prediction") - F.col("label"), 2)).alias("mse"))
    spark = scored.sparkSession
    names = spark.createDataFrame([(s,) for s in splits], "split string")
    return names.join(g, "split", "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))


def holdout_metrics(test_scored: DataFrame) -> DataFrame:
    """One row: rows, accuracy, error_rate and mse (all null without rows)."""
    g = test_scored.agg(F.count(F.lit(1)).alias("rows"),
                        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                        F.avg(F.pow(F.col("prediction") - F.col("label"), 2)).alias("mse"))
    return g.select(F.when(F.col("rows") > 0, F.col("rows")).alias("rows"), "accuracy",
                    (F.lit(1.0) - F.col("accuracy")).alias("error_rate"), "mse")


def score_intervals(test: DataFrame, models: dict[str, Callable[[DataFrame], DataFrame]], draws: int = 100_000, seed: int = 7) -> DataFrame:
    """95% bootstrap intervals of the accuracy of each model on ``test`` (rival 'none') and of all differences.

    ``models`` add a ``prediction`` to rows. A row scores 1, 0 or -1, so how often each score occurs is all that
    resampling needs: the rows are read once and counted, and the counts are drawn anew.
    """
    names = sorted(models)
    rows = test.select("features", "label")
    for name in names:
        rows = models[name](rows).withColumn(f"right_{name}", (F.col("prediction") == F.col("label")).cast("int")).select(*rows.columns, f"right_{name}")
    pairs = [(a, b) for a in names for b in ["none", *names] if b == "none" or a < b]
    scores = [F.col(f"right_{a}") - (F.lit(0) if b == "none" else F.col(f"right_{b}")) for a, b in pairs]
    counted = rows.agg(F.count(F.lit(1)), *(F.count_if(s == value) for s in scores for value in (1, -1))).first()
    n, random, out = counted[0], np.random.default_rng(seed), []
    for i, pair in enumerate(pairs):
        up, down = counted[1 + 2 * i], counted[2 + 2 * i]
        if n:
            drawn = random.multinomial(n, [up / n, down / n, (n - up - down) / n], draws)
            low, high = np.quantile((drawn[:, 0] - drawn[:, 1]) / n, [0.025, 0.975]).tolist()
        out.append((*pair, n, *(((up - down) / n, low, high) if n else (None, None, None))))
    return test.sparkSession.createDataFrame(out, "model string, rival string, test_rows long, difference double, low double, high double")


def confusion_matrix(test_scored: DataFrame) -> DataFrame:
    """Counts for each (label, prediction) in {0,1}x{0,1}, zero when absent."""
    spark = test_scored.sparkSession
    cells = spark.createDataFrame([(a, b) for a in (0.0, 1.0) for b in (0.0, 1.0)], "label double, prediction double")
    counts = test_scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))
    return cells.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def weight_rows(spark, weights: list[float], intercept: float | None = None) -> DataFrame:
    vals = [(i, float(w)) for i, w in enumerate(weights)]
    if intercept is not None:
        vals.append((len(weights), float(intercept)))
    return spark.createDataFrame(vals, "pos int, weight double")


def save_linear_model(spark, path: str, weights: list[float], intercept: float = 0.0, threshold: float = 0.5,
                      num_classes: int = 2) -> None:
    """Save weights (data/) and metadata (metadata/): class, version, numFeatures, numClasses."""
    meta = {"class": MODEL_CLASS, "version": MODEL_VERSION, "numFeatures": len(weights), "numClasses": num_classes}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("errorifexists").text(f"{path}/metadata")
    spark.createDataFrame([(list(map(float, weights)), float(intercept), float(threshold))],
                          "weights array<double>, intercept double, threshold double") \
        .coalesce(1).write.mode("errorifexists").parquet(f"{path}/data")


def read_model_metadata(spark, path_glob: str) -> DataFrame:
    """Metadata rows (class, version, numFeatures, numClasses) of saved models."""
    return spark.read.schema("class string, version string, numFeatures int, numClasses int").json(f"{path_glob}/metadata")


def check_models(saved: DataFrame) -> DataFrame:
    """Metadata of a table of saved models, and whether each is ``usable``: all its weights are there, as many as it says."""
    meta = whole_json(F.col("metadata"), "class:string,version:string,numFeatures:int,numClasses:int")
    whole = (F.col("num_features") == F.size("weights")) & ~F.exists("weights", lambda w: w.isNull())
    read = saved.select("*", meta["class"].alias("model_class"), meta["version"].alias("version"),
                        meta["numFeatures"].alias("num_features"), meta["numClasses"].alias("num_classes"))
    return read.select("model_id", "path", "model_class", "version", "num_features", "num_classes",
                       F.when(F.col("weights").isNotNull(), F.size("weights")).alias("weight_count"),
                       F.coalesce(whole, F.lit(False)).alias("usable"))


def newest_model(saved: DataFrame, width: int) -> tuple[list[float], float, float] | None:
    """Weights, intercept and threshold of the latest usable model with ``width`` features, or None."""
    fit = check_models(saved).filter(F.col("usable") & (F.col("num_features") == width)).select("model_id")
    row = saved.join(fit, "model_id", "left_semi").orderBy(F.desc("saved_at"), F.desc("model_id")).first()
    return row and (list(row["weights"]), row["intercept"], row["threshold"])


def load_linear_model(spark, path: str, expected_features: int | None = WIDTH) -> tuple[list[float], float, float]:
    meta = read_model_metadata(spark, path).first()
    if expected_features is not None and meta["numFeatures"] != expected_features:
        raise ValueError(f"model has {meta['numFeatures']} features, expected {expected_features}")
    d = spark.read.parquet(f"{path}/data").first()
    return list(d["weights"]), float(d["intercept"]), float(d["threshold"])


# Scale, project and classify as one reloadable spark.ml pipeline.

def pca_pipeline(k: int = 10, max_iter: int = 500, tol: float = 1e-10) -> Pipeline:
    """Divide by train standard deviations (no centring), project onto k principal
    components (fitted on the centred covariance, applied without centring), then
    fit logistic regression without intercept."""
    return Pipeline(stages=[
        StandardScaler(inputCol="vec", outputCol="scaled", withMean=False, withStd=True),
        PCA(k=k, inputCol="scaled", outputCol="pca"),
        LogisticRegression(featuresCol="pca", labelCol="label", fitIntercept=False, regParam=0.0,
                           standardization=False, maxIter=max_iter, tol=tol),
    ])


def with_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("vec", array_to_vector("features"))


def fit_pca_model(train: DataFrame, k: int = 10) -> PipelineModel:
    require_two_classes(train)
    return pca_pipeline(k).fit(with_vector(train))


def score_pipeline(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Margin and hard prediction (probability > 0.5) from a fitted pipeline.

    The last stage's weights are applied as an expression. Its own ``transform`` would ship the fitted model
    with its training summary, which refers to the training rows.
    """
    *before, classifier = model.stages
    out = with_vector(rows)
    for stage in before:
        out = stage.transform(out)
    out = out.withColumn("_projected", vector_to_array(classifier.getFeaturesCol()))
    margin = dot("_projected", classifier.coefficients.toArray()) + F.lit(float(classifier.intercept))
    return out.withColumn("margin", margin).drop("_projected").withColumn(
        "prediction", F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def fit_scaler(train: DataFrame, width: int = WIDTH) -> list[float]:
    """Sample standard deviation (divisor n-1) of each position over the training rows."""
    r = train.agg(*[F.stddev_samp(F.get("features", i)).alias(f"s{i}") for i in range(width)]).first()
    return [float(x) if x is not None else 0.0 for x in r]


def apply_scaler(column: str, sd: list[float]) -> Column:
    return F.expr(f"zip_with({column}, {array_literal_sql(sd)}, (x, d) -> CASE WHEN d = 0 THEN 0D ELSE x / d END)")


def fit_components(scaled_train: DataFrame, k: int = 10) -> np.ndarray:
    """Top-k eigenvectors (columns) of the centred sample covariance of the scaled
    training rows, in descending eigenvalue order, each signed so its largest
    absolute loading is positive. The covariance is a distributed aggregate;
    only the width x width matrix reaches the driver."""
    model = PCA(k=k, inputCol="v", outputCol="p").fit(scaled_train.select(array_to_vector("scaled").alias("v")))
    pc = np.array(model.pc.toArray(), dtype=float, copy=True)
    for j in range(pc.shape[1]):
        col = pc[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            pc[:, j] = -col
    return pc


def project(column: str, pc: np.ndarray) -> Column:
    return F.expr("array(" + ", ".join(dot_sql(column, pc[:, j]) for j in range(pc.shape[1])) + ")")
