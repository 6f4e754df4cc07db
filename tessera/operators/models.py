"""Library models on MLlib: least squares, random forest, linear and kernel-approximated
SVMs, PCA, regression errors and grid search over hash-assigned folds.

Features stay ordinary columns until the MLlib boundary, where they are assembled into a
vector. Fitting runs MLlib's distributed optimizers; only fitted coefficients, trees and
small summary matrices reach the driver.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.classification import LinearSVC, RandomForestClassifier
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed, Param, Params, TypeConverters
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add the MLlib feature vector of ``features``."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def l2_normalize(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Add the vector of ``cols`` scaled to unit Euclidean length; an all-zero row stays all zero."""
    scaled = Normalizer(inputCol="_raw", outputCol=out, p=2.0).transform(assemble(df, cols, "_raw"))
    return scaled.drop("_raw")


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Share of rows whose prediction equals the label (null when empty), and its complement."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy")).withColumn(
        "error", F.lit(1.0) - F.col("accuracy")
    )


# --------------------------------------------------------------------------- least squares


def fit_least_squares(train: DataFrame, label: str, features_col: str = "features"):
    """Ordinary least squares with intercept and no penalty (normal equations)."""
    lr = LinearRegression(
        featuresCol=features_col, labelCol=label, solver="normal", regParam=0.0, elasticNetParam=0.0,
        standardization=False, fitIntercept=True,
    )
    return lr.fit(train)


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """MAE, RMSE, relative absolute and squared errors and R² in two passes.

    The label mean comes from one aggregate; the error sums from a second. ``rae``, ``rse``
    and ``r2`` are null when every label is equal.
    """
    m = df.agg(F.avg(F.col(label).cast("double"))).first()[0]
    if m is None:
        return df.sparkSession.createDataFrame(
            [(None, None, None, None, None)], "mae double, rmse double, rae double, rse double, r2 double"
        )
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    s = df.agg(
        F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.sum(F.abs(y - p)).alias("_sa"),
        F.sum(F.abs(y - F.lit(m))).alias("_ta"),
        F.sum((y - p) * (y - p)).alias("_ss"),
        F.sum((y - F.lit(m)) * (y - F.lit(m))).alias("_ts"),
    )
    rae = F.when(F.col("_ta") > 0, F.col("_sa") / F.col("_ta"))
    rse = F.when(F.col("_ts") > 0, F.col("_ss") / F.col("_ts"))
    return s.select("mae", "rmse", rae.alias("rae"), rse.alias("rse"), (F.lit(1.0) - rse).alias("r2"))


# --------------------------------------------------------------------------- forests and SVMs


def random_forest(num_trees: int = 100, max_depth: int = 2, seed: int = 0, label: str = "label") -> RandomForestClassifier:
    """Gini forest on bootstrap samples with about sqrt(d) features tried per split."""
    return RandomForestClassifier(
        featuresCol="features", labelCol=label, numTrees=num_trees, maxDepth=max_depth, impurity="gini",
        featureSubsetStrategy="sqrt", seed=seed, bootstrap=True, subsamplingRate=1.0,
    )


def feature_importances(model, names: Sequence[str]) -> list[tuple[str, float, int]]:
    """``(feature, importance, rank)`` per feature; rank 1 is the largest, ties to the lower index."""
    imp = model.featureImportances.toArray().tolist()
    imp = imp + [0.0] * (len(names) - len(imp))
    order = sorted(range(len(names)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(names[i], float(imp[i]), rank[i]) for i in range(len(names))]


def linear_svm(c: float, n: int, label: str = "label", features_col: str = "features", max_iter: int = 100) -> LinearSVC:
    """Linear SVM minimizing ``0.5 |w|^2 + C * sum(hinge)``.

    MLlib minimizes ``mean(hinge) + regParam / 2 * |w|^2``; dividing the first objective
    by ``C * n`` gives ``regParam = 1 / (C * n)``. The intercept is not penalized in either.
    """
    return LinearSVC(
        featuresCol=features_col, labelCol=label, regParam=1.0 / (c * max(n, 1)), standardization=False,
        fitIntercept=True, maxIter=max_iter, tol=1e-6,
    )


class RandomFourierFeatures(Transformer, HasInputCol, HasOutputCol, HasSeed):
    """Map vectors to ``sqrt(2/D) * cos(W x + b)`` so that a linear model approximates an RBF
    kernel ``exp(-gamma |a - b|^2)`` (Rahimi and Recht, 2007).

    ``W`` is ``d x D`` with entries drawn from ``N(0, 2 gamma)`` and ``b`` uniform on
    ``[0, 2 pi)``, both generated from the seed. The map runs as an Arrow-batched pandas UDF
    (one matrix product per batch).
    """

    numFeatures = Param(Params._dummy(), "numFeatures", "output dimension D", TypeConverters.toInt)
    gamma = Param(Params._dummy(), "gamma", "kernel width", TypeConverters.toFloat)
    inputDim = Param(Params._dummy(), "inputDim", "input dimension d", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="features", outputCol="rff", numFeatures=512, gamma=1.0, inputDim=1, seed=0):
        super().__init__()
        self._setDefault(numFeatures=512, gamma=1.0, inputDim=1)
        self._set(**self._input_kwargs)

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.getOrDefault(self.seed))
        d, big_d = self.getOrDefault(self.inputDim), self.getOrDefault(self.numFeatures)
        w = rng.normal(0.0, math.sqrt(2.0 * self.getOrDefault(self.gamma)), size=(d, big_d))
        b = rng.uniform(0.0, 2.0 * math.pi, size=big_d)
        return w, b

    def _transform(self, df: DataFrame) -> DataFrame:
        w, b = self.weights()
        scale = math.sqrt(2.0 / w.shape[1])

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def rff(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=object)
            m = np.vstack(x.to_numpy())
            z = scale * np.cos(m @ w + b)
            return pd.Series(list(z))

        arr = vector_to_array(F.col(self.getInputCol()))
        return df.withColumn(self.getOutputCol(), array_to_vector(rff(arr)))


# --------------------------------------------------------------------------- PCA


def pca_summary(df: DataFrame, features: Sequence[str], k: int = 10) -> list[tuple[int, float, float]]:
    """Explained-variance ratios and singular values of the first ``k`` principal components.

    Every task multiplies its mean-centred rows into a partial ``d x d`` matrix, and the rows of these matrices are added up
    in as many groups as there are features. Centring first avoids the cancellation of ``E[xx] - E[x]E[x]`` when
    features have very different spreads. The eigenproblem is solved on the driver, which gets one matrix of
    ``d x d`` numbers. Singular values are ``sqrt(lambda * (n - 1))``. Rows with a missing feature are left out.
    """
    feats = list(features)
    whole = df.select(*[F.col(c).cast("double") for c in feats]).dropna()
    n, *means = whole.agg(F.count(F.lit(1)), *[F.avg(c) for c in feats]).first()
    centre = np.array([m or 0.0 for m in means])
    d = len(feats)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            x = np.column_stack([c.to_numpy() for c in batch.columns]) - centre
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(d), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], names=["row", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(r) for r in table["sums"].to_pylist())
        return pa.table({"row": table["row"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "row int, sums binary"
    cov = np.zeros((d, d))
    for row in whole.mapInArrow(multiply, schema).groupBy("row").applyInArrow(add, schema).collect():
        cov[row["row"]] = np.frombuffer(bytes(row["sums"])) / max(n - 1, 1)
    lam = np.clip(np.linalg.eigvalsh(cov)[::-1], 0.0, None)
    total = float(lam.sum())
    out = []
    for c in range(min(k, d)):
        ratio = float(lam[c] / total) if total > 0 else 0.0
        out.append((c + 1, ratio, float(math.sqrt(lam[c] * (n - 1)))))
    return out


# --------------------------------------------------------------------------- grid search


def grid_search(
    df: DataFrame,
    fold_col: str,
    settings: Sequence[dict],
    make_estimator: Callable[[dict, int], object],
    label: str = "label",
    prepare: Callable[[dict, DataFrame], DataFrame] | None = None,
    parallelism: int = 4,
) -> list[dict]:
    """Mean train accuracy, mean test accuracy and mean fit time per setting over the folds.

    Every setting is fitted once per fold on the other folds and scored on both parts. Fits
    are submitted from a small thread pool, so several Spark jobs share the cluster at once.
    ``make_estimator(setting, n_train)`` builds the estimator; ``prepare(setting, df)`` can add
    setting-specific features (for example a kernel map).
    """
    folds = sorted(r[0] for r in df.select(fold_col).distinct().collect())
    counts = dict(df.groupBy(fold_col).count().collect())
    total = sum(counts.values())

    def run(job):
        s, k = job
        data = prepare(s, df) if prepare else df
        train = data.filter(F.col(fold_col) != k)
        test = data.filter(F.col(fold_col) == k)
        est = make_estimator(s, total - counts[k])
        t0 = time.time()
        model = est.fit(train)
        secs = time.time() - t0
        tr = accuracy(model.transform(train), label, "prediction").first()["accuracy"]
        te = accuracy(model.transform(test), label, "prediction").first()["accuracy"]
        return s, k, tr, te, secs

    jobs = [(s, k) for s in settings for k in folds]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, jobs))
    out = []
    for s in settings:
        mine = [r for r in results if r[0] is s]
        out.append(
            {
                **s,
                "mean_train_accuracy": float(np.mean([r[2] for r in mine])),
                "mean_test_accuracy": float(np.mean([r[3] for r in mine])),
                "mean_fit_seconds": float(np.mean([r[4] for r in mine])),
            }
        )
    return out
