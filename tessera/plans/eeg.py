"""Classifier jobs over labelled signal readings ``eeg_readings``
(reading_id, x1..x24, site, y).

The split into training and test rows is a seeded hash of ``reading_id`` (70/30 with seed
100), so it is the same on every run and partitioning, and repeated rows share a side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_fold, hash_uniform
from tessera.operators import models as MD
from tessera.operators import trees as TR
from tessera.operators.forests import score_forests
from tessera.operators.indexing import dense_index
from tessera.operators.svm import LinearModel, train_linear_svms
from tessera.session import ensure_checkpoint_dir, fresh_dir, materialize
from tessera.sources.tables import read_table

FEATURES = [f"x{i}" for i in range(1, 25)]
TREE_FEATURES = TR.Features(tuple(FEATURES), ("site",))
SPLIT_SEED, TRAIN_SHARE = 100, 0.7
CV_SEED, CV_FOLDS = 7, 4
GRID_SEED, GRID_FOLDS = 11, 10
REPORT_SECTIONS = 4  # worked on at a time
_SVM_MEANS = {"train_accuracy": "train_accuracy", "test_accuracy": "test_accuracy", "fit_seconds": "seconds"}


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eeg_readings")


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", TR.split_assignment(df, "reading_id", SPLIT_SEED, TRAIN_SHARE))


def _train(spark, data_dir) -> DataFrame:
    return with_split(_readings(spark, data_dir)).filter(F.col("split") == "train")


def _test(spark, data_dir) -> DataFrame:
    return with_split(_readings(spark, data_dir)).filter(F.col("split") == "test")


# --------------------------------------------------------------------------- basics


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'test' per reading from the seeded hash of its id."""
    return with_split(_readings(spark, data_dir)).select("reading_id", "split")


TRAIN_TEST_SPLIT_SQL = """
SELECT reading_id,
       CASE WHEN ('0x' || substr(md5('100:' || reading_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS split
FROM eeg_readings
"""


def eeg_feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 features as one ``array<double>`` and the label, site dropped."""
    df = _readings(spark, data_dir)
    return df.select(
        "reading_id", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        F.col("y").cast("int").alias("label"),
    )


EEG_FEATURE_PROJECTION_SQL = f"""
SELECT reading_id, [{", ".join(FEATURES)}]::DOUBLE[] AS features, y::INTEGER AS label FROM eeg_readings
"""


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's 24 features scaled to unit Euclidean length."""
    df = MD.l2_normalize(_readings(spark, data_dir), FEATURES)
    return df.select("reading_id", vector_to_array("features").alias("features"), "y")


_NORM = "sqrt(" + " + ".join(f"{c} * {c}" for c in FEATURES) + ")"
L2_NORMALIZE_SQL = f"""
SELECT reading_id,
       CASE WHEN {_NORM} > 0 THEN [{", ".join(f"{c} / {_NORM}" for c in FEATURES)}]
            ELSE [{", ".join(FEATURES)}] END::DOUBLE[] AS features, y
FROM eeg_readings
"""


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary entropy of the label per recording site (null site is its own group)."""
    return TR.label_entropy(_readings(spark, data_dir), "y", ["site"])


_H = "CASE WHEN {p} > 0 THEN -{p} * log2({p}) ELSE 0 END"
LABEL_ENTROPY_SQL = f"""
WITH s AS (SELECT site, count(*) AS n_rows, count(*) FILTER (WHERE y <> 0) AS positives FROM eeg_readings GROUP BY site)
SELECT site, n_rows, positives,
       {_H.format(p="(positives / n_rows)")} + {_H.format(p="(1 - positives / n_rows)")} AS entropy
FROM s
"""


def partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of each reading under ``x5 <= 0.0`` and under ``site = 'beta'``."""
    df = _readings(spark, data_dir)
    df = TR.split_side(df, "x5", 0.0, False, "side_numeric")
    df = TR.split_side(df, "site", "beta", True, "side_category")
    return df.select("reading_id", "side_numeric", "side_category")


PARTITION_ROWS_SQL = """
SELECT reading_id, CASE WHEN x5 <= 0.0 THEN 'left' ELSE 'right' END AS side_numeric,
       CASE WHEN coalesce(site = 'beta', false) THEN 'left' ELSE 'right' END AS side_category
FROM eeg_readings
"""


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain of splitting all readings at ``x5 <= 0.0``, rounded to five places."""
    return TR.information_gain(_readings(spark, data_dir), "y", F.col("x5") <= 0.0)


def _entropy_sql(n: str, p: str) -> str:
    q = f"({p}::DOUBLE / {n})"
    return (
        f"(CASE WHEN {n} = 0 THEN 0 ELSE ({_H.format(p=q)}) + ({_H.format(p='(1 - ' + q + ')')}) END)"
    )


INFORMATION_GAIN_SQL = f"""
WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE y <> 0) AS pos,
                  count(*) FILTER (WHERE x5 <= 0.0) AS nl, count(*) FILTER (WHERE x5 <= 0.0 AND y <> 0) AS pl
           FROM eeg_readings)
SELECT {_entropy_sql("n", "pos")} AS parent_entropy, nl AS left_rows, n - nl AS right_rows,
       round_even({_entropy_sql("n", "pos")} - (nl::DOUBLE / n) * {_entropy_sql("nl", "pl")}
             - ((n - nl)::DOUBLE / n) * {_entropy_sql("(n - nl)", "(pos - pl)")}, 5) AS gain
FROM s
"""


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split of the training rows with the most information gain."""
    train = _train(spark, data_dir).withColumn("_one", F.lit(1)).withColumn("_node", F.lit(1))
    best = TR.best_splits(train, ["_node"], TREE_FEATURES, "y", "_one")
    names = F.element_at(F.array(*[F.lit(n) for n in FEATURES + ["site"]]), F.col("fidx"))
    return best.select(names.alias("feature"), "threshold", "category", "gain")


# --------------------------------------------------------------------------- exact trees


def fit_tree(spark: SparkSession, data_dir: str, max_depth: int = 5) -> list[dict]:
    ensure_checkpoint_dir(spark)
    return TR.fit_trees(_train(spark, data_dir), TREE_FEATURES, "y", max_depth)


def decision_tree_fit(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """The node table of an exact entropy tree grown on the training rows."""
    nodes = fit_tree(spark, data_dir, max_depth)
    return TR.nodes_frame(spark, nodes).select(
        "node_id", "depth", "is_leaf", "feature", "threshold", "category", "label", "n_rows"
    )


def decision_tree_predict(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """Each test reading with the label of the leaf it reaches."""
    nodes = fit_tree(spark, data_dir, max_depth)
    test = _test(spark, data_dir)
    return test.select("reading_id", "y", TR.predict_expr(nodes, TREE_FEATURES).alias("prediction"))


def tree_test_accuracy(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """Share of test readings the tree labels correctly, and the error."""
    pred = decision_tree_predict(spark, data_dir, max_depth)
    a = MD.accuracy(pred, "y", "prediction")
    return a.select(F.col("rows").alias("test_rows"), "accuracy", "error")


def bootstrap_samples(spark: SparkSession, data_dir: str, trees: int = 10, seed: int = 0) -> DataFrame:
    """Draw counts per reading for ``trees`` bootstrap samples of all readings."""
    ensure_checkpoint_dir(spark)
    return TR.bootstrap_samples(_readings(spark, data_dir), "reading_id", trees, seed)


def _bagged(spark, data_dir, trees, seed, max_depth):
    ensure_checkpoint_dir(spark)
    df = _readings(spark, data_dir)
    samples = materialize(TR.bootstrap_samples(df, "reading_id", trees, seed), "bootstrap")
    # Copies share their reading_id and the weight counts draws over all copies, so each
    # id joins its weight once.
    rows = df.dropDuplicates(["reading_id"]).join(samples, "reading_id")
    nodes = TR.fit_trees(rows, TREE_FEATURES, "y", max_depth, tree="tree_id", weight="weight")
    return df, samples, nodes


def bagged_forest_fit(
    spark: SparkSession, data_dir: str, trees: int = 10, seed: int = 0, max_depth: int = 5
) -> DataFrame:
    """Node tables of ``trees`` exact entropy trees, one per bootstrap sample."""
    _, _, nodes = _bagged(spark, data_dir, trees, seed, max_depth)
    return TR.nodes_frame(spark, nodes)


def forest_oob_error(
    spark: SparkSession, data_dir: str, trees: int = 10, seed: int = 0, max_depth: int = 5,
    out_dir: str | None = None,
) -> DataFrame:
    """Out-of-bag accuracy and error of a bagged forest of exact entropy trees.

    The fitted trees are kept as a node table with ``tree_id``, written to ``out_dir`` (by default a
    new folder below the checkpoint folder).
    """
    df, samples, nodes = _bagged(spark, data_dir, trees, seed, max_depth)
    kept = f"{out_dir or fresh_dir(spark, 'forest')}/forest_nodes"
    TR.nodes_frame(spark, nodes).write.parquet(kept)
    frame = spark.read.parquet(kept)
    return TR.oob_vote(df, frame, samples, TREE_FEATURES, "reading_id", "y", trees, max_depth)


# --------------------------------------------------------------------------- library models


def _ml_frame(df: DataFrame) -> DataFrame:
    return MD.assemble(df.withColumn("label", F.col("y").cast("double")), FEATURES)


def linear_regression_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of y on the features, scored as a classifier by rounded predictions."""
    train, test = _ml_frame(_train(spark, data_dir)), _ml_frame(_test(spark, data_dir))
    model = MD.fit_least_squares(train, "label")
    rounded = F.bround(F.col("prediction"), 0)
    acc_tr = MD.accuracy(model.transform(train).withColumn("r", rounded), "label", "r").first()["accuracy"]
    acc_te = MD.accuracy(model.transform(test).withColumn("r", rounded), "label", "r").first()["accuracy"]
    rows = [("intercept", float(model.intercept))]
    rows += [(c, float(v)) for c, v in zip(FEATURES, model.coefficients.toArray())]
    rows += [("r2_train", float(model.summary.r2)), ("accuracy_train", acc_tr), ("accuracy_test", acc_te)]
    return spark.createDataFrame(rows, "name string, value double")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error measures of the unrounded least-squares predictions on the test rows."""
    train, test = _ml_frame(_train(spark, data_dir)), _ml_frame(_test(spark, data_dir))
    model = MD.fit_least_squares(train, "label")
    return MD.regression_metrics(model.transform(test), "label", "prediction")


def regression_cv(spark: SparkSession, data_dir: str, folds: int = CV_FOLDS, seed: int = CV_SEED) -> DataFrame:
    """Held-out MAE and relative squared error of least squares on hash-assigned folds."""
    df = _ml_frame(_readings(spark, data_dir)).withColumn("fold", hash_fold(seed, F.col("reading_id"), folds))
    df = df.select("fold", "features", "label").persist()
    out = []
    for k in range(1, folds + 1):
        held = df.filter(F.col("fold") == k)
        model = MD.fit_least_squares(df.filter(F.col("fold") != k), "label")
        m = MD.regression_metrics(model.transform(held), "label", "prediction").first()
        out.append((k, held.count(), m["mae"], m["rse"]))
    df.unpersist()
    return spark.createDataFrame(out, "fold int, rows bigint, mae double, rse double")


def _fit_forest(spark, data_dir, trees=100, depth=2, seed=0):
    train = _ml_frame(_train(spark, data_dir))
    return MD.random_forest(trees, depth, seed).fit(train), train


def random_forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on both splits of a library forest of 100 depth-2 trees (seed 0)."""
    model, train = _fit_forest(spark, data_dir)
    test = _ml_frame(_test(spark, data_dir))
    acc = [
        (name, MD.accuracy(model.transform(d), "label", "prediction").first()["accuracy"])
        for name, d in (("train", train), ("test", test))
    ]
    return spark.createDataFrame(acc, "split string, accuracy double")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance and rank of every feature in the fitted library forest."""
    model, _ = _fit_forest(spark, data_dir)
    return spark.createDataFrame(MD.feature_importances(model, FEATURES), "feature string, importance double, rank int")


def _normalized(df: DataFrame) -> DataFrame:
    return MD.l2_normalize(df, FEATURES).select("reading_id", F.col("y").cast("double").alias("label"), "features")


def _svm_rows(df: DataFrame, fold: F.Column | str) -> DataFrame:
    """Normalized readings as the columns that :func:`tessera.operators.svm.train_linear_svms` takes."""
    fold = F.col(fold) if isinstance(fold, str) else fold
    return df.select(fold.cast("int").alias("fold"), "label", vector_to_array("features").alias("features"))


def _svm_accuracy(spark: SparkSession, data_dir: str, c: float, expand=None) -> DataFrame:
    """Accuracy on both splits of a model trained on the training rows."""
    normalized = with_split(_normalized(_readings(spark, data_dir).repartition("reading_id")))
    rows = _svm_rows(normalized, F.when(F.col("split") == "test", 1).otherwise(0)).persist()
    model = train_linear_svms(rows, [LinearModel(c, fold=1)], expand)[0]
    rows.unpersist()
    return spark.createDataFrame([("train", model.train_accuracy), ("test", model.test_accuracy)], "split string, accuracy double")


def svm_linear(spark: SparkSession, data_dir: str, c: float = 0.0001) -> DataFrame:
    """Accuracy on both splits of a linear SVM on L2-normalized readings."""
    return _svm_accuracy(spark, data_dir, c)


def rbf_map(gamma: float = 1.0 / 24, dim: int = 512, seed: int = 0):
    """Random Fourier features of a matrix of readings, on which a linear model approximates an RBF kernel."""
    w, b = MD.RandomFourierFeatures(numFeatures=dim, gamma=gamma, inputDim=len(FEATURES), seed=seed).weights()
    w, b, scale = w.astype(np.float32), b.astype(np.float32), np.float32(np.sqrt(2.0 / dim))
    return lambda rows: scale * np.cos(rows.astype(np.float32) @ w + b)


def svm_rbf_approx(spark: SparkSession, data_dir: str, c: float = 1.0, gamma: float = 1.0 / 24) -> DataFrame:
    """Accuracy on both splits of an RBF-kernel SVM approximated by random Fourier features."""
    return _svm_accuracy(spark, data_dir, c, rbf_map(gamma))


def pca_summary(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Explained-variance ratios and singular values of the first ten principal components."""
    rows = MD.pca_summary(_train(spark, data_dir), FEATURES, k)
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, singular_value double")


def stratified_folds(df: DataFrame, seed: int, folds: int, label: str = "label") -> DataFrame:
    """Add ``fold`` (1 to ``folds``) so that all folds have the same label mix, up to one id.

    The ids of each label are put in a random order, given by a hash, and dealt out in turn.
    Copies of a reading share its id and so its fold.
    """
    ids = df.groupBy("reading_id").agg(F.min(label).alias("_label"))
    ordered = ids.withColumn("_order", F.struct("_label", hash_uniform(seed, F.col("reading_id")), "reading_id"))
    dealt = dense_index(ordered, "_order", "_row")
    dealt = dealt.select("reading_id", (F.col("_row") % folds + 1).cast("int").alias("fold"))
    return df.join(dealt.hint("merge"), "reading_id")  # compressed ids look small enough to be broadcast by way of the driver


def _best_flags(results: list[dict], order) -> list[dict]:
    best = min(results, key=order)
    for r in results:
        r["is_best"] = r is best
    return results


def forest_grid_search(
    spark: SparkSession, data_dir: str, trees=(100, 125, 150), depths=(2, 4, 6), folds: int = GRID_FOLDS
) -> DataFrame:
    """Cross-validated grid search of forest size and depth on the training rows.

    The forests of all settings and folds grow in the same passes over the readings, whose time they share. Bootstrap
    samples draw copies of a reading together.
    """
    df = stratified_folds(_ml_frame(_train(spark, data_dir)), GRID_SEED, folds)
    df = df.select("fold", "label", F.xxhash64("reading_id").alias("key"), vector_to_array("features").alias("features")).persist()
    found = score_forests(df, [(t, d) for t in trees for d in depths])
    df.unpersist()
    best = min(found, key=lambda r: (-r.test_accuracy, r.max_depth, r.num_trees), default=None)
    return spark.createDataFrame(
        [(r.num_trees, r.max_depth, r.test_accuracy, r.train_accuracy, r.fit_seconds, r is best) for r in found],
        "num_trees int, max_depth int, mean_test_accuracy double, mean_train_accuracy double, "
        "mean_fit_seconds double, is_best boolean",
    )


def tuned_forest_scoring(spark: SparkSession, data_dir: str, **grid) -> DataFrame:
    """Predictions for the test rows by a forest with the best setting of :func:`forest_grid_search`.

    ``grid`` goes to that search. The forest is saved in a new folder below the shared checkpoint folder, as ``model``, and
    read back for scoring. Beside it, the table ``report`` has the setting and the test accuracy before and after tuning.
    """
    best = forest_grid_search(spark, data_dir, **grid).where("is_best").first()
    folder = fresh_dir(spark, "tuned-forest")
    model, _ = _fit_forest(spark, data_dir, best.num_trees, best.max_depth)
    model.save(f"{folder}/model")
    saved = RandomForestClassificationModel.load(f"{folder}/model")
    test = _test(spark, data_dir)
    features = MD.assemble(test, FEATURES)
    scored = saved.transform(features).select("reading_id", F.col("y").cast("int").alias("y"), F.col("prediction").cast("int").alias("prediction"))
    before = random_forest_classify(spark, data_dir).where("split = 'test'").first().accuracy
    after = MD.accuracy(scored, "y", "prediction").first()["accuracy"]
    report = [(best.num_trees, best.max_depth, before, after)]
    columns = "num_trees int, max_depth int, accuracy_before double, accuracy_after double"
    spark.createDataFrame(report, columns).write.parquet(f"{folder}/report")
    return scored


def svm_grid_search(
    spark: SparkSession, data_dir: str, cs=(0.0001, 0.001, 0.01), kernels=("linear", "rbf"), folds: int = GRID_FOLDS
) -> DataFrame:
    """Cross-validated grid search of SVM penalty and kernel on all L2-normalized readings.

    All penalties and folds of a kernel are trained in the same passes over the readings, whose time they share equally.
    """
    rows = _svm_rows(stratified_folds(_normalized(_readings(spark, data_dir)), GRID_SEED, folds), "fold").persist()
    res = []
    for kernel in kernels:
        models = [LinearModel(c, fold) for c in cs for fold in range(1, folds + 1)]
        train_linear_svms(rows, models, None if kernel == "linear" else rbf_map())
        for c in cs:
            mine = [m for m in models if m.c == c and m.test_accuracy is not None and m.train_accuracy is not None]
            means = {f"mean_{name}": float(np.mean([getattr(m, of) for m in mine])) for name, of in _SVM_MEANS.items()}
            res.append({"c": c, "kernel": kernel, **means})
    rows.unpersist()
    res = _best_flags(res, lambda r: (-r["mean_test_accuracy"], r["c"], r["kernel"] != "linear"))
    return spark.createDataFrame(
        [(r["c"], r["kernel"], r["mean_train_accuracy"], r["mean_test_accuracy"], r["mean_fit_seconds"], r["is_best"]) for r in res],
        "c double, kernel string, mean_train_accuracy double, mean_test_accuracy double, "
        "mean_fit_seconds double, is_best boolean",
    )


def eeg_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole classifier script as report lines: split sizes, least squares, forest,
    importances, both grid searches, the SVMs and PCA. Output ``section, line_no, line``.

    Sections do not need each other. Most of their passes over the readings are short and leave
    cores idle, so several sections are worked on at a time.
    """
    sections = {
        "split": lambda: train_test_split(spark, data_dir).groupBy("split").count().orderBy("split"),
        "linear_regression": lambda: linear_regression_classify(spark, data_dir).filter(~F.col("name").startswith("x")),
        "random_forest": lambda: random_forest_classify(spark, data_dir),
        "importance": lambda: feature_importances(spark, data_dir).filter(F.col("rank").isin(1, len(FEATURES))).orderBy("rank"),
        "forest_grid": lambda: forest_grid_search(spark, data_dir).filter("is_best"),
        "svm_rbf": lambda: svm_rbf_approx(spark, data_dir),
        "svm_grid": lambda: svm_grid_search(spark, data_dir).filter("is_best"),
        "svm_linear": lambda: svm_linear(spark, data_dir),
        "pca": lambda: pca_summary(spark, data_dir),
    }

    def lines(section: str) -> list[tuple[str, str]]:
        found = sections[section]().collect()
        return [(section, ", ".join(f"{k}={v}" for k, v in r.asDict().items())) for r in found]

    with ThreadPoolExecutor(REPORT_SECTIONS) as pool:
        report = [line for part in pool.map(inheritable_thread_target(spark)(lines), sections) for line in part]
    rows = [(s, i + 1, line) for i, (s, line) in enumerate(report)]
    return spark.createDataFrame(rows, "section string, line_no int, line string")
