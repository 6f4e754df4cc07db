from __future__ import annotations

import hashlib
import math
import threading
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import forests as FO
from tessera.operators import models as MD
from tessera.operators import svm as SV
from tessera.operators.graph import path_metrics
from tessera.operators.forests import score_forests
from tessera.operators.svm import LinearModel, train_linear_svms
from tessera.operators import trees as TR
from tessera.plans import eeg as E
from tessera.session import checkpoint_root
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (E.train_test_split, E.TRAIN_TEST_SPLIT_SQL),
    (E.eeg_feature_projection, E.EEG_FEATURE_PROJECTION_SQL),
    (E.l2_normalize, E.L2_NORMALIZE_SQL),
    (E.label_entropy, E.LABEL_ENTROPY_SQL),
    (E.partition_rows, E.PARTITION_ROWS_SQL),
    (E.information_gain, E.INFORMATION_GAIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same_rows(query(spark, d).collect(), duck(sql, d))


# ----------------------------------------------------------------- a plain-Python brute-force tree


def _h(n, pos):
    if n == 0:
        return 0.0
    p = pos / n
    out = 0.0
    for x in (p, 1 - p):
        if x > 0:
            out += -x * (math.log(x) / math.log(2))
    return out


def _round5(g):
    return float(Decimal(repr(g)).quantize(Decimal("1e-5"), rounding=ROUND_HALF_EVEN))


def _best(rows, nfeat, ncat):
    n = len(rows)
    pos = sum(1 for r in rows if r[-1] != 0)
    best = None
    for f in range(nfeat + ncat):
        values = sorted({r[f] for r in rows if r[f] is not None})
        for v in values:
            if f < nfeat:
                left = [r for r in rows if r[f] <= v]
            else:
                left = [r for r in rows if r[f] == v]
            nl = len(left)
            if nl == 0 or nl == n:
                continue
            pl = sum(1 for r in left if r[-1] != 0)
            g = _h(n, pos) - (nl / n) * _h(nl, pl) - ((n - nl) / n) * _h(n - nl, pos - pl)
            key = (-_round5(g), f, v)
            if best is None or key < best:
                best = key
    return best


def _grow(rows, nfeat, ncat, depth, max_depth, node, out):
    n = len(rows)
    pos = sum(1 for r in rows if r[-1] != 0)
    label = 1 if pos > n - pos else 0
    b = None if (depth >= max_depth or pos in (0, n)) else _best(rows, nfeat, ncat)
    out[node] = (b[1] if b else None, b[2] if b else None, label, n)
    if b is None:
        return
    f, v = b[1], b[2]
    test = (lambda r: r[f] is not None and r[f] <= v) if f < nfeat else (lambda r: r[f] == v)
    _grow([r for r in rows if test(r)], nfeat, ncat, depth + 1, max_depth, 2 * node, out)
    _grow([r for r in rows if not test(r)], nfeat, ncat, depth + 1, max_depth, 2 * node + 1, out)


def _rows(df, feats):
    return [tuple(r[c] for c in feats.numeric + feats.categorical) + (r.y,) for r in df.collect()]


def test_entropy_and_gain_examples(spark):
    df = spark.createDataFrame([(v,) for v in [0, 0, 0, 1, 1, 1, 1, 1, 1]], "y int")
    h = TR.label_entropy(df, "y", []).first().entropy
    assert round(h, 2) == 0.92
    six = spark.createDataFrame([(i, v) for i, v in enumerate([0, 0, 0, 1, 1, 1])], "i int, y int")
    g = TR.information_gain(six, "y", F.col("i") <= 1).first()
    assert g.gain == 0.45915 and (g.left_rows, g.right_rows) == (2, 4)
    small = spark.createDataFrame([(7.5, "red"), (-2.0, "blue"), (None, None), (8.0, "red")], "a double, b string")
    sides = {c: [r.side for r in TR.split_side(small, c, v, c == "b").collect()] for c, v in (("a", 7.5), ("b", "red"))}
    assert sides == {"a": ["left", "left", "right", "right"], "b": ["left", "right", "right", "left"]}


@pytest.mark.parametrize("window_rows", [0, 10_000])
def test_best_split_of_a_continuous_feature(spark, window_rows):
    rows = [(i % 2, math.sin(i) * 1000, int(math.sin(i) * 1000 > 211.5 + 100 * (i % 2))) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, x double, y int").withColumn("w", F.lit(1))
    found = {r.k: r for r in TR.best_splits(df, ["k"], TR.Features(("x",)), "y", "w", window_rows=window_rows).collect()}
    for k in (0, 1):
        assert found[k].threshold == max(x for key, x, y in rows if key == k and not y)


def test_best_split_and_tree_match_brute_force(spark):
    feats = TR.Features(("x1", "x2", "x5", "x10"), ("site",))
    train = E._train(spark, data_dir("sf0.001")).select("x1", "x2", "x5", "x10", "site", "y")
    rows = _rows(train, feats)
    want = _best(rows, 4, 1)
    got = TR.best_splits(train.withColumn("_k", F.lit(1)).withColumn("_w", F.lit(1)), ["_k"], feats, "y", "_w").first()
    assert (-got.gain, got.fidx - 1) == (want[0], want[1])
    ref = {}
    _grow(rows, 4, 1, 0, 3, 1, ref)
    nodes = TR.fit_trees(train, feats, "y", max_depth=3)
    mine = {}
    for n in nodes:
        f = None if n["is_leaf"] else (feats.numeric + feats.categorical).index(n["feature"])
        v = None if n["is_leaf"] else (n["threshold"] if n["threshold"] is not None else n["category"])
        mine[n["node_id"]] = (f, v, n["label"], n["n_rows"])
    assert mine == ref
    pred = train.select(TR.predict_expr(nodes, feats).alias("p")).collect()
    frame = TR.nodes_frame(spark, nodes)
    walked = TR.predict_leaves(train.withColumn("tree_id", F.lit(1)), frame, feats, 3).select("prediction").collect()
    assert sorted(r.p for r in pred) == sorted(r.prediction for r in walked)


def test_conflicting_labels_terminate(spark):
    # Equal feature rows with different labels cannot be separated; the node must become a leaf.
    df = spark.createDataFrame([(1.0, 0), (1.0, 1), (1.0, 1), (2.0, 0)], "x1 double, y int")
    nodes = TR.fit_trees(df, TR.Features(("x1",)), "y", max_depth=5)
    by = {n["node_id"]: n for n in nodes}
    assert by[1]["feature"] == "x1" and by[2]["is_leaf"] and by[2]["label"] == 1 and by[3]["label"] == 0


def test_bootstrap_weights_and_partitioning(spark):
    df = E._readings(spark, data_dir("sf0.001"))
    n = df.count()
    a = TR.bootstrap_samples(df, "reading_id", 4, 5)
    sums = dict(a.groupBy("tree_id").agg(F.sum("weight")).collect())
    assert sums == {t: n for t in range(1, 5)}
    b = TR.bootstrap_samples(df.repartition(3), "reading_id", 4, 5)
    assert sorted(a.collect()) == sorted(b.collect())
    distinct = df.select("reading_id").distinct().count()
    share = a.filter("tree_id = 1").count() / distinct
    assert 0.55 < share < 0.72


def test_oob_vote_brute_force(spark):
    feats = TR.Features(("x1", "x5"), ())
    df = E._readings(spark, data_dir("sf0.001")).select("reading_id", "x1", "x5", "y")
    samples = TR.bootstrap_samples(df, "reading_id", 3, 1)
    rows = df.dropDuplicates(["reading_id"]).join(samples, "reading_id")
    nodes = TR.fit_trees(rows, feats, "y", 2, tree="tree_id", weight="weight")
    got = TR.oob_vote(df, TR.nodes_frame(spark, nodes), samples, feats, "reading_id", "y", 3, 2).first()
    # Reference: plain Python over collected rows.
    data = [(r.reading_id, r.x1, r.x5, r.y) for r in df.collect()]
    bag = {}
    feat_of = {r[0]: (r[1], r[2]) for r in data}
    for s in samples.collect():
        bag.setdefault(s.tree_id, set()).add(feat_of[s.reading_id])
    def pred(t, x):
        k = 1
        by = {n["node_id"]: n for n in nodes if n["tree_id"] == t}
        while not by[k]["is_leaf"]:
            v = x[0] if by[k]["feature"] == "x1" else x[1]
            k = 2 * k if v <= by[k]["threshold"] else 2 * k + 1
        return by[k]["label"]
    correct = 0
    for _, x1, x5, y in data:
        voters = [t for t in (1, 2, 3) if (x1, x5) not in bag.get(t, set())] or [1, 2, 3]
        ones = sum(pred(t, (x1, x5)) for t in voters)
        vote = 1 if 2 * ones > len(voters) else 0
        correct += vote == (1 if y else 0)
    assert got.accuracy == pytest.approx(correct / len(data))


def test_least_squares_matches_numpy(spark):
    d = data_dir("sf0.01")
    got = {r.name: r.value for r in E.linear_regression_classify(spark, d).collect()}
    tr = E._train(spark, d).select(*E.FEATURES, "y").toPandas()
    X = np.column_stack([np.ones(len(tr)), tr[E.FEATURES].to_numpy()])
    coef, *_ = np.linalg.lstsq(X, tr["y"].to_numpy(float), rcond=None)
    assert got["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-9)
    assert [got[c] for c in E.FEATURES] == pytest.approx(list(coef[1:]), rel=1e-5, abs=1e-9)
    pred = X @ coef
    acc = np.mean(np.round(pred) == tr["y"].to_numpy())
    assert got["accuracy_train"] == pytest.approx(acc)


def test_pca_matches_numpy(spark):
    d = data_dir("sf0.01")
    got = E.pca_summary(spark, d).orderBy("component").collect()
    X = E._train(spark, d).select(*E.FEATURES).toPandas().to_numpy()
    Xc = X - X.mean(axis=0)
    s = np.linalg.svd(Xc, compute_uv=False)
    var = s**2
    assert [r.singular_value for r in got] == pytest.approx(list(s[:10]), rel=1e-6)
    assert [r.explained_variance_ratio for r in got] == pytest.approx(list(var[:10] / var.sum()), rel=1e-6, abs=1e-12)


def test_regression_metrics_numpy(spark):
    rows = [(1.0, 0.5), (0.0, 0.2), (1.0, 1.3), (0.0, -0.1)]
    df = spark.createDataFrame(rows, "y double, p double")
    m = MD.regression_metrics(df, "y", "p").first()
    y = np.array([r[0] for r in rows]); p = np.array([r[1] for r in rows])
    assert m.mae == pytest.approx(np.mean(abs(y - p)))
    assert m.rmse == pytest.approx(np.sqrt(np.mean((y - p) ** 2)))
    assert m.rae == pytest.approx(abs(y - p).sum() / abs(y - y.mean()).sum())
    assert m.rse == pytest.approx(((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert m.r2 == pytest.approx(1 - m.rse)
    flat = spark.createDataFrame([(1.0, 0.5), (1.0, 0.7)], "y double, p double")
    f = MD.regression_metrics(flat, "y", "p").first()
    assert f.rae is None and f.rse is None and f.r2 is None


def test_rbf_features_separate_rings(spark):
    from pyspark.ml.functions import array_to_vector

    rng = np.random.default_rng(0)
    pts = []
    for i in range(600):
        r = 0.3 if i % 2 == 0 else 1.0
        a = rng.uniform(0, 2 * math.pi)
        pts.append((float(r * math.cos(a) + rng.normal(0, 0.05)), float(r * math.sin(a) + rng.normal(0, 0.05)), float(i % 2)))
    df = spark.createDataFrame(pts, "a double, b double, label double").select(
        array_to_vector(F.array("a", "b")).alias("features"), "label"
    )
    fmap = MD.RandomFourierFeatures(inputCol="features", outputCol="rff", numFeatures=256, gamma=2.0, inputDim=2, seed=1)
    z = fmap.transform(df).persist()
    rbf = MD.linear_svm(10.0, 600, features_col="rff").fit(z)
    lin = MD.linear_svm(10.0, 600).fit(z)
    acc_rbf = MD.accuracy(rbf.transform(z), "label", "prediction").first().accuracy
    acc_lin = MD.accuracy(lin.transform(z), "label", "prediction").first().accuracy
    assert acc_rbf > 0.95 and acc_lin < 0.75


def test_grid_search_flags_one_best(spark):
    d = data_dir("sf0.001")
    out = E.svm_grid_search(spark, d, cs=(0.01, 1.0), kernels=("linear",), folds=3).collect()
    assert len(out) == 2 and sum(r.is_best for r in out) == 1
    for r in out:
        assert 0 <= r.mean_test_accuracy <= 1 and r.mean_fit_seconds > 0


def test_forests_of_a_grid_grow_in_the_same_passes(spark):
    def search(**grid):
        before = len(spark.sparkContext.statusTracker().getJobIdsForGroup())
        rows = E.forest_grid_search(spark, data_dir("sf0.001"), folds=3, **grid).collect()
        return {(r.num_trees, r.max_depth): r[2:4] for r in rows}, len(spark.sparkContext.statusTracker().getJobIdsForGroup()) - before

    (many, jobs), (one, fewest) = search(trees=(3, 6), depths=(1, 2, 3)), search(trees=(6,), depths=(3,))
    assert jobs <= fewest + 2 and one[6, 3] == many[6, 3]
    assert search(trees=(3,), depths=(2,))[0][3, 2] == many[3, 2]


def test_forest_finds_two_cuts(spark):
    """Made-up readings: the label is 1 in the middle third of the only feature."""
    rows = [(i % 3 + 1, int(100 <= i < 200), i * 7919, [float(i)]) for i in range(300)]
    found = score_forests(spark.createDataFrame(rows, "fold int, label int, key long, features array<double>"), [(1, 1), (9, 2), (15, 2)])
    assert [(r.num_trees, r.max_depth) for r in found] == [(1, 1), (9, 2), (15, 2)]
    assert found[0].test_accuracy < 0.75 and min(found[1].test_accuracy, found[2].test_accuracy) > 0.9
    assert 0 < found[1].fit_seconds < found[2].fit_seconds


def test_spread_of_features_is_merged_from_few_partitions(spark, monkeypatch):
    rows = spark.range(400).selectExpr("cast(id % 2 AS int) fold", "cast(id % 3 = 0 AS int) label", "id key", "array(rand(1)) features")
    partitions, binned = [], FO._binned
    monkeypatch.setattr(FO, "_binned", lambda df, n: partitions.append(df.rdd.getNumPartitions()) or binned(df, n))
    assert len(score_forests(rows.repartition(60), [(2, 1)])) == 1
    assert partitions and max(partitions) <= spark.sparkContext.defaultParallelism


def test_saved_forest_scores_every_test_row(spark):
    d = data_dir("sf0.001")
    out = E.tuned_forest_scoring(spark, d, trees=(5, 10), depths=(2, 4), folds=3)
    assert out.dtypes == [("reading_id", "bigint"), ("y", "int"), ("prediction", "int")]
    rows = out.collect()
    assert sorted((r.reading_id, r.y) for r in rows) == sorted((r.reading_id, r.y) for r in E._test(spark, d).collect())
    assert {r.prediction for r in rows} <= {0, 1}
    report = spark.read.parquet(f"{checkpoint_root(spark)}/tessera/tuned-forest/*/report").collect()
    assert len(report) == 1 and report[0].num_trees in (5, 10) and report[0].max_depth in (2, 4)
    assert report[0].accuracy_after == pytest.approx(sum(r.y == r.prediction for r in rows) / len(rows))


def test_library_models_laws(spark):
    d = data_dir("sf0.01")
    test = E._test(spark, d)
    train = E._train(spark, d)
    major = train.groupBy("y").count().orderBy(F.desc("count"), "y").first().y
    share = test.filter(F.col("y") == major).count() / test.count()
    rf = {r.split: r.accuracy for r in E.random_forest_classify(spark, d).collect()}
    assert rf["test"] >= share - 0.02
    svm = {r.split: r.accuracy for r in E.svm_linear(spark, d).collect()}
    assert 0 <= svm["train"] <= 1 and svm["test"] >= share - 0.02
    imp = E.feature_importances(spark, d).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert sorted(r.rank for r in imp) == list(range(1, 25))


def test_folds_share_the_label_mix(spark):
    df = spark.createDataFrame([(i, float(i % 10 < 3)) for i in range(1000)] + [(5, 0.0)] * 3, "reading_id long, label double")
    folds = E.stratified_folds(df, 1, 10).collect()
    counts = {}
    for reading_id, fold, label in {(r.reading_id, r.fold, r.label) for r in folds}:
        counts.setdefault(fold, []).append(label)
    assert len(folds) == 1003 and sorted(counts) == list(range(1, 11))
    assert all(abs(len(c) - 100) <= 1 and abs(sum(c) - 30) <= 1 for c in counts.values())


def test_bagging_keeps_its_trees(spark, tmp_path):
    row = E.forest_oob_error(spark, data_dir("sf0.001"), trees=3, max_depth=2, out_dir=str(tmp_path)).first()
    nodes = spark.read.parquet(f"{tmp_path}/forest_nodes")
    assert {r.tree_id for r in nodes.collect()} == {1, 2, 3} and row.accuracy + row.oob_error == pytest.approx(1)


def test_models_trained_together_equal_separate_ones(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 3))
    y = (x @ [1.0, -2.0, 0.5] + 0.3 + rng.normal(size=400) > 0).astype(float)
    data = [(int(i % 3), float(y[i]), x[i].tolist()) for i in range(400)]
    rows = spark.createDataFrame(data, "fold int, label double, features array<double>").persist()
    models = train_linear_svms(rows, [LinearModel(c, fold) for c in (0.01, 1.0) for fold in (0, 1, 2)])

    def objective(model, weights):
        used = np.arange(400) % 3 != model.fold
        gap = 1 - (2 * y[used] - 1) * (x[used] @ weights[:-1] + weights[-1])
        return 0.5 * weights[:-1] @ weights[:-1] + model.c * np.maximum(gap, 0).sum()

    for model in models:
        alone = train_linear_svms(rows, [LinearModel(model.c, model.fold)])[0]
        assert alone.weights == pytest.approx(model.weights, rel=1e-6, abs=1e-8)
        best = objective(model, model.weights)
        nearby = [objective(model, model.weights + rng.normal(scale=0.2, size=4)) for _ in range(200)]
        assert best <= min(nearby) * 1.01
        right = (x @ model.weights[:-1] + model.weights[-1] > 0) == (y > 0)
        held = np.arange(400) % 3 == model.fold
        assert (model.train_accuracy, model.test_accuracy) == pytest.approx((right[~held].mean(), right[held].mean()))


def test_kernel_features_take_few_passes(spark, monkeypatch):
    """Random features of a wide kernel nearly repeat each other, which must not slow the search down."""
    passes, sums = [], SV._sum_rows
    monkeypatch.setattr(SV, "_sum_rows", lambda *args: passes.append(1) or sums(*args))
    E.svm_rbf_approx(spark, data_dir("sf0.01"))
    assert len(passes) <= 25


def test_kernel_approximation_is_trained_and_scored(spark):
    found = {r.split: r.accuracy for r in E.svm_rbf_approx(spark, data_dir("sf0.01")).collect()}
    test = [r.y for r in E._test(spark, data_dir("sf0.01")).select("y").collect()]
    assert set(found) == {"train", "test"} and found["test"] >= max(np.mean(test), 1 - np.mean(test)) - 0.02


def test_pca_of_many_features(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 300)) * np.linspace(1, 1000, 300)
    names = [f"f{i}" for i in range(300)]
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], ", ".join(f"{n} double" for n in names)).repartition(3)
    expected = np.linalg.svd(x - x.mean(axis=0), compute_uv=False)[:5]
    assert [r[2] for r in MD.pca_summary(df, names, 5)] == pytest.approx(list(expected))


def test_regression_folds_match_numpy(spark):
    d = data_dir("sf0.01")
    table = E._readings(spark, d).select("reading_id", "y", *E.FEATURES).toPandas()
    fold = [int(4 * int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:8], 16) / 2**32) + 1 for i in table["reading_id"]]
    x, y, fold = np.column_stack((np.ones(len(table)), table[E.FEATURES])), table["y"].to_numpy(float), np.array(fold)
    for row in E.regression_cv(spark, d).collect():
        held = fold == row.fold
        error = y[held] - x[held] @ np.linalg.lstsq(x[~held], y[~held], rcond=None)[0]
        rse = (error**2).sum() / ((y[held] - y[held].mean()) ** 2).sum()
        assert (row.rows, row.mae, row.rse) == (held.sum(), pytest.approx(abs(error).mean()), pytest.approx(rse))


def test_classifiers_work_after_a_path_search(spark):
    path_metrics(spark.createDataFrame([(1, 2), (2, 3)], "src bigint, dst bigint")).collect()
    d = data_dir("sf0.001")
    for query in (E.random_forest_classify, E.svm_linear, E.svm_rbf_approx, E.linear_regression_classify, E.feature_importances):
        assert query(spark, d).count() > 1
    assert E.forest_grid_search(spark, d, trees=(3,), depths=(2,), folds=2).count() == 1


def test_tree_queries_agree(spark):
    d = data_dir("sf0.001")
    nodes = E.decision_tree_fit(spark, d).collect()
    split = E.best_split(spark, d).first()
    root = min(nodes, key=lambda n: n.node_id)
    assert split.feature == root.feature
    routed = {r.reading_id: r for r in E.decision_tree_predict(spark, d).collect()}
    right = [routed[r.reading_id].prediction == r.y for r in E._test(spark, d).collect()]
    assert E.tree_test_accuracy(spark, d).first().accuracy == pytest.approx(np.mean(right))
    assert E.bagged_forest_fit(spark, d, trees=2, max_depth=2).select("tree_id").distinct().count() == 2


def test_svm_passes_return_one_matrix_per_core(spark, monkeypatch):
    rows = [(i % 2, float(i % 3 % 2), [float(i % 3), float(i % 5)]) for i in range(300)]
    rows = spark.createDataFrame(rows, "fold int, label double, features array<double>").repartition(60)
    returned, add_up = [], SV._sum_rows
    monkeypatch.setattr(SV, "_sum_rows", lambda sums, *size: returned.append(sums.count()) or add_up(sums, *size))
    SV.train_linear_svms(rows, [LinearModel(1.0, 0)], max_iterations=2)
    assert returned and max(returned) <= spark.sparkContext.defaultParallelism


def test_random_features_take_single_precision():
    found = E.rbf_map(dim=2000)(np.array([[0.0] * 24, [0.5] + [0.0] * 23]))
    assert found.dtype == np.float32 and found[0] @ found[1] == pytest.approx(math.exp(-0.25 / 24), abs=0.1)


def test_report_works_on_several_sections_at_a_time(spark, monkeypatch):
    both = threading.Barrier(2)

    def part(name, waits=False):
        def query(*_):
            if waits:
                both.wait(timeout=60)  # breaks if the other section has to wait for this one
            return spark.createDataFrame([(name, 1, True)], "name string, rank int, is_best boolean")

        return query

    parts = [
        "linear_regression_classify", "random_forest_classify", "feature_importances", "forest_grid_search",
        "svm_rbf_approx", "svm_grid_search", "svm_linear", "pca_summary",
    ]
    for name in parts:
        monkeypatch.setattr(E, name, part(name, waits=name in parts[:2]))
    monkeypatch.setattr(E, "train_test_split", lambda *_: spark.createDataFrame([(1, "train"), (2, "test")], "reading_id long, split string"))
    lines = E.eeg_model_report(spark, "unread").collect()
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert [r.section for r in lines[:2]] == ["split", "split"]
    assert [r.line.split(",")[0] for r in lines[2:]] == [f"name={name}" for name in parts]
