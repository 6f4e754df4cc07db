"""Exact entropy decision trees, bootstrap samples and bagged forests as Spark jobs.

A tree grows one level per round. In a round every open node of every tree is handled at
once: rows carry ``(tree_id, node_id)``, candidate splits are aggregated per
``(tree_id, node_id, feature, value)``, running class counts over the sorted values give
the left side of every ``<=`` split, and the best split per node is one grouped
``min_by``. Only the chosen splits (a handful of rows per node) reach the driver; the rows
are then routed to their children by a broadcast join with the split table and written to
the checkpoint folder, so each round starts from a short lineage and a lost executor
recomputes at most one round.

Labels are taken as zero or non-zero. Entropy is in bits and 0 for an empty or pure set;
gains are rounded half-to-even to five places before they are compared, and ties go to
the lowest feature index, then the lowest value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_uniform
from tessera.operators.indexing import dense_index, running_sums
from tessera.session import materialize


def entropy_expr(n: Column, pos: Column) -> Column:
    """Binary entropy in bits of a set of ``n`` rows with ``pos`` non-zero labels."""
    p = pos.cast("double") / n.cast("double")
    q = F.lit(1.0) - p

    def term(x: Column) -> Column:
        return F.when(x > 0, -x * F.log2(x)).otherwise(F.lit(0.0))

    return F.when(n <= 0, F.lit(0.0)).otherwise(term(p) + term(q))


def gain_expr(n: Column, pos: Column, n_left: Column, pos_left: Column) -> Column:
    """Parent entropy minus the size-weighted entropy of the two sides, rounded to 5 places."""
    n_right, pos_right = n - n_left, pos - pos_left
    nd = n.cast("double")
    g = (
        entropy_expr(n, pos)
        - (n_left.cast("double") / nd) * entropy_expr(n_left, pos_left)
        - (n_right.cast("double") / nd) * entropy_expr(n_right, pos_right)
    )
    return F.bround(g, 5)


def label_entropy(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Rows, non-zero labels and binary entropy per group (null is its own group)."""
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) != 0).alias("positives")
    )
    return stats.withColumn("entropy", entropy_expr(F.col("n_rows"), F.col("positives")))


def split_side(df: DataFrame, feature: str, value, categorical: bool, out: str = "side") -> DataFrame:
    """Send rows 'left' when ``feature <= value`` (numeric) or ``feature == value`` (text)."""
    test = (F.col(feature) == F.lit(value)) if categorical else (F.col(feature) <= F.lit(value))
    return df.withColumn(out, F.when(F.coalesce(test, F.lit(False)), F.lit("left")).otherwise(F.lit("right")))


def information_gain(df: DataFrame, label: str, left: Column) -> DataFrame:
    """Parent entropy, side sizes and the rounded gain of one split, in one aggregate."""
    is_left = F.coalesce(left, F.lit(False))
    pos = F.col(label) != 0
    s = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos).alias("pos"),
        F.count_if(is_left).alias("nl"),
        F.count_if(is_left & pos).alias("pl"),
    )
    return s.select(
        entropy_expr(F.col("n"), F.col("pos")).alias("parent_entropy"),
        F.col("nl").alias("left_rows"),
        (F.col("n") - F.col("nl")).alias("right_rows"),
        gain_expr(F.col("n"), F.col("pos"), F.col("nl"), F.col("pl")).alias("gain"),
    )


# --------------------------------------------------------------------------- split search


@dataclass(frozen=True)
class Features:
    """Candidate features: numeric columns split by ``<=``, text columns by equality.

    Feature index ``i`` (1-based) follows the order numeric first, then text.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    def name(self, idx: int) -> str:
        allf = self.numeric + self.categorical
        return allf[idx - 1]

    def is_categorical(self, idx: int) -> bool:
        return idx > len(self.numeric)


#: Rows whose distinct values one task may sort for a split search.
WINDOW_ROWS = 2_000_000


def best_splits(
    rows: DataFrame, keys: Sequence[str], feats: Features, label: str, weight: str, with_totals: bool = False,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """The best split of every group ``keys`` (for example one tree node).

    Candidates are every observed numeric value (left: ``x <= v``) and every observed
    non-null text value (left: ``x == v``) that leave both sides non-empty. Output per group:
    ``*keys, fidx, threshold, category, gain``. With ``with_totals`` every group is listed
    with its weighted row count ``n`` and non-zero label count ``pos``, and null split
    columns where no candidate exists.

    Up to ``window_rows`` rows, the counts on the left of a value are summed by one task per group
    and feature; beyond, they are summed over range partitions. Both give the same splits.
    """
    keys = list(keys)
    w = F.col(weight).cast("bigint")
    pos = F.when(F.col(label) != 0, w).otherwise(F.lit(0).cast("bigint"))
    base = rows.select(*keys, *feats.numeric, *feats.categorical, w.alias("_w"), pos.alias("_p"))
    totals = base.groupBy(*keys).agg(F.sum("_w").alias("_n"), F.sum("_p").alias("_pos"))

    cands = []
    if feats.numeric:
        cells = F.array(
            *[F.struct(F.lit(i + 1).alias("fidx"), F.col(c).cast("double").alias("value")) for i, c in enumerate(feats.numeric)]
        )
        long = base.select(*keys, "_w", "_p", F.inline(cells)).filter(F.col("value").isNotNull())
        per_value = long.groupBy(*keys, "fidx", "value").agg(F.sum("_w").alias("_nv"), F.sum("_p").alias("_pv"))
        sums = {"_nl": "_nv", "_pl": "_pv"}
        if rows.count() > window_rows:
            cum = running_sums(per_value, [*keys, "fidx"], "value", sums)
        else:
            run = Window.partitionBy(*keys, "fidx").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
            cum = per_value.withColumns({out: F.sum(c).over(run) for out, c in sums.items()})
        cands.append(
            cum.select(*keys, "fidx", F.col("value").alias("threshold"), F.lit(None).cast("string").alias("category"), "_nl", "_pl")
        )
    for j, c in enumerate(feats.categorical):
        per_cat = (
            base.filter(F.col(c).isNotNull())
            .groupBy(*keys, F.col(c).alias("category"))
            .agg(F.sum("_w").alias("_nl"), F.sum("_p").alias("_pl"))
        )
        cands.append(
            per_cat.select(
                *keys, F.lit(len(feats.numeric) + j + 1).alias("fidx"), F.lit(None).cast("double").alias("threshold"),
                "category", "_nl", "_pl",
            )
        )
    allc = cands[0]
    for c in cands[1:]:
        allc = allc.unionByName(c)
    scored = allc.join(totals, keys).filter((F.col("_nl") > 0) & (F.col("_nl") < F.col("_n")))
    scored = scored.withColumn("gain", gain_expr(F.col("_n"), F.col("_pos"), F.col("_nl"), F.col("_pl")))
    order = F.struct((-F.col("gain")).alias("g"), "fidx", "threshold", "category")
    best = scored.groupBy(*keys).agg(F.min_by(F.struct("fidx", "threshold", "category", "gain"), order).alias("b"))
    best = best.select(*keys, "b.fidx", "b.threshold", "b.category", "b.gain")
    if with_totals:
        return totals.join(best, keys, "left").withColumnRenamed("_n", "n").withColumnRenamed("_pos", "pos")
    return best


# --------------------------------------------------------------------------- growing trees


def _test(feats: Features, fidx: int, threshold, category) -> Column:
    name = feats.name(fidx)
    if feats.is_categorical(fidx):
        return F.coalesce(F.col(name) == F.lit(category), F.lit(False))
    return F.coalesce(F.col(name) <= F.lit(float(threshold)), F.lit(False))


def fit_trees(
    rows: DataFrame,
    feats: Features,
    label: str,
    max_depth: int = 5,
    tree: str | None = None,
    weight: str | None = None,
) -> list[dict]:
    """Grow one exact entropy tree per value of ``tree`` (or a single tree), level by level.

    A node becomes a leaf when its rows are pure, its depth is ``max_depth`` or no candidate
    leaves both sides non-empty; otherwise it takes its best split, even at zero gain.
    Node ids: root 1, children of ``k`` are ``2k`` (left) and ``2k + 1`` (right). Every node
    is labelled with the majority label of its rows (ties to 0). ``weight`` counts a row
    several times (bootstrap draws). Returns the node records (bounded by the tree sizes).
    """
    cur = rows.select(
        (F.col(tree) if tree else F.lit(1)).cast("int").alias("tree_id"),
        F.lit(1).cast("bigint").alias("node_id"),
        *feats.numeric, *feats.categorical,
        F.col(label).alias("_y"),
        (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("_w"),
    )
    keys = ["tree_id", "node_id"]
    nodes: list[dict] = []
    for depth in range(max_depth + 1):
        cur = materialize(cur, "tree_level")
        if depth < max_depth:
            found = best_splits(cur, keys, feats, "_y", "_w", with_totals=True).collect()
        else:
            found = cur.groupBy(*keys).agg(
                F.sum("_w").alias("n"), F.sum(F.when(F.col("_y") != 0, F.col("_w")).otherwise(0)).alias("pos")
            ).collect()
        if not found:
            break
        stats = found
        splits = {
            (r.tree_id, r.node_id): r
            for r in found
            if depth < max_depth and 0 < r.pos < r.n and r["fidx"] is not None
        }
        split_rows = []
        for r in stats:
            s = splits.get((r.tree_id, r.node_id))
            nodes.append(
                {
                    "tree_id": r.tree_id,
                    "node_id": r.node_id,
                    "depth": depth,
                    "is_leaf": s is None,
                    "feature": None if s is None else feats.name(s.fidx),
                    "threshold": None if s is None or feats.is_categorical(s.fidx) else float(s.threshold),
                    "category": None if s is None or not feats.is_categorical(s.fidx) else s.category,
                    "label": 1 if r.pos > r.n - r.pos else 0,
                    "n_rows": int(r.n),
                    "gain": None if s is None else float(s.gain),
                }
            )
            if s is not None:
                split_rows.append(nodes[-1])
        if not split_rows:
            break
        cur = route(cur, nodes_frame(cur.sparkSession, split_rows), feats).filter(F.col("node_id").isNotNull())
    return nodes


NODE_SCHEMA = (
    "tree_id int, node_id bigint, depth int, is_leaf boolean, feature string, threshold double, "
    "category string, label int, n_rows bigint, gain double"
)


def nodes_frame(spark, nodes: list[dict]) -> DataFrame:
    """The node table of fitted trees as a DataFrame."""
    cols = [c.split()[0] for c in NODE_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(n[c] for c in cols) for n in nodes], NODE_SCHEMA)


def route(rows: DataFrame, splits: DataFrame, feats: Features, stay: bool = False) -> DataFrame:
    """Move every row one level down: to ``2k`` when it passes the split of its node ``k``,
    else to ``2k + 1``. A row whose node has no split gets a null node, or keeps its node
    when ``stay`` is set.

    ``splits`` is a node table (at most one row per tree node, so its size is bounded by the
    tree sizes and it is broadcast). The split feature is picked from an array of the
    feature columns by index, so the expression stays small however many nodes there are.
    """
    num_names = F.array(*[F.lit(n) for n in feats.numeric]) if feats.numeric else F.array().cast("array<string>")
    cat_names = F.array(*[F.lit(n) for n in feats.categorical]) if feats.categorical else F.array().cast("array<string>")
    s = splits.select(
        F.col("tree_id").alias("_t"), F.col("node_id").alias("_k"),
        F.array_position(num_names, F.col("feature")).cast("int").alias("_fn"),
        F.array_position(cat_names, F.col("feature")).cast("int").alias("_fc"),
        F.col("threshold").alias("_thr"), F.col("category").alias("_cat"),
    )
    j = rows.join(F.broadcast(s), (F.col("tree_id") == F.col("_t")) & (F.col("node_id") == F.col("_k")), "left")
    num = F.array(*[F.col(c).cast("double") for c in feats.numeric]) if feats.numeric else F.array().cast("array<double>")
    cat = F.array(*[F.col(c).cast("string") for c in feats.categorical]) if feats.categorical else F.array().cast("array<string>")
    passes = F.when(
        F.col("_fn") > 0, F.coalesce(F.get(num, F.col("_fn") - 1) <= F.col("_thr"), F.lit(False))
    ).otherwise(F.coalesce(F.get(cat, F.col("_fc") - 1) == F.col("_cat"), F.lit(False)))
    child = F.when(passes, F.col("node_id") * 2).otherwise(F.col("node_id") * 2 + 1)
    nxt = F.when(F.col("_k").isNull(), F.col("node_id") if stay else F.lit(None)).otherwise(child)
    return j.withColumn("node_id", nxt.cast("bigint")).drop("_t", "_k", "_fn", "_fc", "_thr", "_cat")


def predict_leaves(rows: DataFrame, nodes: DataFrame, feats: Features, max_depth: int, out: str = "prediction") -> DataFrame:
    """Label of the leaf each row reaches in the tree named by its ``tree_id``.

    Rows walk down one level per broadcast join with the node table; after ``max_depth``
    steps every row sits on a leaf, whose label is attached by one more broadcast join.
    """
    splits = nodes.filter(~F.col("is_leaf"))
    leaves = nodes.filter(F.col("is_leaf")).select(
        F.col("tree_id").alias("_t"), F.col("node_id").alias("_leaf"), F.col("label").cast("int").alias(out)
    )
    cur = rows.withColumn("node_id", F.lit(1).cast("bigint"))
    for _ in range(max_depth):
        cur = route(cur, splits, feats, stay=True)
    j = cur.join(F.broadcast(leaves), (F.col("tree_id") == F.col("_t")) & (F.col("node_id") == F.col("_leaf")))
    return j.drop("_t", "_leaf")


def predict_expr(nodes: list[dict], feats: Features, tree_id: int = 1) -> Column:
    """A column expression routing a row from the root of one tree to a leaf label."""
    by_id = {n["node_id"]: n for n in nodes if n["tree_id"] == tree_id}
    idx = {name: i + 1 for i, name in enumerate(feats.numeric + feats.categorical)}

    def build(k: int) -> Column:
        n = by_id[k]
        if n["is_leaf"]:
            return F.lit(n["label"])
        f = idx[n["feature"]]
        test = _test(feats, f, n["threshold"], n["category"])
        return F.when(test, build(2 * k)).otherwise(build(2 * k + 1))

    return build(1).cast("int")


# --------------------------------------------------------------------------- bootstrap and bagging


def bootstrap_samples(df: DataFrame, id_col: str, trees: int = 10, seed: int = 0) -> DataFrame:
    """For each tree ``1..trees``, ``n`` uniform draws with replacement over the ``n`` rows.

    Draw ``j`` of tree ``t`` picks row ``hash(seed, t, j) mod n`` of a dense row numbering;
    the draws are generated by ``spark.range`` and counted per row, so the result does not
    depend on partitioning. Output ``tree_id, {id_col}, weight`` for rows drawn at least
    once; per tree the weights sum to ``n``.
    """
    spark = df.sparkSession
    indexed = materialize(dense_index(df.select(id_col), id_col), "row_index")
    n = indexed.count()
    if n == 0:
        return spark.createDataFrame([], f"tree_id int, {id_col} bigint, weight bigint")
    draws = spark.range(0, n * trees).select(
        F.expr(f"id div {n}").cast("int").alias("t"), (F.col("id") % F.lit(n)).alias("j")
    )
    picked = draws.select(
        (F.col("t") + 1).alias("tree_id"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("t"), F.col("j")), F.lit(n)).alias("row_idx"),
    )
    hits = picked.groupBy("tree_id", "row_idx").agg(F.count(F.lit(1)).alias("_c"))
    joined = hits.join(indexed, "row_idx")
    return joined.groupBy("tree_id", id_col).agg(F.sum("_c").cast("bigint").alias("weight"))


def oob_vote(
    df: DataFrame,
    nodes: DataFrame,
    samples: DataFrame,
    feats: Features,
    id_col: str,
    label: str,
    trees: int,
    max_depth: int,
) -> DataFrame:
    """Majority vote of the trees whose sample holds no row with the same feature values.

    A row seen by every tree is voted on by all trees; ties go to the lowest label.
    Rows with equal features are folded into one, which knows how many of them have each label
    and, as bits, which trees have seen one of them. It is then routed through every tree.
    Output: ``accuracy, oob_error``.
    """
    fcols = list(feats.numeric + feats.categorical)
    words = [f"_seen{i}" for i in range((trees + 62) // 63)]
    bit = "cast((tree_id - 1) % 63 as int)"
    seen = samples.groupBy(id_col).agg(*[
        F.expr(f"bit_or(if((tree_id - 1) div 63 = {i}, shiftleft(1L, {bit}), 0L))").alias(w) for i, w in enumerate(words)
    ])
    rows = df.select(id_col, *fcols, F.col(label).alias("_y")).join(seen, id_col, "left").groupBy(*fcols).agg(
        F.count("*").alias("_m"), F.count_if(F.col("_y") != 0).alias("_m1"),
        *[F.coalesce(F.bit_or(w), F.lit(0)).alias(w) for w in words],
    )
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "distinct_rows")
    per_tree = rows.withColumn("tree_id", F.explode(F.sequence(F.lit(1), F.lit(trees))))
    voted = predict_leaves(per_tree, nodes, feats, max_depth, "_vote")
    word = f"get(array({', '.join(words)}), cast((tree_id - 1) div 63 as int))"
    voted = voted.withColumn("_oob", F.expr(f"(shiftright({word}, {bit}) & 1) = 0"))
    per_row = voted.groupBy("_row").agg(
        F.max("_m").alias("_m"), F.max("_m1").alias("_m1"),
        F.count_if("_oob").alias("_k"),
        F.count_if(F.col("_oob") & (F.col("_vote") != 0)).alias("_ones"),
        F.count(F.lit(1)).alias("_k_all"),
        F.count_if(F.col("_vote") != 0).alias("_ones_all"),
    )
    use_all = F.col("_k") == 0
    k = F.when(use_all, F.col("_k_all")).otherwise(F.col("_k"))
    ones = F.when(use_all, F.col("_ones_all")).otherwise(F.col("_ones"))
    correct = F.when(ones * 2 > k, F.col("_m1")).otherwise(F.col("_m") - F.col("_m1"))
    acc = per_row.agg((F.sum(correct) / F.sum("_m")).alias("accuracy"))
    return acc.select("accuracy", (F.lit(1.0) - F.col("accuracy")).alias("oob_error"))


def split_assignment(df: DataFrame, id_col: str, seed: int, train: float) -> Column:
    """'train' when the seeded hash of the id falls below ``train``, else 'test'."""
    return F.when(hash_uniform(seed, F.col(id_col)) < train, F.lit("train")).otherwise(F.lit("test"))
