"""Relational operators: joins, co-occurrence pairs, grouped measures and top-k reports.

Every top-k report sorts on its measure and then on enough key columns to make the cut
deterministic; Spark plans ``orderBy(...).limit(k)`` as a partial top-k per partition
followed by a final merge of ``k`` rows per partition, so no task sees more than that.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in the given order."""
    return df.orderBy(*order).limit(k)


def project_cast(df: DataFrame, mapping: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Select, rename and convert columns: ``{new_name: (source_column, spark_type)}``.

    Values that do not convert become null instead of failing the job.
    """
    return df.select([F.col(src).try_cast(typ).alias(new) for new, (src, typ) in mapping.items()])


def filter_thresholds(df: DataFrame, conditions: Iterable[Column]) -> DataFrame:
    """Rows that meet every condition; a null comparison fails the row."""
    cond = None
    for c in conditions:
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def filter_exclude_ranges(df: DataFrame, col: str, ranges: Iterable[tuple[str, str]]) -> DataFrame:
    """Drop rows whose ``col`` lies inside any inclusive ``(low, high)`` range.

    Comparison is binary (code point) order, so case and blanks are significant.
    """
    inside = None
    for lo, hi in ranges:
        c = F.col(col).between(F.lit(lo), F.lit(hi))
        inside = c if inside is None else inside | c
    if inside is None:
        return df
    return df.filter(~F.coalesce(inside, F.lit(False)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls compare equal."""
    return df.distinct()


def join_members_items(
    members: DataFrame, items: DataFrame, member_item: str = "movie_id", item_key: str = "id"
) -> DataFrame:
    """Inner equi-join of member rows (credits) to their items (movies)."""
    return members.join(items, members[member_item] == items[item_key], "inner")


def cooccurrence_pairs(
    members: DataFrame, item: str = "movie_id", member: str = "cast_id", name: str = "cast_name"
) -> DataFrame:
    """Every two member rows of one item with ``a.name < b.name`` (binary order).

    Null names never pair, namesakes never pair and repeated rows multiply their pairs.
    Output: ``item, member_id1, name1, member_id2, name2``.
    """
    base = members.select(item, member, name).filter(F.col(name).isNotNull())
    a = base.select(F.col(item).alias("_item"), F.col(member).alias("id1"), F.col(name).alias("name1"))
    b = base.select(F.col(item).alias("_item_b"), F.col(member).alias("id2"), F.col(name).alias("name2"))
    pairs = a.join(b, (F.col("_item") == F.col("_item_b")) & (F.col("name1") < F.col("name2")), "inner")
    return pairs.select(F.col("_item").alias(item), "id1", "name1", "id2", "name2")


def possible_partners(
    credits: DataFrame, min_count: int, item: str = "movie_id", member: str = "cast_id", weight: str = "_w"
) -> DataFrame:
    """Credits of members who may share ``min_count`` items with somebody, repeated credits multiplying.

    In one item, a pair counts at most the member's credits times the most credits that any member
    has there. Members whose sum of these bounds is too small are in no pair that counts.
    """
    own = credits.groupBy(item, member).agg(F.sum(weight).alias("_own"))
    most = own.groupBy(F.col(item).alias("_item")).agg(F.max("_own").alias("_most"))
    bound = own.join(most, own[item] == F.col("_item")).groupBy(F.col(member).alias("_member"))
    enough = bound.agg(F.sum(F.col("_own") * F.col("_most")).alias("_bound")).where(F.col("_bound") >= min_count)
    return credits.join(enough, credits[member].eqNullSafe(F.col("_member")), "left_semi")


def good_collaboration(
    members: DataFrame,
    items: DataFrame,
    min_count: int = 3,
    min_avg: float = 40.0,
    item: str = "movie_id",
    member: str = "cast_id",
    name: str = "cast_name",
    item_key: str = "id",
    score: str = "score",
) -> DataFrame:
    """Member pairs (ordered by name) sharing at least ``min_count`` items with a mean score
    of at least ``min_avg``.

    Repeated credit rows are first folded into a multiplicity, so the self-join pairs
    distinct credits and a pair's weight is the product of the two multiplicities; the
    result equals pairing every raw row. Members who cannot share enough items with anybody are
    left out first, so a huge cast of people with few credits makes no pairs. Scores are attached
    before the self-join, and both sides of it read the same scored credits.
    Output: ``cast_member_id1, cast_member_id2, movie_count, average_movie_score``.
    """
    credits = (
        members.filter(F.col(name).isNotNull())
        .groupBy(item, member, name)
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    scored = credits.join(
        items.select(F.col(item_key).alias(item), F.col(score).alias("_score")), item, "inner"
    )
    # Read from a written table, both sides of the self-join are plain shuffles, whose large
    # partitions (a movie with very many credits) adaptive execution can split.
    scored = materialize(scored, "scored_credits")
    scored = materialize(possible_partners(scored, min_count, item, member), "partners")
    a, b = scored.alias("a"), scored.alias("b")
    pairs = a.join(b, (F.col(f"a.{item}") == F.col(f"b.{item}")) & (F.col(f"a.{name}") < F.col(f"b.{name}")), "inner")
    pairs = pairs.select(
        F.col(f"a.{member}").alias("id1"), F.col("a._w").alias("w1"), F.col(f"b.{member}").alias("id2"),
        F.col("b._w").alias("w2"), F.col("a._score").alias("_score"),
    )
    w = F.col("w1") * F.col("w2")
    grouped = pairs.groupBy(F.col("id1").alias("cast_member_id1"), F.col("id2").alias("cast_member_id2")).agg(
        F.sum(w).alias("movie_count"),
        F.sum(w * F.col("_score")).alias("_score_sum"),
        F.sum(F.when(F.col("_score").isNotNull(), w)).alias("_score_n"),
    )
    avg = F.try_divide(F.col("_score_sum").cast("double"), F.col("_score_n").cast("double"))
    return (
        grouped.select("cast_member_id1", "cast_member_id2", "movie_count", avg.alias("average_movie_score"))
        .filter((F.col("movie_count") >= min_count) & (F.col("average_movie_score") >= min_avg))
    )


def stack_endpoints(pairs: DataFrame, left: str, right: str, value: str, out: str = "cast_id") -> DataFrame:
    """Both ends of every pair as rows ``(out, value)``; a union that keeps duplicates.

    Uses one scan: each pair row is expanded into its two endpoint rows.
    """
    return pairs.select(
        F.inline(
            F.array(
                F.struct(F.col(left).alias(out), F.col(value).alias(value)),
                F.struct(F.col(right).alias(out), F.col(value).alias(value)),
            )
        )
    )


def best_collaborators(
    endpoints: DataFrame,
    members: DataFrame,
    k: int = 5,
    member: str = "cast_id",
    name: str = "cast_name",
    value: str = "average_movie_score",
) -> DataFrame:
    """Members with the highest mean pair score, listed under every name they carry."""
    scores = endpoints.groupBy(member).agg(F.avg(value).alias("collaboration_score"))
    names = members.select(member, name).distinct()
    named = scores.join(names, member, "inner").select(member, name, "collaboration_score")
    return top_k(
        named,
        [F.desc("collaboration_score"), F.asc_nulls_first(name), F.asc(member)],
        k,
    )


def proportion(df: DataFrame, predicate: Column, out: str = "prop") -> DataFrame:
    """Share of all rows that satisfy ``predicate`` (null counts as false); null when empty."""
    return df.agg(
        F.try_divide(
            F.count_if(F.coalesce(predicate, F.lit(False))).cast("double"), F.count(F.lit(1)).cast("double")
        ).alias(out)
    )


def column_summary(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Row count and non-null count, mean, minimum and maximum of each column, in one pass.

    Output: ``column_name, row_count, value_count, mean_value, min_value, max_value`` with
    ``column_name = f"{label}.{col}"``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"_n_{c}"),
            F.avg(x).alias(f"_mean_{c}"),
            F.min(x).alias(f"_min_{c}"),
            F.max(x).alias(f"_max_{c}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f"{label}.{c}").alias("column_name"),
                F.col("_rows").alias("row_count"),
                F.col(f"_n_{c}").alias("value_count"),
                F.col(f"_mean_{c}").alias("mean_value"),
                F.col(f"_min_{c}").alias("min_value"),
                F.col(f"_max_{c}").alias("max_value"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(rows))


def below_mean_flag(df: DataFrame, col: str, keep: Sequence[str], out: str = "below_mean") -> DataFrame:
    """1 where ``col`` is strictly below the table mean of ``col``, else 0; null stays null.

    The comparison ``x < sum / n`` is done exactly as ``x * n < sum`` on integers, with the
    sum and count computed by one aggregate and attached as literals.
    """
    total, n = df.agg(F.sum(col), F.count(col)).first()
    if n == 0:
        flag = F.lit(None).cast("int")
    else:
        flag = F.when(F.col(col).isNull(), F.lit(None)).when(
            F.col(col).cast("decimal(38,0)") * F.lit(n) < F.lit(total).cast("decimal(38,0)"), F.lit(1)
        ).otherwise(F.lit(0))
    return df.select(*keep, flag.cast("int").alias(out))


def first_minimum(df: DataFrame, col: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The first row (by ``order``) among those holding the smallest non-null ``col``."""
    return top_k(df.filter(F.col(col).isNotNull()).select(*keep), [F.asc(col)] + [F.asc(o) for o in order], 1)


def top_members_by_count(
    members: DataFrame, k: int = 5, member: str = "cast_id", name: str = "cast_name"
) -> DataFrame:
    """Members with the most rows; name is the smallest non-null spelling."""
    counts = members.groupBy(member).agg(F.min(name).alias(name), F.count(F.lit(1)).alias("movie_count"))
    return top_k(counts, [F.desc("movie_count"), F.asc_nulls_first(name), F.asc(member)], k).select(
        member, name, "movie_count"
    )


def top_members_by_average(
    members: DataFrame,
    items: DataFrame,
    min_score: int = 50,
    min_count: int = 3,
    k: int = 10,
    member: str = "cast_id",
    name: str = "cast_name",
    item: str = "movie_id",
    item_key: str = "id",
    score: str = "score",
) -> DataFrame:
    """Members with the best mean item score over items scoring at least ``min_score``,
    among members with at least ``min_count`` such rows."""
    good = items.filter(F.col(score) >= min_score).select(F.col(item_key).alias(item), score)
    joined = members.select(item, member, name).join(good, item, "inner")
    per = joined.groupBy(member).agg(
        F.count(F.lit(1)).alias("castcount"),
        F.avg(score).alias("average_score"),
        F.min(name).alias(name),
    )
    per = per.filter(F.col("castcount") >= min_count)
    return top_k(per, [F.desc("average_score"), F.asc_nulls_first(name), F.asc(member)], k).select(
        member, name, "average_score"
    )


def outer_merge(left: DataFrame, right: DataFrame, key: str, fill: int | float = 0) -> DataFrame:
    """Full outer join on ``key`` with the key merged and missing measures set to ``fill``."""
    merged = left.join(right, key, "full")
    measures = [c for c in merged.columns if c != key]
    return merged.na.fill(fill, measures)


def lookup_enrich(facts: DataFrame, dims: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Attach ``cols`` of the lookup row with the same ``key`` to each fact row.

    Facts are never dropped or duplicated: a key with no lookup row, or with several,
    gets nulls. The lookup is reduced to one row per key before the join, so the
    join's build side is at most one row per key; whether it is broadcast is left to
    adaptive execution, which measures its real size.
    """
    one = dims.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in cols]
    )
    one = one.select(key, *[F.when(F.col("_n") == 1, F.col(c)).alias(c) for c in cols])
    return facts.join(one, key, "left")


def grouped_measures(df: DataFrame, key: str, measures: Sequence[str], extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Sum of each measure per key, as long rows ``(key, measure, measure_order, value)``.

    ``measure_order`` is the 1-based position in ``measures``. ``extra`` adds grouped
    columns (for example the smallest category of the key).
    """
    extra = dict(extra or {})
    wide = df.groupBy(key).agg(
        *[F.sum(m).cast("double").alias(m) for m in measures], *[c.alias(n) for n, c in extra.items()]
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"), F.lit(i + 1).alias("measure_order"), F.col(m).alias("value")
            )
            for i, m in enumerate(measures)
        ]
    )
    return wide.select(*extra.keys(), key, F.inline(cells))


def first_n_per_group(df: DataFrame, key: str, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows of each group in the given order."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def top_ratio_of_sums(
    df: DataFrame,
    key: str,
    num: str,
    den: str,
    min_num: int,
    min_den: int,
    k: int,
    out: str = "ratio",
) -> DataFrame:
    """Keys with the largest ``sum(num) / sum(den)`` over rows meeting both thresholds."""
    kept = df.filter((F.col(num) >= min_num) & (F.col(den) >= min_den))
    sums = kept.groupBy(key).agg(F.sum(num).alias("_num"), F.sum(den).alias("_den"))
    ratio = F.try_divide(F.col("_num").cast("double"), F.col("_den").cast("double")).alias(out)
    return top_k(sums.select(key, ratio), [F.desc_nulls_last(out), F.asc(key)], k)
