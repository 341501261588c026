"""Exact, linearly interpolated quantiles that stay distributed.

The p quantile of n sorted values interpolates between the order statistics at
0-based positions floor((n-1)p) and the next one.  Spark's exact ``percentile``
aggregate keeps every distinct value of a group in one task, which fails for a
hot group at scale.  Whole columns are counted in narrowing bins instead (see
``summaries``).  Groups work as follows:

1. One aggregate gives, per group, the count and ``percentile_approx`` values
   at p - d and p + d (d a few times the sketch's rank error).  The sketch is
   mergeable, so partial aggregation makes this skew-safe.  The two values
   bracket the wanted order statistics.
2. Rows inside a bracket are counted per distinct value, and a running sum over
   the (few) distinct values inside the bracket, plus the count below it, gives
   each value's exact rank range.  The order statistics are read off exactly.

Each bracket holds about 2d of a group's rows, so the exact step handles a tiny
share of the data.  Brackets are checked; a violated bracket widens to the full
range, so the result is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.columns import clean_double
from fathom.operators.summaries import BINS, summarise

# Sketches can be coarse: brackets of large groups are narrowed anyway.
GROUPED_ACCURACY = 1_000
# Most rows a grouped bracket may hold before it is narrowed.
BRACKET_ROWS = 1_000_000


def global_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], bins: int = BINS) -> dict:
    """Exact quantiles of each column over its non-missing values.

    Returns ``{(column, p): value}`` with ``None`` for a column without values,
    and ``{column: n}`` under the key ``"_n"``.
    """
    found = summarise(df, columns, probs, moments=False, bins=bins)
    return {"_n": {c: s.n for c, s in found.items()}} | {(c, p): q for c, s in found.items() for p, q in s.quantiles.items()}


def quantiles_of(df: DataFrame, column: str, probs: Sequence[float], **kw) -> list:
    res = global_quantiles(df, [column], probs, **kw)
    return [res[(column, p)] for p in probs]


def grouped_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str] | None = None, accuracy: int = GROUPED_ACCURACY,
                      bracket_rows: int = BRACKET_ROWS) -> DataFrame:
    """Exact quantiles of ``value`` per group, as one row per group.

    Output: the group columns, ``n`` (non-missing values) and one column per
    probability (named by ``names``).  Groups without values, and rows whose
    group key is NULL, are absent.

    Brackets of groups larger than ``bracket_rows`` are narrowed first: a
    histogram of BINS equal-width bins inside each such bracket (a small
    aggregate, combined map-side) locates the bins holding the wanted ranks,
    and the bracket shrinks to those bins' actual values.  Rounds repeat until
    every bracket holds at most ``bracket_rows`` rows, so the exact ranking
    step never sorts more than that many values for one quantile.
    """
    groups = list(groups)
    probs = list(probs)
    names = list(names or [f"q{j}" for j in range(len(probs))])
    d = 5.0 / accuracy
    keep = F.col("_v").isNotNull()
    for g in groups:
        keep = keep & F.col(g).isNotNull()
    base = df.select(*groups, clean_double(df, value).alias("_v")).filter(keep)
    bprobs = []
    for p in probs:
        bprobs += [max(0.0, p - d), min(1.0, p + d)]
    stats = base.groupBy(*groups).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_mn"), F.max("_v").alias("_mx"),
        F.percentile_approx("_v", bprobs, accuracy).alias("_ap")).checkpoint()
    # One small row per group, read by several steps below: computed once.

    def targets(widen: bool) -> DataFrame:
        items = []
        for j, p in enumerate(probs):
            pos = (F.col("_n") - 1) * F.lit(p)
            k0 = F.floor(pos).cast("long")
            k1 = F.least(k0 + 1, F.col("_n") - 1)
            lo = F.col("_mn") if (widen or p - d <= 0) else F.col("_ap")[2 * j]
            hi = F.col("_mx") if (widen or p + d >= 1) else F.col("_ap")[2 * j + 1]
            items.append(F.struct(F.lit(j).alias("j"), k0.alias("k0"), k1.alias("k1"),
                                  (pos - k0).alias("frac"), lo.alias("lo"), hi.alias("hi")))
        return stats.select(*groups, "_n", F.explode(F.array(*items)).alias("t")).select(
            *groups, "_n", "t.*")

    def solve(tg: DataFrame) -> DataFrame:
        # One pass: rows below a bracket count under a NULL value (sorted first),
        # rows inside it under their own value; rows above it are dropped.  The
        # running count over a group's few entries then gives each value's ranks.
        joined = base.join(tg, groups).filter(F.col("_v") <= F.col("hi"))
        key = groups + ["j", "k0", "k1", "frac"]
        tagged = joined.select(*key, F.when(F.col("_v") >= F.col("lo"), F.col("_v")).alias("_v"))
        counted = tagged.groupBy(*key, "_v").agg(F.count(F.lit(1)).alias("c"))
        w = (Window.partitionBy(*groups, "j").orderBy(F.col("_v").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, 0))
        ranked = counted.withColumn("cum", F.sum("c").over(w)).filter(F.col("_v").isNotNull())
        start = F.col("cum") - F.col("c")
        end = F.col("cum") - 1
        picked = ranked.groupBy(*groups, "j").agg(
            F.max(F.when((F.col("k0") >= start) & (F.col("k0") <= end), F.col("_v"))).alias("v0"),
            F.max(F.when((F.col("k1") >= start) & (F.col("k1") <= end), F.col("_v"))).alias("v1"),
            F.first("frac").alias("frac"))
        return picked

    def narrow(tg: DataFrame) -> DataFrame:
        if (stats.agg(F.max("_n")).collect()[0][0] or 0) <= bracket_rows:
            return tg
        key = groups + ["j"]
        tg = tg.withColumn("_open", F.col("_n") > bracket_rows)
        while True:
            todo = tg.filter("_open")
            joined = base.join(todo, groups).filter(F.col("_v") <= F.col("hi"))
            width = F.col("hi") - F.col("lo")
            finite = (width > 0) & ~F.isnan(width) & (width < F.lit(float("inf")))
            binned = (F.when(F.col("_v") < F.col("lo"), F.lit(-1))
                      .when(finite, F.least(F.floor((F.col("_v") - F.col("lo")) / width * BINS), F.lit(BINS - 1)))
                      .otherwise(F.lit(0)).cast("int"))
            hist = joined.groupBy(*key, "k0", "k1", "lo", "hi", binned.alias("_b")).agg(
                F.count(F.lit(1)).alias("c"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax"))
            # At most BINS + 1 rows per bracket: the running count stays small.
            w = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
            hist = hist.withColumn("cum", F.sum("c").over(w))
            start, end, inb = F.col("cum") - F.col("c"), F.col("cum") - 1, F.col("_b") >= 0
            # A rank at the end (start) of its bin is that bin's largest (smallest) value.
            lo_at = F.when(F.col("k0") == end, F.col("bmax")).otherwise(F.col("bmin"))
            hi_at = F.when(F.col("k1") == start, F.col("bmin")).otherwise(F.col("bmax"))
            per = hist.groupBy(*key, "lo", "hi").agg(
                F.sum(F.when(inb, F.col("c"))).alias("inside"),
                F.max(F.when(inb & (F.col("k0") >= start) & (F.col("k0") <= end), lo_at)).alias("nlo"),
                F.max(F.when(inb & (F.col("k1") >= start) & (F.col("k1") <= end), hi_at)).alias("nhi"))
            shrink = ((F.col("inside") > bracket_rows) & F.col("nlo").isNotNull() & F.col("nhi").isNotNull()
                      & ((F.col("nlo") != F.col("lo")) | (F.col("nhi") != F.col("hi"))))
            updates = per.filter(shrink).select(*key, "nlo", "nhi").checkpoint()
            if updates.limit(1).count() == 0:
                break
            tg = (tg.join(updates, key, "left")
                  .withColumn("_open", F.col("nlo").isNotNull())
                  .withColumn("lo", F.coalesce(F.col("nlo"), F.col("lo")))
                  .withColumn("hi", F.coalesce(F.col("nhi"), F.col("hi")))
                  .drop("nlo", "nhi")).checkpoint()
        return tg.drop("_open")

    def finish(picked: DataFrame) -> DataFrame:
        val = F.when((F.col("frac") == 0) | (F.col("v0") == F.col("v1")), F.col("v0")).otherwise(
            F.col("v0") + (F.col("v1") - F.col("v0")) * F.col("frac"))
        return picked.select(*groups, "j", val.alias("q"), (F.col("v0").isNotNull() & F.col("v1").isNotNull()).alias("ok"))

    first = finish(solve(narrow(targets(False)))).checkpoint()
    failed = first.filter(~F.col("ok"))
    if failed.limit(1).count() > 0:
        bad_groups = failed.select(*groups).distinct()
        redo = finish(solve(narrow(targets(True).join(bad_groups, groups, "left_semi"))))
        first = first.filter(F.col("ok")).unionByName(redo)
    wide = first.groupBy(*groups).agg(*[F.max(F.when(F.col("j") == j, F.col("q"))).alias(nm)
                                        for j, nm in enumerate(names)])
    counts = stats.select(*groups, F.col("_n").alias("n"))
    return counts.join(wide, groups).select(*groups, "n", *names)
