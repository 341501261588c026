"""Hypothesis tests and correlations as aggregates.

Each test reduces the table to a few moments per group in one shuffle on the
group key (with partial aggregation, so a hot group costs no more than any
other), then computes the statistic and its p-value on those small rows.
Undefined statistics (empty groups, zero variance, too few rows) are NULL and
never rejected.  NULL and NaN inputs are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions import probability as P
from fathom.functions.columns import clean_double
from fathom.operators.quantiles import grouped_quantiles
from fathom.operators.relational import running_totals
from fathom.operators.summaries import cross_products

ALPHA = 0.05

TEST_COLUMNS = "n bigint, statistic double, df1 int, df2 int, p_value double, reject boolean"


def _decide(p: Column, alpha: float) -> Column:
    return F.coalesce(p < F.lit(alpha), F.lit(False))


def anova_from_groups(per: DataFrame, alpha: float = ALPHA, k: int | None = None) -> DataFrame:
    """One-way ANOVA from per-group rows (n_i, mean_i, var_i with n_i - 1 divisor).

    ``k`` is the number of groups compared, if some of them may have no rows.
    The grand total (N, k, grand mean) is one small row read on the driver and
    put back as literals; the sums of squares are a second aggregate over the
    per-group rows.
    """
    per = per.checkpoint()  # a row per group, read twice
    tot = per.agg(F.sum("n_i").alias("N"), F.count(F.lit(1)).alias("k"),
                  (F.sum(F.col("n_i") * F.col("m_i")) / F.sum("n_i")).alias("M")).collect()[0]
    n_all, k, grand = int(tot["N"] or 0), int(k or tot["k"]), tot["M"]
    sums = per.agg(
        F.sum(F.col("n_i") * (F.col("m_i") - F.lit(grand if grand is not None else 0.0)) ** 2).alias("between"),
        F.sum((F.col("n_i") - 1) * F.coalesce(F.col("v_i"), F.lit(0.0))).alias("within"))
    df1, df2 = k - 1, n_all - k
    defined = F.lit(k >= 2 and df2 > 0 and tot["k"] == k) & (F.col("within") > 0)
    stat = F.when(defined, (F.col("between") / F.lit(float(max(df1, 1)))) / (F.col("within") / F.lit(float(max(df2, 1)))))
    out = sums.select(F.lit(n_all).cast("long").alias("n"), stat.alias("statistic"),
                      F.lit(df1).cast("int").alias("df1"), F.lit(df2).cast("int").alias("df2"))
    out = out.withColumn("p_value", P.f_upper_tail(F.col("statistic"), F.col("df1").cast("double"),
                                                   F.col("df2").cast("double")))
    return out.withColumn("reject", _decide(F.col("p_value"), alpha))


def anova_oneway(df: DataFrame, group: str, value: str, groups: Sequence | None = None,
                 alpha: float = ALPHA) -> DataFrame:
    """Test equal means of ``value`` across the groups present (or the listed ones)."""
    v = clean_double(df, value)
    rows = df.select(F.col(group).alias("g"), v.alias("x")).filter(F.col("g").isNotNull() & F.col("x").isNotNull())
    if groups is not None:
        rows = rows.filter(F.col("g").isin(list(groups)))
    per = rows.groupBy("g").agg(F.count("x").alias("n_i"), F.avg("x").alias("m_i"), F.var_samp("x").alias("v_i"))
    return anova_from_groups(per, alpha)


def levene(df: DataFrame, group: str, value: str, groups: Sequence | None = None,
           alpha: float = ALPHA) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test of equal variances.

    Exact group medians come from the distributed quantile operator; rows are
    joined back to their group's median and ANOVA runs on |x - median|.
    """
    v = clean_double(df, value)
    rows = df.select(F.col(group).alias("g"), v.alias("x")).filter(F.col("g").isNotNull() & F.col("x").isNotNull())
    if groups is not None:
        rows = rows.filter(F.col("g").isin(list(groups)))
    med = grouped_quantiles(rows, ["g"], "x", [0.5], ["med"]).select("g", "med")
    z = rows.join(med, "g").select("g", F.abs(F.col("x") - F.col("med")).alias("z"))
    per = z.groupBy("g").agg(F.count("z").alias("n_i"), F.avg("z").alias("m_i"), F.var_samp("z").alias("v_i"))
    return anova_from_groups(per, alpha, len(set(groups)) if groups is not None else None)


def group_ttest(df: DataFrame, segment: Column, value: str, alternative: str = "greater",
                alpha: float = ALPHA) -> DataFrame:
    """One-sample t-test of every segment's mean against the overall mean of all rows.

    Rows with a NULL segment count toward the overall mean but form no segment
    only if the caller keeps them; callers filter first.  Output: segment, n,
    mean, overall_mean, t, df, p_value, reject.
    """
    v = clean_double(df, value)
    rows = df.select(segment.alias("segment"), v.alias("x")).filter(F.col("x").isNotNull())
    overall = rows.agg(F.avg("x")).collect()[0][0]
    per = (rows.filter(F.col("segment").isNotNull()).groupBy("segment")
           .agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("s"))
           .withColumn("overall_mean", F.lit(overall).cast("double")))
    defined = (F.col("n") > 1) & (F.col("s") > 0)
    t = F.when(defined, (F.col("mean") - F.col("overall_mean")) / (F.col("s") / F.sqrt(F.col("n"))))
    dof = (F.col("n") - 1).cast("long")
    out = per.select("segment", "n", "mean", "overall_mean", t.alias("t"), dof.alias("df"))
    dfd = F.col("df").cast("double")
    if alternative == "greater":
        p = P.t_upper_tail(F.col("t"), dfd)
    elif alternative == "less":
        p = P.t_lower_tail(F.col("t"), dfd)
    elif alternative == "two-sided":
        p = P.t_two_sided(F.col("t"), dfd)
    else:
        raise ValueError(f"alternative must be greater, less or two-sided, not {alternative}")
    out = out.withColumn("p_value", p)
    return out.withColumn("reject", _decide(F.col("p_value"), alpha))


def average_ranks(df: DataFrame, column: str) -> DataFrame:
    """Average rank (1-based, ties share the mean of their ranks) of each distinct value.

    Output: ``column``, ``c`` (rows with the value) and ``rank``.  Values are
    counted (combined map-side, so a hot value is one row), then a globally
    sorted running count gives each value's last rank; no task holds more
    than one sort partition of the distinct values.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("c"))
    ranked = running_totals(counts, [F.col(column).asc()], "c", "_upto")
    rank = F.col("_upto") - F.col("c") + (F.col("c") + 1) / 2.0
    return ranked.select(column, "c", rank.alias("rank"))


def spearman(df: DataFrame, x: str, y: str, alpha: float = ALPHA) -> DataFrame:
    """Spearman rank correlation with a two-sided t-based p-value.

    Rows missing either value are dropped.  Identical (x, y) pairs are counted
    once with a weight, the two rank tables are joined onto the distinct
    pairs, and Pearson's r of the ranks is computed from centred ranks (the
    mean rank is exactly (n + 1) / 2).
    """
    rows = df.select(clean_double(df, x).alias("x"), clean_double(df, y).alias("y")).dropna()
    pairs = rows.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))
    rx = average_ranks(rows, "x").select("x", F.col("rank").alias("rx"))
    ry = average_ranks(rows, "y").select("y", F.col("rank").alias("ry"))
    ranked = pairs.join(rx, "x").join(ry, "y")
    # Centred before they are multiplied, so that large ranks lose no digits.
    mean = (rows.count() + 1) / 2.0
    u, v = F.col("rx") - F.lit(mean), F.col("ry") - F.lit(mean)
    agg = ranked.agg(F.sum("w").alias("n"), F.sum(F.col("w") * u * u).alias("xx"), F.sum(F.col("w") * v * v).alias("yy"),
                     F.sum(F.col("w") * u * v).alias("xy"), (F.min("rx") < F.max("rx")).alias("x_varies"),
                     (F.min("ry") < F.max("ry")).alias("y_varies"))
    cxx, cyy, cxy = F.col("xx"), F.col("yy"), F.col("xy")
    defined = (F.col("n") >= 3) & F.col("x_varies") & F.col("y_varies")
    rho = F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cxy / F.sqrt(cxx * cyy))))
    out = agg.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), rho.alias("statistic"))
    dof = (F.col("n") - 2).cast("double")
    t = F.col("statistic") * F.sqrt(dof / (1 - F.col("statistic") ** 2))
    p = (F.when(F.col("statistic").isNull(), F.lit(None).cast("double"))
         .when(F.abs(F.col("statistic")) == 1.0, F.lit(0.0))
         .otherwise(P.t_two_sided(t, dof)))
    out = out.select("n", "statistic", (F.col("n") - 2).cast("int").alias("df1"),
                     F.lit(None).cast("int").alias("df2"), p.alias("p_value"))
    return out.withColumn("reject", _decide(F.col("p_value"), alpha))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for each pair (col_a, col_b), col_b earlier in ``columns``.

    Each task adds up the sums of all pairs and returns a row for each pair.  A
    column absent from ``df`` counts as all NULL.  r is NULL when n < 2 or
    either column is constant on the pair's rows.
    """
    columns = list(columns)
    sums = cross_products(df, columns)
    data = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns[:i]):
            scale = math.sqrt(sums.spread[i, j]) * math.sqrt(sums.spread[j, i])
            r = float(np.clip(sums.both[i, j] / scale, -1, 1)) if sums.n[i, j] >= 2 and scale > 0 else None
            data.append((a, b, int(sums.n[i, j]), r))
    return df.sparkSession.createDataFrame(data, "col_a string, col_b string, n bigint, r double")
