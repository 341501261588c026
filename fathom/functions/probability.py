"""Distribution tails for p-values, evaluated on the JVM.

Spark ships Apache Commons Math, whose ``Beta.regularizedBeta`` gives the
regularized incomplete beta function I(x; a, b).  The F and Student t tails are
expressed through it:

- P(F(d1, d2) >= f) = I(d2 / (d2 + d1 f); d2 / 2, d1 / 2)
- P(|T(df)| >= |t|) = I(df / (df + t^2); df / 2, 1 / 2)

``try_reflect`` is non-deterministic for Catalyst, so these expressions must be
projected after an aggregate, never inside one.  They run on aggregated rows
(one per test or per group), so the cost does not grow with the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I(x; a, b); NULL when any argument is NULL."""
    value = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    ).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), value)


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F(d1, d2) >= f)."""
    x = d2 / (d2 + d1 * f)
    return F.when(f.isNotNull(), regularized_beta(x, d2 / 2.0, d1 / 2.0))


def t_two_sided(t: Column, df: Column) -> Column:
    """P(|T(df)| >= |t|)."""
    x = df / (df + t * t)
    return F.when(t.isNotNull(), regularized_beta(x, df / 2.0, F.lit(0.5)))


def t_upper_tail(t: Column, df: Column) -> Column:
    """P(T(df) >= t), one-sided."""
    half = t_two_sided(t, df) / 2.0
    return F.when(t.isNull(), F.lit(None).cast("double")).when(t >= 0, half).otherwise(1.0 - half)


def t_lower_tail(t: Column, df: Column) -> Column:
    """P(T(df) <= t), one-sided."""
    return F.when(t.isNotNull(), 1.0 - t_upper_tail(t, df))
