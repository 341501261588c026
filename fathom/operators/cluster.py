"""Euclidean k-means: fit, assign, elbow sweeps and comparisons.

Fitting works on the distinct feature vectors weighted by how many rows share
them.  Weighted k-means over distinct points has exactly the centres and
inertia of plain k-means over the rows, and rounded measurements repeat a
lot, so each iteration scans far less data.  The weighted points stay a
distributed (persisted) DataFrame.

Seeded restarts and whole elbow sweeps run together: k-means++ seeding takes
one aggregate per seeding step for every (k, seed) configuration, and each
Lloyd iteration is one aggregate over the points for all configurations
still moving.  Inside each task the distances are computed with NumPy over
Arrow batches of points, and only per-cluster partial sums leave the task.
Iterations stop at a fixed point, where every centre is the mean of the rows
nearest to it.  The best restart (lowest inertia) wins.
Clusters are renumbered by sorting the centres.  Only centres and sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class KMeansFit:
    features: list[str]
    centres: list[list[float]]
    inertia: float
    sizes: list[int]
    seed: int | None = None


def drop_incomplete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with every feature present (not NULL, not NaN)."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.filter(cond)


def weighted_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct feature vectors (as doubles) with their row counts in ``_w``."""
    cols = [F.col(c).cast("double").alias(c) for c in features]
    return df.select(*cols).groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("_w"))


POINTS_PER_PARTITION = 100_000
#: Distances from points to centres that are worth a task of their own.
DISTANCES_PER_TASK = 10_000_000


def prepared_points(df: DataFrame, features: Sequence[str], centres: int = 1) -> DataFrame:
    """Weighted distinct points, persisted, in partitions of at most about 100k points.

    Every fitting step scans these points, so they are kept, and sized so
    that each task has real work rather than per-task overhead. Where few
    points meet many ``centres`` (those of all fits together), they are spread
    over all cores.
    """
    points = weighted_points(drop_incomplete(df, features), features)
    n = points.count()
    busy = min(df.sparkSession.sparkContext.defaultParallelism, -(-n * centres // DISTANCES_PER_TASK))
    parts = max(1, busy, -(-n // POINTS_PER_PARTITION))
    return points.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)


def _distance2(features: Sequence[str], centre: Sequence[float]) -> Column:
    d = F.lit(0.0)
    for c, v in zip(features, centre):
        d = d + (F.col(c) - F.lit(float(v))) ** 2
    return d


def nearest(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """struct(d2, cluster) of the nearest centre; ties go to the lower number."""
    cands = [F.struct(_distance2(features, ctr).alias("d2"), F.lit(i).alias("cluster"))
             for i, ctr in enumerate(centres)]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def assign(df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]],
           name: str = "cluster", distance: str | None = None) -> DataFrame:
    """Add the nearest centre's number (and optionally the squared distance)."""
    near = nearest(features, centres)
    out = df.withColumn("_near", near).withColumn(name, F.col("_near.cluster"))
    if distance:
        out = out.withColumn(distance, F.col("_near.d2"))
    return out.drop("_near")


def order_centres(fit: KMeansFit, key) -> KMeansFit:
    """Renumber clusters by sorting centres with ``key`` (a function of a centre)."""
    idx = sorted(range(len(fit.centres)), key=lambda i: key(fit.centres[i]))
    return KMeansFit(fit.features, [fit.centres[i] for i in idx], fit.inertia, [fit.sizes[i] for i in idx], fit.seed)


_MASK64 = (1 << 64) - 1


def _mix64(x):
    """splitmix64 finaliser on a uint64 NumPy array (wrapping arithmetic)."""
    import numpy as np
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _point_uniform(X, *salt):
    """A deterministic uniform number in (0, 1) per point row and salt.

    It depends only on the point's coordinates and the salt, never on
    partitioning or row order.
    """
    import numpy as np
    h = np.full(X.shape[0], np.uint64(0x9E3779B97F4A7C15))
    with np.errstate(over="ignore"):
        for j in range(X.shape[1]):
            h = _mix64(h ^ np.ascontiguousarray(X[:, j]).view(np.uint64))
        for v in salt:
            h = _mix64(h ^ np.uint64(int(v) & _MASK64))
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _nearest_np(X, centres):
    """Labels (ties to the lower number) and squared distances to the nearest centre."""
    import numpy as np
    d2 = np.zeros((X.shape[0], centres.shape[0]))
    for j in range(X.shape[1]):
        d2 += (X[:, j:j + 1] - centres[None, :, j]) ** 2
    lab = d2.argmin(axis=1)
    return lab, d2[np.arange(X.shape[0]), lab]


_SEED_SCHEMA = "cfg int, key double, p array<double>"


def _plusplus_init(points: DataFrame, features: list[str], configs: list[tuple[int, int]]) -> list[list[list[float]]]:
    """k-means++ seeding for every configuration at once.

    Step s picks each configuration's next centre with probability proportional
    to weight times squared distance to its nearest chosen centre, by an
    exponential race: the point with the smallest -ln(u) / (w d2) wins.  Each
    task finds its own winner per configuration with NumPy; one small
    aggregate per step picks the overall winners for all configurations.
    """
    import numpy as np
    import pandas as pd

    centres: list[list[list[float]]] = [[] for _ in configs]
    feats = list(features)
    for step in range(max(k for k, _ in configs)):
        who = [i for i, (k, _) in enumerate(configs) if step < k]
        current = {i: np.array(centres[i]) for i in who if centres[i]}
        seeds = {i: configs[i][1] for i in who}

        def race(batches, who=who, current=current, seeds=seeds, step=step):
            for pdf in batches:
                if pdf.empty:
                    continue
                X = pdf[feats].to_numpy(dtype=np.float64)
                w = pdf["_w"].to_numpy(dtype=np.float64)
                out = []
                for i in who:
                    d2 = np.ones(len(X)) if i not in current else _nearest_np(X, current[i])[1]
                    u = _point_uniform(X, seeds[i], step, i)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, -np.log(u) / (w * d2), np.inf)
                    b = int(key.argmin())
                    if np.isfinite(key[b]):
                        out.append((i, float(key[b]), X[b].tolist()))
                yield pd.DataFrame(out, columns=["cfg", "key", "p"])

        rows = (points.mapInPandas(race, _SEED_SCHEMA)
                .groupBy("cfg").agg(F.min_by("p", "key").alias("pick")).collect())
        picks = {r["cfg"]: r["pick"] for r in rows}
        for i in who:
            pick = picks.get(i)
            if pick is None:
                # Fewer distinct points than k: repeat the last centre.
                pick = centres[i][-1]
            centres[i].append([float(v) for v in pick])
    return centres


def _sums_schema(features: Sequence[str]) -> str:
    return "cfg int, cl int, w double, cost double, " + ", ".join(f"s{j} double" for j in range(len(features)))


def batched_lloyd(points: DataFrame, features: list[str], starts: list[list[list[float]]],
                  tol: float = 1e-12) -> list[tuple[list[list[float]], float, list[int]]]:
    """Lloyd iterations of many configurations, one aggregate per iteration for all.

    Each task assigns its points in every active configuration with NumPy and
    emits partial sums per (configuration, cluster); Spark adds them up.  A
    configuration stops when no centre moves (a fixed point); an empty cluster
    keeps its centre.  Returns (centres, inertia, sizes) per configuration,
    evaluated at the final centres.
    """
    import numpy as np
    import pandas as pd

    centres = [[list(map(float, c)) for c in cs] for cs in starts]
    active = list(range(len(centres)))
    feats = list(features)
    d = len(feats)

    def evaluate(which: list[int]) -> dict:
        sets = {i: np.array(centres[i]) for i in which}

        def sums(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                X = pdf[feats].to_numpy(dtype=np.float64)
                w = pdf["_w"].to_numpy(dtype=np.float64)
                out = [np.zeros((0, 4 + d))]
                for i, cs in sets.items():
                    k = cs.shape[0]
                    lab, dmin = _nearest_np(X, cs)
                    W = np.bincount(lab, weights=w, minlength=k)
                    cost = np.bincount(lab, weights=w * dmin, minlength=k)
                    S = [np.bincount(lab, weights=w * X[:, j], minlength=k) for j in range(d)]
                    out.append(np.column_stack([np.full(k, i), np.arange(k), W, cost, *S])[W > 0])
                found = pd.DataFrame(np.concatenate(out), columns=["cfg", "cl", "w", "cost"] + [f"s{j}" for j in range(d)])
                yield found.astype({"cfg": "int32", "cl": "int32"})

        agg = [F.sum("w").alias("w"), F.sum("cost").alias("cost")] + [F.sum(f"s{j}").alias(f"s{j}") for j in range(d)]
        rows = points.mapInPandas(sums, _sums_schema(feats)).groupBy("cfg", "cl").agg(*agg).collect()
        out: dict = {}
        for r in rows:
            out.setdefault(r["cfg"], {})[r["cl"]] = r
        return out

    while active:
        res = evaluate(active)
        still = []
        for i in active:
            by = res.get(i, {})
            new = [[by[c][f"s{j}"] / by[c]["w"] for j in range(d)] if c in by else old
                   for c, old in enumerate(centres[i])]
            moved = max(abs(a - b) for c0, c1 in zip(centres[i], new) for a, b in zip(c0, c1))
            scale = max(1.0, max(abs(v) for c in new for v in c))
            centres[i] = new
            if moved > tol * scale:
                still.append(i)
        active = still
    final = evaluate(list(range(len(centres))))
    out = []
    for i, cs in enumerate(centres):
        by = final.get(i, {})
        inertia = float(sum(r["cost"] for r in by.values()))
        sizes = [int(by[c]["w"]) if c in by else 0 for c in range(len(cs))]
        out.append((cs, inertia, sizes))
    return out


def fit_many(points: DataFrame, features: Sequence[str], configs: Sequence[tuple[int, int]]) -> list[KMeansFit]:
    """Fit every (k, seed) configuration on the weighted points.

    Seeding by k-means++ and the Lloyd iterations run for all configurations
    together, so a whole elbow sweep with restarts costs one Spark job per
    iteration.
    """
    features = list(features)
    configs = list(configs)
    starts = _plusplus_init(points, features, configs)
    done = batched_lloyd(points, features, starts)
    return [KMeansFit(features, cs, inertia, sizes, seed)
            for (k, seed), (cs, inertia, sizes) in zip(configs, done)]


def fit_points(points: DataFrame, features: Sequence[str], k: int, seeds: Sequence[int] = (0,)) -> tuple[KMeansFit, list[KMeansFit]]:
    """Fit k-means once per seed on weighted points; return the best fit and all fits."""
    fits = fit_many(points, features, [(k, s) for s in seeds])
    return min(fits, key=lambda f: f.inertia), fits


def kmeans_fit(df: DataFrame, features: Sequence[str], k: int, seeds: Sequence[int] = tuple(range(10))) -> KMeansFit:
    """Best of seeded restarts on the rows of ``df`` with every feature present."""
    points = prepared_points(df, features, k * len(seeds))
    try:
        best, _ = fit_points(points, features, k, seeds)
    finally:
        points.unpersist()
    return best


def elbow(df: DataFrame, features: Sequence[str], ks: Sequence[int] = range(2, 15),
          seeds: Sequence[int] = tuple(range(10))) -> list[tuple[int, float]]:
    """(k, inertia) of the best restart for each k, on shared persisted points."""
    points = prepared_points(df, features, sum(ks) * len(seeds))
    try:
        fits = fit_many(points, features, [(k, s) for k in ks for s in seeds])
    finally:
        points.unpersist()
    best: dict[int, float] = {}
    for f in fits:
        k = len(f.centres)
        best[k] = min(best.get(k, float("inf")), f.inertia)
    return [(int(k), best[int(k)]) for k in ks]


def cluster_vs_label(assigned: DataFrame, cluster: str, label: str) -> DataFrame:
    """Rows per (cluster, label) and their share of the cluster."""
    counts = assigned.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("count"))
    sizes = assigned.groupBy(cluster).agg(F.count(F.lit(1)).alias("_size"))
    return (counts.join(sizes, cluster)
            .select(cluster, label, "count", (F.col("count") / F.col("_size")).alias("share")))


def crosstab(assigned: DataFrame, a: str, b: str) -> DataFrame:
    return assigned.groupBy(a, b).agg(F.count(F.lit(1)).alias("count"))
