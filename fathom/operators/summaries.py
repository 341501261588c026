"""Summaries of many columns at once, counted inside the tasks.

Each task reads the columns as NumPy arrays and returns a few rows for each column, or for each
pair of columns, however many rows it holds. Spark adds them up.

Exact order statistics come from counting in narrowing bins. Doubles are read as whole numbers in
the same order. The first pass counts each column in equal slices of that whole range. The bin that
holds a wanted rank is cut into slices for the next pass, from its least to its greatest value,
until it holds a single value. The passes grow with the logarithm of the table at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.functions.columns import clean_double

#: Slices that a range of values is counted in.
BINS = 2048
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
_COUNTS = "col int, part int, bin int, n long, least long, most long, s1 double, s2 double"


def ordered(bits: np.ndarray) -> np.ndarray:
    """The bits of doubles as whole numbers in the order of the doubles; applied twice, the bits again."""
    return bits ^ ((bits >> 63) & np.int64(HIGHEST))


def value_of(key: int) -> float:
    return float(ordered(np.array([key], np.int64)).view(np.float64)[0])


@dataclass
class Summary:
    """What is known of a column's present values; None where there are too few."""

    n: int = 0
    mean: float | None = None
    std: float | None = None
    min: float | None = None
    max: float | None = None
    quantiles: dict[float, float | None] = field(default_factory=dict)


def numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns as doubles under plain names, NaN turned into NULL; an absent column is all NULL."""
    return df.select(*((clean_double(df, c) if c in df.columns else F.lit(None).cast("double")).alias(f"c{k}") for k, c in enumerate(columns)))


def _count(rows: DataFrame, parts: dict[int, list[tuple[int, int]]], bins: int, centres: dict[int, float] | None) -> list:
    """Rows (col, part, bin, n, least, most) of values by slice of each part, and sums around the centres under part -1."""
    read = sorted({*parts, *(centres or {})})  # no other column is scanned

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = {(c, p): np.zeros(bins, np.int64) for c, held in parts.items() for p in range(len(held))}
        least, most = {k: np.full(bins, HIGHEST) for k in n}, {k: np.full(bins, LOWEST) for k in n}
        sums = {c: np.zeros(3) for c in centres or {}}
        for batch in batches:
            for c, column in zip(read, batch.columns, strict=True):
                x = column.drop_null().to_numpy() + 0.0  # no negative zero
                if c in sums:
                    d = x - centres[c]
                    sums[c] += len(d), d.sum(), d @ d
                key = ordered(x.view(np.int64)) if c in parts else ()
                for p, (low, high) in enumerate(parts.get(c, ())):
                    own = np.sort(key[(key >= low) & (key <= high)])  # few are left after the first passes
                    if not len(own):
                        continue
                    slot = ((own.view(np.uint64) - np.uint64(low % (1 << 64))) // np.uint64((high - low) // bins + 1)).astype(np.int64)
                    first = np.flatnonzero(np.diff(slot, prepend=-1))
                    last = np.append(first[1:], len(own)) - 1
                    at = slot[first]
                    n[c, p][at] += last - first + 1
                    least[c, p][at] = np.minimum(least[c, p][at], own[first])
                    most[c, p][at] = np.maximum(most[c, p][at], own[last])
        out = [(c, p, b, int(n[c, p][b]), int(least[c, p][b]), int(most[c, p][b]), None, None) for c, p in n for b in np.flatnonzero(n[c, p]).tolist()]
        out += [(c, -1, 0, int(s[0]), 0, 0, float(s[1]), float(s[2])) for c, s in sums.items()]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), TYPES, strict=True)], names=_names(_COUNTS))

    return (rows.select(*(f"c{c}" for c in read)).mapInArrow(count, _COUNTS).groupBy("col", "part", "bin")
            .agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2")).collect())


TYPES = [pa.int32()] * 3 + [pa.int64()] * 3 + [pa.float64()] * 2


def _names(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


def summarise(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (), moments: bool = True, bins: int = BINS) -> dict[str, Summary]:
    """Count, mean, deviation (n-1), least, greatest and exact quantiles of each column's present values.

    A quantile interpolates linearly between the two order statistics around it. NULL and NaN are
    missing. At most `bins` rows for each wanted rank reach the driver in a pass.
    """
    columns = list(columns)
    if not columns:
        return {}
    rows = numbers(df, columns)
    found = {c: Summary(quantiles=dict.fromkeys(probs)) for c in columns}
    known: dict[tuple[int, int], float] = {}  # values by column and rank
    # Where each wanted rank lies: (column, rank) -> (least key, greatest key, values below them).
    wanted = {(k, None): (LOWEST, HIGHEST, 0) for k in range(len(columns))}
    centres: dict[int, float] | None = None
    first = True
    while wanted or (moments and centres):
        parts: dict[int, list[tuple[int, int]]] = {}
        for (c, _), (low, high, _) in wanted.items():
            if (low, high) not in parts.setdefault(c, []):
                parts[c].append((low, high))
        held: dict[tuple[int, int], list] = {}
        for r in _count(rows, parts, bins, centres):
            held.setdefault((r["col"], r["part"]), []).append(r)
        for c, centre in (centres or {}).items():
            (r,), s = held[c, -1], found[columns[c]]
            s.mean = centre + r["s1"] / r["n"]
            s.std = math.sqrt(max(0.0, r["s2"] - r["s1"] ** 2 / r["n"]) / (r["n"] - 1)) if r["n"] > 1 and math.isfinite(r["s2"]) else None if r["n"] < 2 else math.nan
        centres = None
        slots = {k: sorted(v, key=lambda r: r["bin"]) for k, v in held.items() if k[1] >= 0}
        if first:
            first, wanted, centres = False, {}, {}
            for c, name in enumerate(columns):
                if (c, 0) not in slots:
                    continue
                s = found[name]
                s.n, s.min, s.max = sum(r["n"] for r in slots[c, 0]), value_of(slots[c, 0][0]["least"]), value_of(slots[c, 0][-1]["most"])
                ranks = {k for p in probs for k in _ranks(s.n, p)}
                wanted |= {(c, k): (LOWEST, HIGHEST, 0) for k in ranks}
                # No mean is further from the median than one deviation, so sums around a value near it lose no digits.
                centres[c] = value_of(_slot(slots[c, 0], s.n // 2, 0)[0])
            parts = {c: [(LOWEST, HIGHEST)] for c in range(len(columns))}
        still = {}
        for (c, rank), (low, high, below) in wanted.items():
            least, most, under = _slot(slots[c, parts[c].index((low, high))], rank, below)
            if least == most:
                known[c, rank] = value_of(least)
            else:
                still[c, rank] = least, most, under
        wanted = still
        if not moments:
            centres = None
    for c, name in enumerate(columns):
        s = found[name]
        for p in probs if s.n else ():
            (a, b), share = _ranks(s.n, p), (s.n - 1) * p % 1
            low, high = known[c, a], known[c, b]
            s.quantiles[p] = low if share == 0 or low == high else low + (high - low) * share
    return found


def _ranks(n: int, p: float) -> tuple[int, int]:
    rank = int((n - 1) * p)
    return rank, min(rank + 1, n - 1)


def _slot(slots: list, rank: int, below: int) -> tuple[int, int, int]:
    """The least and greatest value of the slot that holds a rank, and the number of values below it."""
    for r in slots:
        if rank < below + r["n"]:
            return r["least"], r["most"], below
        below += r["n"]
    raise ValueError("the table changed while it was read")


@dataclass
class Products:
    """Sums over the rows where both columns of a pair are present: row a, column b of each matrix."""

    n: np.ndarray
    mean: np.ndarray  # of a
    spread: np.ndarray  # squared distances of a from that mean
    both: np.ndarray  # products of the distances of a and b


_PRODUCTS = "a int, b int, n long, infinite long, sa double, saa double, sab double"


def cross_products(df: DataFrame, columns: Sequence[str]) -> Products:
    """Pairwise-complete sums of squares and products of all columns, in one pass after their means.

    A task adds up one matrix for each sum and returns a row for each pair. A column absent from
    `df` counts as all NULL. Pairs that hold an infinite value have NaN sums.
    """
    columns = list(columns)
    size, rows = len(columns), numbers(df, columns)
    # Sums around a common centre add up across tasks and keep their digits.
    means = rows.agg(*(F.avg(F.when(F.abs(c) < math.inf, F.col(c))) for c in rows.columns)).first()
    centre = np.array([m if m is not None and math.isfinite(m) else 0.0 for m in means])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((5, size, size))
        for batch in batches:
            here = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            x = np.column_stack([c.fill_null(0.0).to_numpy() for c in batch.columns])
            odd = np.isinf(x)
            x = np.where((here > 0) & ~odd, x - centre, 0.0)
            total += here.T @ here, odd.T @ here + here.T @ odd, x.T @ here, (x * x).T @ here, x.T @ x
        a, b = (k.ravel() for k in np.indices((size, size), np.int32))
        n, infinite, sa, saa, sab = (t.ravel() for t in total)
        yield pa.record_batch([pa.array(a), pa.array(b), pa.array(n.astype(np.int64)), pa.array(infinite.astype(np.int64)), pa.array(sa), pa.array(saa), pa.array(sab)],
                              names=_names(_PRODUCTS))

    sums = np.zeros((5, size, size))
    for r in rows.mapInArrow(add, _PRODUCTS).groupBy("a", "b").agg(*(F.sum(c) for c in _names(_PRODUCTS)[2:])).collect():
        sums[:, r[0], r[1]] = r[2:]
    n, infinite, sa, saa, sab = sums
    sa, saa, sab = (np.where(infinite > 0, np.nan, s) for s in (sa, saa, sab))
    rows_of = np.maximum(n, 1)
    # A spread this small beside its sum of squares is what rounding leaves of equal values.
    spread = saa - sa * sa / rows_of
    spread = np.where(spread <= 1e-13 * saa, 0.0, spread)
    return Products(n.astype(np.int64), np.where(n > 0, centre[:, None] + sa / rows_of, np.nan), spread, sab - sa * sa.T / rows_of)
