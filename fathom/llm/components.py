"""Connected components of links between records, by rounds of joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_reached(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest position that each of `size` positions reaches by the links i-j."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a record to the record's smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct())


def _among_smaller(links: DataFrame) -> DataFrame:
    """Link a record and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    others = down.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).union(others).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: columns id and component.

    `links` holds pairs of ids in its first two columns; nulls and self links don't count. Ids
    without links to others are not in the result. Each round makes stars of the links around
    their smallest ends, so a group of n needs about log(n) rounds, and no group is ever gathered
    in one place. A reliable checkpoint ends each round.
    """
    links = links.toDF("a", "b").where("a != b").distinct()
    before = None
    while True:
        links = _among_smaller(_to_smallest(links)).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
