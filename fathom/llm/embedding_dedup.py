"""Near-duplicate vectors by cosine, found in tiles of 8-bit products.

Vectors are compared within their label. A label's vectors are dealt into blocks, and each pair
of blocks is one tile: a matrix product of vectors rounded to 8 bits. The rounding error of every
vector is known, so the product bounds the true cosine from above. Only pairs whose bound reaches
the threshold are computed again in double precision. A tile returns, for each of its vectors, a
count of links and one linked vector, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.components import connected_components, least_reached
from fathom.sources.tables import read_table

#: Vectors in a block, on average.
BLOCK = 1024
#: Pairs computed again in double precision at a time.
PAIRS = 1 << 17
#: 8-bit products of this many dimensions add up exactly in single precision.
EXACT_DIMS = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit levels of unit vectors, the size of a level, and the length of what rounding left."""
    step = np.maximum(np.abs(unit).max(axis=1), 1e-300) / 127
    levels = np.rint(unit / step[:, None])
    error = np.linalg.norm(unit - levels * step[:, None], axis=1)
    return levels.astype(np.int8), step, error


def possible_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors of `a` and `b` whose cosine may reach the threshold; none is missed."""
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    product = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], EXACT_DIMS):
        part = slice(k, k + EXACT_DIMS)
        product += qa[:, part].astype(np.float32) @ qb[:, part].astype(np.float32).T
    product *= sa[:, None] * sb
    # u.v - p.q = p.(v - q) + (u - p).v, with |p| at most 1 + |u - p| and |v| = 1
    product += (1 + ea[:, None]) * eb + ea[:, None] + 1e-9
    return np.nonzero(product >= threshold)


def _tile(blocks: list[dict], threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, links of each, one linked id that is smaller or itself) over one or two blocks."""
    ids, copies, unit = [], [], []
    for block in blocks:
        ids.append(np.frombuffer(block["ids"], np.int64))
        copies.append(np.frombuffer(block["copies"], np.int64))
        unit.append(np.frombuffer(block["vectors"], np.float64).reshape(len(ids[-1]), -1))
    left, right = unit[0], unit[-1]
    shift = len(left) if len(blocks) == 2 else 0
    i, j = possible_pairs(left, right, threshold)
    if not shift:
        i, j = i[i < j], j[i < j]
    near = np.concatenate([np.einsum("ij,ij->i", left[i[k : k + PAIRS]], right[j[k : k + PAIRS]]) >= threshold
                           for k in range(0, len(i), PAIRS)] or [np.zeros(0, bool)])
    i, j = i[near], j[near] + shift
    every, weight = np.concatenate(ids), np.concatenate(copies)
    links = np.bincount(i, weight[j], len(every)) + np.bincount(j, weight[i], len(every))
    order = np.argsort(every, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    root = every[order[least_reached(len(every), rank[i], rank[j])[rank]]]
    linked = links > 0
    return every[linked], links[linked].astype(np.int64), root[linked]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, block: int = BLOCK) -> DataFrame:
    """Group vectors of a label whose cosine is at least `threshold`.

    `vectors` has vec_id, embedding and label. Returns every vec_id once with n_links (other
    vectors linked to it), component_id (the smallest vec_id it reaches by links, itself
    included) and kept (it is that smallest one). A null label, and a vector that is null, zero,
    of another length, or has null or non-finite components, links with nothing. Equal vectors
    are compared as one and counted as many. An empty table gives an empty result.
    """
    value = F.col("embedding")
    sound = value.isNotNull() & F.col("label").isNotNull() & F.forall(
        value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("label").alias("_label"), F.transform(value, lambda x: x.cast("double") + 0.0).alias("_v"),
                          F.coalesce(sound, F.lit(False)).alias("_sound"))
    groups = (rows.where("_sound").groupBy("_label", "_v")
              .agg(F.min("vec_id").alias("_first"), F.count("*").alias("_copies"))
              .select("_label", F.size("_v").alias("_dims"), "_v", "_first", "_copies").checkpoint())
    blocks = groups.groupBy("_label", "_dims").agg(F.ceil(F.count("*") / block).cast("int").alias("_blocks"))

    def pack(table: pa.Table) -> pa.Table:
        vectors = table.column("_v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
        vectors = vectors / np.abs(vectors).max(axis=1)[:, None]
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        packed = [table.column(c).to_numpy().astype(np.int64).tobytes() for c in ("_first", "_copies")]
        return pa.table({**{c: table.column(c).slice(0, 1) for c in ("_label", "_dims", "_blocks", "_block")},
                         "ids": [packed[0]], "copies": [packed[1]], "vectors": [vectors.tobytes()]})

    label = dict(groups.dtypes)["_label"]
    packed = (groups.join(blocks, ["_label", "_dims"])
              .withColumn("_block", F.pmod(F.xxhash64("_first"), F.col("_blocks")).cast("int"))
              .groupBy("_label", "_dims", "_block")
              .applyInArrow(pack, f"_label {label}, _dims int, _blocks int, _block int, ids binary, copies binary, vectors binary"))
    tiles = (packed.withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
             .withColumns({"_i": F.least("_block", "_other"), "_j": F.greatest("_block", "_other")}))

    def compare(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("id", "links", "root"), _tile(table.select(["ids", "copies", "vectors"]).to_pylist(), threshold), strict=True)))

    # A tile of two blocks of which one is empty has nothing to compare.
    found = (tiles.groupBy("_label", "_dims", "_i", "_j").applyInArrow(
        lambda t: compare(t) if t.num_rows == 2 or t.column("_i")[0] == t.column("_j")[0]
        else pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "root")}),
        "id long, links long, root long").checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("_links"))
    component = connected_components(found.select("id", "root"))
    members = (groups.join(links, groups["_first"] == links["id"], "left").drop("id")
               .join(component, F.col("_first") == F.col("id"), "left")
               .select("_label", "_v", (F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1).alias("n_links"),
                       F.coalesce("component", "_first").alias("component_id")))
    matched = (rows.where("_sound").join(members, ["_label", "_v"]).select("vec_id", "n_links", "component_id"))
    alone = rows.where("not _sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return matched.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, by a cosine of at least 0.98 within a label."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
