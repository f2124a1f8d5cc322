"""Nearest neighbours by cosine with cross-polytope hashing.

Every table turns a vector by pseudo-random rotations (sign flips and fast
Hadamard transforms) and hashes it to the nearest signed axis. Similar vectors
often share an axis. A query probes, in every table, the axes closest to it,
and the candidates found there are ranked by their exact cosine. Queries that
find too few this way, as among few distinct vectors, are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import stored

TABLES = 10
# Share of all signed axes that a query probes in every table. With 10 tables
# it finds over 0.9 of the true neighbours even among vectors without clusters.
PROBED = 0.1
# Indexed vectors of one axis that are ranked in a task at once.
BLOCK = 20_000


def padded_size(size: int) -> int:
    return 1 << max(1, (size - 1).bit_length())


def rotate(rows: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, fixed per table."""
    size = padded_size(rows.shape[1])
    out = np.zeros((len(rows), size), np.float64)
    out[:, : rows.shape[1]] = rows
    random = np.random.default_rng(table)
    for _ in range(3):
        out *= random.choice((-1.0, 1.0), size)
        width = 1
        while width < size:
            pairs = out.reshape(len(out), -1, 2, width)
            out = np.concatenate((pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]), axis=2)
            out = out.reshape(len(rows), size)
            width *= 2
    return out


def nearest_axes(rows: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes closest to each rotated row, in any order."""
    turned = rotate(rows, table)
    both = np.concatenate((turned, -turned), axis=1)
    return np.argpartition(-both, count - 1, axis=1)[:, :count] if count > 1 else both.argmax(axis=1)[:, None]


def usable(vector: str) -> str:
    """SQL condition: the vector is neither NULL nor zero and all parts are finite."""
    bad = f"exists({vector}, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return f"{vector} is not null and not {bad} and exists({vector}, x -> x != 0)"


def _rows(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64) if len(column) else np.zeros((0, 1))


def _hashed(vectors: DataFrame, probed: float | None) -> DataFrame:
    """One row per table and axis: the nearest for the index, more for queries."""
    names = vectors.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                rows = _rows(part.column("vector"))
                count = max(1, round(probed * 2 * padded_size(rows.shape[1]))) if probed else 1
                for table in range(TABLES):
                    axes = nearest_axes(rows, table, count).ravel()
                    repeated = part.take(pa.array(np.repeat(np.arange(len(part)), count)))
                    keys = [pa.array(np.full(len(axes), table, np.int32)), pa.array(axes.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays([*keys, *repeated.columns], ["table", "axis", *names])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"table int, axis int, {fields}")


def best_of(queries: pd.DataFrame, index: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``index`` for each query, by exact cosine."""
    q, rows = np.stack(queries["vector"]).astype(np.float64), np.stack(index["vector"]).astype(np.float64)
    norms = np.sqrt((rows**2).sum(axis=1))
    ids = np.array([i[0] for i in index["ids"]])
    order = np.argsort(ids, kind="stable")
    rows, norms, ids = rows[order], norms[order], index["ids"].to_numpy()[order]
    out = []
    for start in range(0, len(q), 256):
        part = q[start : start + 256]
        cosines = part @ rows.T / norms / np.sqrt((part**2).sum(axis=1))[:, None]
        for own, scores in zip(queries["query_id"].iloc[start : start + 256], cosines):
            # The query's own vector may fill one place; all ties at the edge stay in.
            edge = np.partition(scores, -(k + 1))[-(k + 1)] - 1e-12 if len(scores) > k + 1 else -np.inf
            near = np.flatnonzero(scores >= edge)
            near = near[np.lexsort((near, -np.round(scores[near], 12)))][: k + 1]
            found = sorted((-round(float(scores[i]), 12), int(v), float(scores[i])) for i in near for v in ids[i] if v != own)
            out += [(own, v, s) for _, v, s in found[:k]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def rank(queries: pd.DataFrame, index: pd.DataFrame, k: int) -> pd.DataFrame:
    """``best_of`` for groups of which either side may be empty."""
    if queries.empty or index.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return best_of(queries, index, k)


def nearest_hits(probes: DataFrame, members: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Rank the members that share ``keys`` with a query's probes: the ``k`` best
    of all as ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    found = probes.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInPandas(
        lambda own, other: rank(own, other, k), "query_id long, vec_id long, score double"
    )
    unique = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = F.expr("array_sort(collect_list(struct(-round(score, 12) as far, vec_id, score)))")
    ranked = unique.groupBy("query_id").agg(F.slice(nearest, 1, k).alias("near"))
    return ranked.select("query_id", F.posexplode("near").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def short_of_hits(asked: DataFrame, hits: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """The queries with fewer hits than ``k`` and than there are other ids."""
    ids = [r[0] for r in index.select(F.explode("ids")).distinct().limit(k + 1).collect()]
    wanted = F.lit(k) if len(ids) > k else F.lit(len(ids)) - F.col("query_id").isin(ids).cast("int")
    counts = hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("hits"))
    return asked.join(counts, "query_id", "left").where(F.coalesce("hits", F.lit(0)) < wanted).select(*asked.columns)


def compare_all(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """``nearest_hits`` among the whole index. Queries and index are cut into
    blocks, and every pair of blocks meets in a task of its own."""
    parts, blocks = (max(1, -(-side.count() // BLOCK)) for side in (queries, index))
    every_part, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (parts, blocks))
    probes = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
    members = index.withColumn("block", F.pmod(F.xxhash64("ids"), F.lit(blocks)).cast("int"))
    return nearest_hits(
        probes.withColumn("block", every_block), members.withColumn("part", every_part), ["part", "block"], k
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest found for every query, all others where fewer exist.

    ``vectors`` and ``queries`` hold ``vec_id`` and ``embedding``. A query never
    finds its own id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score`` (cosine in double precision), nearest first, ties to the smaller
    id. NULL and zero vectors, and those with NULL or non-finite parts, take no
    part. Equal vectors are indexed once with their ``k + 1`` smallest ids, which
    is all that a result can need, so many copies cost no more than one.
    """
    fit = usable("embedding")
    smallest = F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1)
    # Copies are first reduced in groups, so that no task gathers all ids of one vector.
    salted = vectors.where(fit).groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("salt"))
    distinct = salted.agg(smallest.alias("ids")).groupBy("embedding").agg(
        F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1).alias("ids")
    )
    index = stored(distinct.select("ids", F.col("embedding").alias("vector")), "vector-index")
    asked = queries.where(fit).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    hashed = stored(_hashed(index, None), "vector-axes")
    blocks = hashed.groupBy("table", "axis").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = hashed.join(F.broadcast(blocks), ["table", "axis"]).withColumn(
        "block", F.pmod(F.xxhash64("ids"), F.col("blocks")).cast("int")
    ).drop("blocks")
    probes = _hashed(asked, PROBED).join(F.broadcast(blocks), ["table", "axis"])
    probes = probes.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    hits = stored(nearest_hits(probes, members, ["table", "axis", "block"], k), "vector-hits")
    short = stored(short_of_hits(asked, hits, index, k), "vector-short-queries")
    if short.isEmpty():
        return hits
    return hits.join(short, "query_id", "left_anti").unionByName(compare_all(short, index, k))
