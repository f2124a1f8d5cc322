"""Group vectors around their nearest centroids, exactly, by Shallot search.

Vectors become integers first, so distances, ties and centroids are exact and
do not depend on how rows are spread. Between rounds every vector remembers its
centroid, the one that was second nearest, and bounds on both distances. While
centroids move too little to change the order, the bounds alone prove that
nothing changes. Otherwise the search starts from the closer of the two and
visits the others by their distance from it. The ball that can still hold a
nearest or second-nearest centroid shrinks with each find and ends the visit.
Bounds are floating point and err on the side of searching; the centroids that
survive them are compared by integer distances.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import stored

# Greatest size of an integer component. Squared distances of up to 128
# components then fit into 64 bits.
LIMIT = 1 << 27
# Share by which bounds are widened, far above their rounding errors.
SLACK = 1e-9

STATE = "point array<int>, cluster int, other int, upper double, lower double"


class Clusters(NamedTuple):
    """``members`` holds ``vec_id``, ``cluster`` and the squared ``distance``;
    cluster ``i`` lies around row ``i`` of ``centroids``."""

    members: DataFrame
    centroids: np.ndarray


class Layout:
    """Distances between centroids, how far each has moved, and who is near whom."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None):
        self.centroids = centroids
        apart = centroids[:, None] - centroids[None]
        gaps = np.sqrt(np.einsum("ijk,ijk->ij", apart, apart).astype(float)) * (1 - SLACK)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        # A centroid comes first in its own list, also before others at the same place.
        for i, row in enumerate(self.order):
            self.order[i] = np.concatenate(([i], row[row != i]))
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        self.half = self.gaps[:, 1] / 2 if len(centroids) > 1 else np.full(len(centroids), np.inf)
        steps = centroids - (centroids if before is None else before)
        self.moved = np.sqrt(np.einsum("ij,ij->i", steps, steps).astype(float)) * (1 + SLACK)
        # For each centroid, the greatest move among the others.
        self.others_moved = np.array([np.delete(self.moved, i).max(initial=0.0) for i in range(len(centroids))])


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = points - centroids
    return np.einsum("ij,ij->i", apart, apart)


def search(points: np.ndarray, near: np.ndarray, second: np.ndarray, layout: Layout) -> tuple[np.ndarray, ...]:
    """The nearest and the second-nearest centroid of every point, with their
    squared distances, starting from two guesses. Of equally near centroids the
    smaller number counts as nearer."""
    centroids = layout.centroids
    near, second = near.copy(), second.copy()
    least, next_least = _distances(points, centroids[near]), _distances(points, centroids[second])
    swap = (next_least < least) | (next_least == least) & (second < near)
    near[swap], second[swap] = second[swap], near[swap]
    least[swap], next_least[swap] = next_least[swap], least[swap]
    start, centre, known = near.copy(), np.sqrt(least.astype(float)), second.copy()
    active = np.arange(len(points))
    for rank in range(1, len(centroids)):
        radius = (centre[active] + np.sqrt(next_least[active].astype(float))) * (1 + SLACK)
        active = active[layout.gaps[start[active], rank] <= radius]
        if not len(active):
            break
        found = layout.order[start[active], rank]
        new = found != known[active]
        rows, found = active[new], found[new]
        d = _distances(points[rows], centroids[found])
        first = (d < least[rows]) | (d == least[rows]) & (found < near[rows])
        r = rows[first]
        second[r], next_least[r] = near[r], least[r]
        near[r], least[r] = found[first], d[first]
        between = ~first & (d < next_least[rows])
        r = rows[between]
        second[r], next_least[r] = found[between], d[between]
    return near, second, least, next_least


def _assign(layout: Layout):
    """A map over Arrow batches that brings every row's state up to date."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = batch.column("point").flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)
            cluster, other, upper, lower = (batch.column(c).to_numpy().copy() for c in ("cluster", "other", "upper", "lower"))
            upper += layout.moved[cluster]
            lower -= layout.others_moved[cluster]
            open_ = np.flatnonzero(upper >= np.maximum(lower, layout.half[cluster]))
            near, second, least, next_least = search(points[open_], cluster[open_], other[open_], layout)
            cluster[open_], other[open_] = near, second
            upper[open_] = np.sqrt(least.astype(float)) * (1 + SLACK)
            lower[open_] = np.sqrt(next_least.astype(float)) * (1 - SLACK)
            state = [pa.array(v) for v in (cluster.astype(np.int32), other.astype(np.int32), upper, lower)]
            arrays = [batch.column("vec_id"), batch.column("point"), *state]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "point", "cluster", "other", "upper", "lower"])

    return run


def _measure(centroids: np.ndarray):
    """A map over Arrow batches that gives every row's distance from its centroid."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = batch.column("point").flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)
                distance = _distances(points, centroids[batch.column("cluster").to_numpy()])
                arrays = [batch.column("vec_id"), batch.column("cluster"), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "cluster", "distance"])

    return run


def integer_point(vector: Column, scale: int) -> Column:
    """Components ``floor(scale * x)`` within plus and minus LIMIT."""
    inside = lambda x: F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x.cast("double") * scale))
    return F.transform(vector, lambda x: F.floor(inside(x)).cast("int"))


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, length: int, scale: int = 256, seed: str = "0"
) -> Clusters:
    """Exact k-means over ``vec_id`` and ``embedding`` of ``vectors``.

    Vectors take part if they have exactly ``length`` (at most 128) components,
    none NULL or not finite. Components are rounded down to whole multiples of
    ``1 / scale``; those beyond LIMIT in size count as LIMIT. The centroids start
    as the ``clusters`` vectors whose SHA-256 of ``seed:vec_id`` is smallest (all
    of them, if there are fewer; NULL ids last). Each round assigns every vector
    to its nearest centroid and moves that to the rounded-down mean of its
    vectors; a centroid without vectors stays. A last assignment follows.
    Repeated rows each count and share a cluster. Without any vector that takes
    part, both results are empty. Only the centroids pass through the driver.
    """
    if length > 128:
        raise ValueError("distances of more than 128 components do not fit into 64 bits")
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = (F.size("embedding") == length) & F.forall("embedding", lambda x: F.coalesce(good(x), F.lit(False)))
    points = vectors.where(whole).select("vec_id", integer_point(F.col("embedding"), scale).alias("point"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(key.asc_nulls_last(), "point").limit(clusters).collect()
    centroids = np.array([r.point for r in first], np.int64).reshape(len(first), length)
    fields = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}"
    state = points.withColumns({
        "cluster": F.lit(0), "other": F.lit(min(1, max(0, len(first) - 1))),
        "upper": F.lit(float("inf")), "lower": F.lit(0.0),
    })
    before = None
    for last in [False] * rounds + [True]:
        state = stored(state.mapInArrow(_assign(Layout(centroids, before)), f"{fields}, {STATE}"), "clusters")
        if last or not len(first):
            break
        parts = [F.sum(F.col("point")[i]).alias(f"c{i}") for i in range(length)]
        before, centroids = centroids, centroids.copy()
        for cluster, size, *sums in state.groupBy("cluster").agg(F.count(F.lit(1)), *parts).collect():
            centroids[cluster] = [s // size for s in sums]
    return Clusters(state.mapInArrow(_measure(centroids), f"{fields}, cluster int, distance long"), centroids)
