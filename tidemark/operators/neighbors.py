"""Exact nearest neighbour by squared Euclidean distance, without a cross
join.

Space is cut into boxes that hold about equally many samples, however dense
they lie.  Each query first meets the samples of its own box.  The best of
them bounds how far away a nearer one can be, and the query then meets only
the other boxes within that distance.  Samples at one place count once, as do
queries, and a box with many queries is shared by several tasks.  Only a
small draw of samples, from which the cuts are taken, and the boxes' ends
reach the driver; where the cuts lie changes the work, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.udfs import ship_package
from tidemark.session import materialize

#: Samples drawn for each box, and in all.
DRAWN_PER_BOX, DRAWN = 32, 200_000
#: Queries of a box that meet its samples in one task.
QUERIES_PER_TASK = 50_000
#: Distances computed at a time.
BLOCK = 1_000_000


class Boxes:
    """A k-d tree: each level cuts every box at the median of its points."""

    def __init__(self, points: np.ndarray, n: int) -> None:
        self.depth = max(0, int(np.ceil(np.log2(max(n, 1)))))
        self.axis = np.zeros(2**self.depth, dtype=np.int64)
        # A box that can't be cut keeps all on one side.
        self.cut = np.full(2**self.depth, -np.inf)
        held = {1: points}
        for node in range(1, 2**self.depth):
            here = held.pop(node)
            if len(here) > 1:
                self.axis[node] = axis = int(np.argmax(np.ptp(here, axis=0)))
                values = np.sort(here[:, axis])
                above = values[values > values[0]]
                if len(above):
                    self.cut[node] = max(values[len(values) // 2], above[0])
            right = here[:, self.axis[node]] >= self.cut[node]
            held[2 * node], held[2 * node + 1] = here[~right], here[right]
        #: The lowest and highest coordinates of what each box holds.
        self.low, self.high = (np.full((2**self.depth, points.shape[1]), end) for end in (-np.inf, np.inf))

    def within(self, points: np.ndarray, reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each point's own box or, with ``reach`` (squared distances), the
        other boxes that may hold something as near: point numbers and boxes."""
        rows, nodes = np.arange(len(points)), np.ones(len(points), dtype=np.int64)
        gaps, own = np.zeros(points.shape), np.ones(len(points), dtype=bool)
        for _ in range(self.depth):
            axis = self.axis[nodes]
            off = points[rows, axis] - self.cut[nodes]
            near = 2 * nodes + (off >= 0)
            if reach is None:
                nodes = near
                continue
            beyond = gaps.copy()
            beyond[np.arange(len(rows)), axis] = np.abs(off)
            # Rounding must not leave out a box.
            far = (beyond**2).sum(axis=1) * (1 - 1e-9) <= reach[rows]
            rows, nodes, gaps = np.r_[rows, rows[far]], np.r_[near, near[far] ^ 1], np.r_[gaps, beyond[far]]
            own = np.r_[own, np.zeros(far.sum(), dtype=bool)]
        nodes -= 2**self.depth
        if reach is None:
            return rows, nodes
        gaps = np.maximum(0, np.maximum(self.low[nodes] - points[rows], points[rows] - self.high[nodes]))
        kept = ~own & ((gaps**2).sum(axis=1) * (1 - 1e-9) <= reach[rows])
        return rows[kept], nodes[kept]


def _columns(rows: pa.Table | pa.RecordBatch, names: Sequence[str], kind: type) -> np.ndarray:
    return np.stack([rows.column(name).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(name).to_numpy() for name in names], axis=1).astype(kind)


def _boxed(points: DataFrame, boxes: Boxes, at: list[str], reach: str | None = None) -> DataFrame:
    """The rows with their own ``box``, or once for each other box in reach."""

    def run(batches):
        for batch in batches:
            found = boxes.within(_columns(batch, at, float), None if reach is None else batch.column(reach).to_numpy().astype(float))
            taken = batch.take(pa.array(found[0]))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(found[1])], names=[*batch.schema.names, "box"])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in points.schema.fields]
    return points.mapInArrow(run, ", ".join([*kinds, "box bigint"]))


def _met(asked: DataFrame, placed: DataFrame, at: list[str]) -> DataFrame:
    """The nearest sample in each query's ``box``: ``at``, ``d``, ``i`` and ``p``."""
    found = ["i", "p"]

    def run(samples: pa.Table, queries: pa.Table) -> pa.Table:
        # Of equally near samples the first, with the smallest id, is taken.
        samples = samples.sort_by([("i", "ascending")])
        s, q = _columns(samples, at, np.int64), _columns(queries, at, np.int64)
        best, least = np.zeros(len(q), dtype=np.int64), np.zeros(len(q), dtype=np.int64)
        step = max(1, BLOCK // max(len(s), 1))
        for start in range(0, len(q) if len(s) else 0, step):
            block = q[start : start + step]
            d = sum((block[:, k, None] - s[None, :, k]) ** 2 for k in range(len(at)))
            best[start : start + step] = nearest_one = d.argmin(axis=1)
            least[start : start + step] = d[np.arange(len(block)), nearest_one]
        taken = samples.take(pa.array(best if len(s) else best[:0]))
        places = queries.select(at).slice(0, len(taken))
        return pa.table([*places.columns, pa.array(least[: len(taken)]), *taken.select(found).columns], names=[*at, "d", *found])

    loads = F.broadcast(asked.groupBy("box").agg(F.ceil(F.count(F.lit(1)) / F.lit(QUERIES_PER_TASK)).alias("parts")))
    asked = asked.join(loads, "box").withColumn("part", F.pmod(F.xxhash64(*at), F.col("parts")))
    placed = placed.join(loads, "box").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    kinds = [f"{c} {placed.schema[c].dataType.simpleString()}" for c in found]
    schema = ", ".join([*(f"{c} bigint" for c in at), "d bigint", *kinds])
    keys = ["box", "part"]
    return placed.select(*keys, *at, *found).groupBy(*keys).cogroup(asked.select(*keys, *at).groupBy(*keys)).applyInArrow(run, schema)


def nearest(
    queries: DataFrame,
    samples: DataFrame,
    features: Sequence[str],
    qid: str,
    sid: str,
    payload: str,
    per_box: int = 1000,
) -> DataFrame:
    """For each query row (``qid`` + ``features``) the nearest sample row
    (``sid`` + ``features`` + ``payload``): columns ``qid, payload,
    nearest_id, dist``; ties go to the smaller sample id.  Integer features
    are assumed (distances are exact integers)."""
    ship_package()
    at = [f"x{k}" for k in range(len(features))]
    located = [F.col(c).cast("bigint").alias(x) for c, x in zip(features, at)]
    known = " and ".join(f"{x} is not null" for x in at)
    best_sample = F.min(F.struct(F.col(sid).alias("i"), F.col(payload).alias("p"))).alias("s")
    places = materialize(samples.select(sid, payload, *located).where(known).groupBy(*at).agg(best_sample).select(*at, "s.*"))
    n = places.count()
    n_boxes = min(-(-n // per_box), DRAWN // DRAWN_PER_BOX)
    drawn = places.select(*at).sample(min(1.0, n_boxes * DRAWN_PER_BOX / n), 1).collect() if n_boxes > 1 else []
    boxes = Boxes(np.array(drawn, dtype=float).reshape(-1, len(at)), n_boxes)

    placed = _boxed(places, boxes, at)
    ends = [end(x) for end in (F.min, F.max) for x in at]
    for box, *found in placed.groupBy("box").agg(*ends).collect():
        boxes.low[box], boxes.high[box] = found[: len(at)], found[len(at) :]
    asked = queries.select(qid, *located).where(known)
    first = materialize(_met(_boxed(asked.select(*at).distinct(), boxes, at), placed, at))
    others = _met(_boxed(first.select(*at, "d"), boxes, at, "d"), placed, at)
    best = first.unionByName(others).groupBy(*at).agg(F.min(F.struct("d", "i", "p")).alias("b"))
    return asked.join(best, at).select(qid, F.col("b.p").alias(payload), F.col("b.i").alias("nearest_id"), F.col("b.d").alias("dist"))
