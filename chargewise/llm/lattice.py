"""Near-duplicate vectors by lattice hashing.

In each table a vector is projected at random to eight dimensions, twice, and
each part is decoded to the nearest point of the E8 lattice; the two points are its
cell.  Vectors that meet in a cell, or in a neighbouring one, are compared by
cosine.  Links join vectors to components, and within a component every pair
is compared once more, in blocks, to count each vector's links.  Equal vectors
are one throughout, with the number of its copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.clusters import BLOCK_MEMBERS, linked_nodes, shared_keys
from chargewise.llm.tables import key_runs, saved
from chargewise.llm.text_arrays import mix

PARTS = 2
TABLES = 12
# Lattice units per unit of distance; larger is more selective and needs more tables.
SCALE = 0.55


def _nearest_d8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points with whole coordinates and an even sum, and the next ones found by another flip."""
    whole = np.rint(x)
    error = x - whole
    order = np.argsort(-np.abs(error), axis=1)
    rows = np.arange(len(x))
    step = np.where(error >= 0, 1.0, -1.0)

    def flipped(p: np.ndarray, rank: int) -> np.ndarray:
        out = p.copy()
        at = order[:, rank]
        out[rows, at] += step[rows, at]
        return out

    odd = (whole.sum(axis=1) % 2 != 0)[:, None]
    return np.where(odd, flipped(whole, 0), whole), np.where(odd, flipped(whole, 1), flipped(flipped(whole, 0), 1))


def e8_points(x: np.ndarray) -> np.ndarray:
    """(row, rank, 8): the nearest E8 lattice point of each row, then neighbours by distance, in half units."""
    near, next_ = _nearest_d8(x)
    half, next_half = (p + 0.5 for p in _nearest_d8(x - 0.5))
    points = np.stack([near, half, next_, next_half], axis=1)
    order = np.argsort(((points - x[:, None]) ** 2).sum(axis=2), axis=1, kind="stable")
    return np.rint(2 * np.take_along_axis(points, order[:, :, None], axis=1)).astype(np.int64)


def cell_keys(x: np.ndarray, tables: int, scale: float) -> np.ndarray:
    """(row, key): each unit vector's cell and nearby cells in every table."""
    rng = np.random.default_rng(8)
    factors = rng.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
    keys = []
    for table in range(tables):
        parts = []
        for _ in range(PARTS):
            projection = rng.standard_normal((x.shape[1], 8)) * scale
            points = e8_points(x @ projection + rng.uniform(0, 2, 8))[:, :2]
            parts.append(mix((points.astype(np.uint64) * factors).sum(axis=2, dtype=np.uint64)))
        a, b = parts
        for i, j in ((0, 0), (0, 1), (1, 0)):
            keys.append(mix(a[:, i] + mix(b[:, j] + np.uint64(table + 1))))
    return np.stack(keys, axis=1).view(np.int64)


def unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have a direction, and their unit vectors in double precision.

    Null, empty and zero vectors, and those with a null or non-finite component, have none.
    """
    sound, rows = [], []
    for i, v in enumerate(vectors):
        values = v.values
        if values is None or not len(values) or values.null_count:
            continue
        x = values.to_numpy(zero_copy_only=False).astype(float)
        top = np.abs(x).max()
        if np.isfinite(top) and top > 0:
            x = x / top
            sound.append(i)
            rows.append(x / np.sqrt(x @ x))
    return np.array(sound, np.int64), rows


class _Directions:
    """Unit vectors: which are near enough by cosine."""

    def __init__(self, rows: pa.Table, least: float):
        self.least = least
        self.x = np.stack([np.frombuffer(b) for b in rows.column("unit").to_pylist()])

    def linked(self, i: int, others: np.ndarray) -> np.ndarray:
        return self.x[others] @ self.x[i] >= self.least


def linked_vectors(vectors: DataFrame, least: float = 0.9, tables: int = TABLES, scale: float = SCALE,
                   block: int = BLOCK_MEMBERS) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row: vectors with a cosine of `least` or more are linked.

    vectors needs vec_id and embedding; vectors of different lengths never link.
    n_links counts the other vectors linked directly, component_id is the smallest
    vec_id that links reach, and kept marks the row that bears it.  A vector without a
    direction (see unit_vectors) stays alone.  Rows that repeat an id with the same vector
    link with each other.  A component of m different vectors takes (m / block)^2 / 2 blocks of products.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 2048):
                part = batch.slice(lo, 2048)
                sound, rows = unit_vectors(part.column("embedding"))
                found: list = [None] * part.num_rows
                units: list = [None] * part.num_rows
                nodes: list = [None] * part.num_rows
                for size in {len(r) for r in rows}:
                    own = [k for k, r in enumerate(rows) if len(r) == size]
                    for k, cells in zip(own, cell_keys(np.stack([rows[k] for k in own]), tables, scale)):
                        found[sound[k]], units[sound[k]] = cells ^ size, rows[k].tobytes()
                        nodes[sound[k]] = hashlib.blake2b(units[sound[k]], digest_size=16).digest()
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(nodes, pa.binary()), pa.array(units, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                    ["vec_id", "node", "unit", "cells"])

    hashed = saved(vectors.select("vec_id", "embedding").mapInArrow(
        keys, f"vec_id {id_type}, node binary, unit binary, cells array<long>"), "vector-cells")
    different = saved(hashed.filter("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("unit").alias("unit"), F.first("cells").alias("cells")), "vectors")
    met = shared_keys(different.select("node", F.explode(F.array_distinct("cells")).alias("task_key")), "node")
    found = linked_nodes(saved(met.join(different.select("node", "unit"), "node"), "vector-candidates"), _Directions, least, block)

    within = different.select("node", "copies", "unit").join(found, "node")
    sizes = within.groupBy("cluster").agg(F.count("*").alias("members"))
    parts = F.ceil(F.col("members") / F.lit(block)).cast("int")
    placed = within.join(sizes, "cluster").withColumns({"parts": parts, "own": F.pmod(F.xxhash64("node"), parts).cast("int")})
    # Each pair of parts meets once; a vector goes to the pairs that its part belongs to.
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.col("cluster").alias("task_key"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "unit")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, ["task_key", "low", "high"]):
            x = np.stack([np.frombuffer(b) for b in run.column("unit").to_pylist()])
            own, low, high, copies = (run.column(c).to_numpy() for c in ("own", "low", "high", "copies"))
            a = np.flatnonzero(own == low)
            b = a if low[0] == high[0] else np.flatnonzero(own == high)
            near = x[a] @ x[b].T >= least
            links = np.zeros(len(x), np.int64)
            if low[0] == high[0]:
                np.fill_diagonal(near, True)
                links[a] = near @ copies[a] - 1
            else:
                links[a] = near @ copies[b]
                links[b] = copies[a] @ near
            yield pa.RecordBatch.from_arrays([run.column("node").combine_chunks(), pa.array(links)], ["node", "links"])

    links = (dealt.repartition("task_key", "low", "high").sortWithinPartitions("task_key", "low", "high")
             .mapInArrow(count, "node binary, links long").groupBy("node").agg(F.sum("links").alias("links")))
    # A vector that links with no different one is a component of its copies.
    owners = different.select("node", "vec_id", "copies").join(found, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    named = (owners.join(owners.groupBy("cluster").agg(F.min("vec_id").alias("least_id")), "cluster").join(links, "node", "left")
             .select("node", "least_id", F.coalesce("links", F.col("copies") - 1).alias("links")))
    out = hashed.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("least_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
