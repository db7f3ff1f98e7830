"""Vectors as short codes: each part of a vector is named by the nearest entry of that part's codebook.

Codebooks are fitted over all vectors in whole numbers, so that every run gives the
same codes.  The nearest entry is found by Orchard's search: from the best entry so far,
look at other entries by their distance from it, go on from any that is nearer, and
stop beyond twice the current distance, where none can be.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.tables import saved

PARTS = 4
ENTRIES = 256
ROUNDS = 4
PRECISION = 1024
# Greater whole numbers count as this, so that squared distances fit in 64 bits.
LARGEST = 1 << 25
# Neighbours looked at in one step, points searched at once, and every how many entries one is tried first.
_STEP, _POINTS, _FIRST = 8, 4096, 16


class Codebook:
    """The entries of one part, and each entry's neighbours by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries) ** 2).sum(axis=2)
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each point's nearest entry; of equally near ones, the first."""
        found = [self._search(points[lo:lo + _POINTS]) for lo in range(0, len(points), _POINTS)]
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.entries)
        first = np.arange(0, count, _FIRST)
        tried = ((points[:, None] - self.entries[first]) ** 2).sum(axis=2)
        best, distance = first[tried.argmin(axis=1)], tried.min(axis=1)
        marked = np.zeros((len(points), count), bool)
        marked[:, first] = True
        active, at = np.arange(len(points)), np.zeros(len(points), np.int64)
        while len(active):
            steps = np.minimum(at[active, None] + np.arange(_STEP), count - 1)
            others = self.neighbours[best[active, None], steps]
            near = self.gaps[best[active, None], steps] <= 4 * distance[active, None]
            row, col = np.nonzero(near & ~marked[active[:, None], others])
            point, other = active[row], others[row, col]
            marked[point, other] = True
            new = ((points[point] - self.entries[other]) ** 2).sum(axis=1)
            better = (new < distance[point]) | ((new == distance[point]) & (other < best[point]))
            point, other, new = point[better], other[better], new[better]
            order = np.lexsort((other, new, point))
            point, other, new = point[order], other[order], new[order]
            top = np.append(True, point[1:] != point[:-1]) if len(point) else np.zeros(0, bool)
            at[active] += _STEP
            best[point[top]], distance[point[top]], at[point[top]] = other[top], new[top], 0
            jumped = np.zeros(len(points), bool)
            jumped[point] = True
            active = active[jumped[active] | (near.all(axis=1) & (at[active] < count))]
        return best, distance


def _whole(vectors: pa.Array, parts: int) -> np.ndarray:
    """(row, part, position): components as whole numbers, the last part filled up with zeros."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = np.clip(np.floor(x * PRECISION), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(x, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(x), parts, -1)


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an embedding that isn't null or empty and has finite components only."""
    return vectors.filter(F.coalesce(F.size("embedding"), F.lit(0)) > 0).filter(F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[Codebook]:
    """A codebook for each part, from sound vectors of one length.

    It starts as the vectors with the smallest ids.  In each round an entry becomes the mean,
    rounded down, of the parts nearest to it; one without any stays.  Only sums of each entry reach
    the driver.
    """
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow()
    books = [Codebook(book) for book in _whole(first.column("embedding").combine_chunks(), parts).transpose(1, 0, 2)]
    width = books[0].entries.shape[1]
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts * entries, width + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    for k, points in enumerate(_whole(batch.column(0), parts).transpose(1, 0, 2)):
                        own = shared.value[k].nearest(points)[0] + k * entries
                        np.add.at(total, own, np.column_stack([points, np.ones(len(points), np.int64)]))
            at = np.flatnonzero(total[:, -1])
            yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, total[at].T)], ["entry", *names])

        names = [*(f"s{i}" for i in range(width)), "n"]
        sums = vectors.select("embedding").mapInArrow(add, ", ".join(f"{n} long" for n in ["entry", *names])).groupBy("entry").agg(
            *[F.sum(n).alias(n) for n in names]).toArrow()
        table = np.column_stack([sums[n].to_numpy() for n in names])
        part, entry = np.divmod(sums["entry"].to_numpy(), entries)
        moved = [book.entries.copy() for book in books]
        for k in range(parts):
            own = part == k
            moved[k][entry[own]] = table[own, :-1] // table[own, -1:]
        books = [Codebook(m) for m in moved]
    return books


def codebooks_digest(books: list[Codebook]) -> str:
    """Hash of all components by part, entry and position, in decimal and joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()


def encoded(vectors: DataFrame, books: list[Codebook]) -> DataFrame:
    """vec_id, label, code (two hex digits for each part) and error, the squared distance to what the code stands for."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [book.nearest(points) for book, points in
                         zip(shared.value, _whole(batch.column("embedding"), len(shared.value)).transpose(1, 0, 2))]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]),
                     pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compressed(vectors: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error (error summed over equal labels) and codebooks_sha256 of every sound vector.

    vectors needs vec_id, embedding and label; nulls are one label.  Vectors that are null or
    empty or hold null or non-finite components are left out, and so are those of
    another length than the first one by id.  Components beyond 2^15 in size count as 2^15.
    Rows that repeat an id are coded each.  Without sound vectors there are no rows.
    """
    sound = sound_vectors(vectors)
    first = sound.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(1).collect()
    sound = sound.filter(F.size("embedding") == (len(first[0]["embedding"]) if first else 0))
    books = fit_codebooks(sound) if first else []
    coded = saved(encoded(sound, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
