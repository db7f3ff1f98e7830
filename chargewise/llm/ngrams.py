"""Hashed character n-grams of whole texts, counted in a table of fixed width."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewise.llm.text_arrays import BLOCK_BYTES, LOWER, text_blocks

SLOTS = 1 << 15
# Texts counted at once; bounds the memory that short texts take.
_TEXTS = 128
# Groups of ids from which a sample takes equal shares.
SAMPLE_GROUPS = 16
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points and each text's first index among them."""
    leads = (data & 0xC0) != 0x80
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    total = np.concatenate([[0], np.cumsum(leads)])
    if len(codes) != total[-1]:  # bytes that aren't UTF-8 count as characters
        return data.astype(np.uint32), offsets
    return codes, total[offsets]


def _parts(data: np.ndarray, offsets: np.ndarray, overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Code points, the texts' first indexes among them, and how many of them were in the part before.

    A block of several texts is one part.  A text longer than a block comes in parts
    of a block's size, each led by the last `overlap` characters before it.
    """
    if len(offsets) > 2 or len(data) <= BLOCK_BYTES:
        yield *characters(data, offsets), 0
        return
    before = np.zeros(0, np.uint32)
    lo = 0
    while lo < len(data):
        hi = min(lo + BLOCK_BYTES, len(data))
        while hi < len(data) and data[hi] & 0xC0 == 0x80:  # not within a character
            hi += 1
        codes = np.concatenate([before, characters(data[lo:hi], np.array([0, hi - lo]))[0]])
        yield codes, np.array([0, len(codes)]), len(before)
        before = codes[max(len(codes) - overlap, 0):]
        lo = hi


def ngram_counts(texts: pa.Array, sizes: Sequence[int], fold_case: bool = True) -> Iterator[np.ndarray]:
    """For runs of texts, how often n-grams of each text fall on each slot: a row a text.

    Memory is bounded at any length of text, but for the text itself.
    """
    for lo, hi, data, offsets in text_blocks(texts, most=_TEXTS):
        total = np.zeros((hi - lo) * SLOTS, np.int64)
        for codes, first, known in _parts(LOWER[data] if fold_case else data, offsets, max(sizes) - 1):
            text = np.repeat(np.arange(hi - lo, dtype=np.int64) * SLOTS, np.diff(first))
            for size in sizes:
                start = max(known - size + 1, 0)  # n-grams before it ended in the part before
                grams = len(codes) - size + 1 - start
                if grams <= 0:
                    continue
                h = np.full(grams, size * 0x632BE5AB & 0xFFFFFFFF, np.uint32)
                for k in range(size):
                    h += (codes[start + k:start + k + grams] + np.uint32(1)) * _FACTORS[k]
                    h ^= h >> np.uint32(15)
                    h *= np.uint32(0x2C1B3C6D)
                own = text[start:start + grams]
                slot = own + (h >> np.uint32(17))
                if size > 1:
                    slot = slot[own == text[start + size - 1:]]
                total += np.bincount(slot, minlength=len(total))
        yield total.reshape(hi - lo, SLOTS).astype(np.float32)


def slot_totals(rows: DataFrame, measure, names: Sequence[str]) -> np.ndarray:
    """Sums over all rows of what `measure` finds in each batch: arrays of (len(names), SLOTS).

    Each task sends one row a slot, so the size doesn't grow with the texts, and
    Spark adds them up; the result's size is fixed.
    """
    count = len(names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, SLOTS))
        for batch in batches:
            for found in measure(batch):
                total += found
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS, dtype=np.int32)), *map(pa.array, total)], ["slot", *names])

    sums = (rows.mapInArrow(add, "slot int, " + ", ".join(f"{n} double" for n in names))
            .groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
    out = np.zeros((count, SLOTS))
    if len(sums):
        out[:, sums["slot"].to_numpy()] = [sums[n].to_numpy() for n in names]
    return out


def inverse_document_frequency(docs: DataFrame, sizes: Sequence[int], fold_case: bool = True) -> np.ndarray:
    """log((1 + documents) / (1 + documents with the slot)) + 1, over all texts."""
    def found(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for counts in ngram_counts(batch.column("text"), sizes, fold_case):
            yield np.stack([(counts > 0).sum(axis=0), np.full(SLOTS, len(counts))])

    having, everything = slot_totals(docs.select("text"), found, ["having", "everything"])
    return (np.log((1 + everything) / (1 + having)) + 1).astype(np.float32)


class SparseRows:
    """Counts of a bounded sample of texts, held on the driver, with one label each."""

    def __init__(self, rows: DataFrame, label: str, sizes: Sequence[int], fold_case: bool = True):
        """rows: text and a string or number `label`; all of it is read."""
        label_type = rows.schema[label].dataType.simpleString()

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots, values = [], []
                for counts in ngram_counts(batch.column("text"), sizes, fold_case):
                    for row in counts:
                        at = np.flatnonzero(row)
                        slots.append(at.astype(np.int32).tobytes())
                        values.append(row[at].tobytes())
                yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(slots, pa.binary()), pa.array(values, pa.binary())],
                                                 ["label", "slots", "counts"])

        found = rows.select("text", F.col(label).alias("label")).mapInArrow(
            count, f"label {label_type}, slots binary, counts binary").toArrow().to_pandas()
        # In an order of their own, so that a run doesn't depend on how tasks end.
        found = found.iloc[np.argsort([hashlib.blake2b(a + b, digest_size=8).digest() for a, b in zip(found["slots"], found["counts"])])]
        self.labels = found["label"].to_numpy()
        self.slots = [np.frombuffer(b, np.int32) for b in found["slots"]]
        self.counts = [np.frombuffer(b, np.float32) for b in found["counts"]]

    def __len__(self) -> int:
        return len(self.labels)

    def dense(self, rows: Sequence[int]) -> np.ndarray:
        out = np.zeros((len(rows), SLOTS), np.float32)
        for k, i in enumerate(rows):
            out[k, self.slots[i]] = self.counts[i]
        return out


def tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of unit length: log(1 + count) times the slot's inverse document frequency."""
    x = np.log1p(counts)
    x *= idf
    return x / np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-12)[:, None]


def held_out(doc_id: Column) -> Column:
    """Whether a document is never learned from: a fifth, by the checksum of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fixed_sample(rows: DataFrame, by: str, most: int) -> DataFrame:
    """doc_id and `by` of up to `most` rows for each value of `by`: an equal share of each group of ids, by hash.

    Shares are small enough for Spark to apply the limit before the shuffle too, so
    a common value doesn't bring all its rows to one task.
    """
    groups = min(SAMPLE_GROUPS, most)
    rows = rows.filter(F.col("doc_id").isNotNull() & F.col(by).isNotNull()).select("doc_id", by)
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    first = Window.partitionBy(by, "_group").orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id")
    return rows.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= most // groups).drop("_n", "_group")
