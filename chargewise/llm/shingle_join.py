"""Near-duplicate documents by Jaccard similarity of word shingles: a grouped prefix join.

Two sets with a Jaccard similarity of t or more share one of their first
n - ceil(t * n) + 1 elements in any order that all documents keep to.  Rare
shingles come first in that order, so few documents meet.

1. Documents with equal prefixes and set sizes form one group.  Only groups are
   listed under their prefix shingles, so copies cost nothing more.
2. Groups meet under a prefix shingle that they share, but only those whose set
   sizes allow the similarity.  Groups that meet no other are done.
3. The others are expanded to their distinct sets.  A parity bitmap bounds the size of each
   pair's difference from below and rules pairs out without their texts.  What remains falls into families.
4. Within a family the sets themselves are compared, each read once.

No step lists the pairs of a group: a set that has found its cluster is not
compared with that cluster again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.clusters import BLOCK_MEMBERS, linked_nodes, shared_keys
from chargewise.llm.tables import saved
from chargewise.llm.text_arrays import shingle_sets

# Shingles are counted in this many slots; the table's size is the same for any corpus.
COUNT_SLOTS = 1 << 19


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) & (COUNT_SLOTS - 1)


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many documents hold the shingles of each slot, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            held, n = [], 0
            for values in shingle_sets(batch.column(0), size):
                held.append(values)
                n += len(values)
                if n > COUNT_SLOTS:
                    total += np.bincount(_slot(np.concatenate(held)), minlength=COUNT_SLOTS)
                    held, n = [], 0
            if held:
                total += np.bincount(_slot(np.concatenate(held)), minlength=COUNT_SLOTS)
        slots = np.flatnonzero(total)
        for lo in range(0, len(slots), 1 << 16):
            part = slots[lo:lo + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(total[part])], ["slot", "n"])

    rows = texts.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNT_SLOTS, np.uint64)
    out[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return out


def parity_bits(values: np.ndarray) -> np.ndarray:
    """Bit b says whether an odd number of values fall on b; at least two bits a value."""
    bits = 512
    while bits < 2 * len(values):
        bits *= 2
    odd = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _signatures(size: int, percent: int, counts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = counts.value
        for batch in batches:
            out = {k: [] for k in ("n_shingles", "set_key", "group_key", "prefix", "bits")}
            for values in shingle_sets(batch.column("text"), size):
                n = len(values)
                out["n_shingles"].append(n)
                if not n:
                    for k in ("set_key", "group_key", "prefix", "bits"):
                        out[k].append(None)
                    continue
                length = n - -(-percent * n // 100) + 1
                first = values[np.argsort(rank[_slot(values)], kind="stable")[:length]]
                out["set_key"].append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                out["group_key"].append(hashlib.blake2b(first.tobytes() + str(n).encode(), digest_size=16).digest())
                out["prefix"].append(first.view(np.int64))
                out["bits"].append(parity_bits(values).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out["n_shingles"], pa.int64()), pa.array(out["set_key"], pa.binary()),
                 pa.array(out["group_key"], pa.binary()), pa.array(out["prefix"], pa.list_(pa.int64())),
                 pa.array(out["bits"], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "group_key", "prefix", "bits"])
    return sign


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


class _Bitmaps:
    """Sets known by size and parity bitmap: which of them might be similar enough."""

    def __init__(self, rows: pa.Table, percent: int):
        self._hold(rows.column("n_shingles").to_numpy(), [np.frombuffer(b, np.uint64) for b in rows.column("bits").to_pylist()], percent)

    def _hold(self, sizes: np.ndarray, maps: list[np.ndarray], percent: int) -> None:
        self.percent, self.n, self.maps = percent, sizes, maps
        self.width = np.array([len(m) for m in maps])
        self.folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _at_width(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Each member's row, and the bitmaps of the members that are at least so wide, folded to that width."""
        if words not in self.folded:
            wide = np.flatnonzero(self.width >= words)
            row = np.full(len(self.maps), -1)
            row[wide] = np.arange(len(wide))
            self.folded[words] = row, np.stack([_fold(self.maps[k], words) for k in wide])
        return self.folded[words]

    def linked(self, i: int, others: np.ndarray) -> np.ndarray:
        mine, theirs = self.n[i], self.n[others]
        out = 100 * np.minimum(theirs, mine) >= self.percent * np.maximum(theirs, mine)
        # Two bitmaps are compared at the narrower one's width: at less, long texts would look alike.
        width = np.minimum(self.width[others], self.width[i])
        for words in np.unique(width[out]):
            row, maps = self._at_width(int(words))
            at = np.flatnonzero(out & (width == words))
            differ = np.bitwise_count(maps[row[others[at]]] ^ maps[row[i]]).sum(axis=1, dtype=np.int64)
            both = theirs[at] + mine
            common = np.minimum((both - differ) // 2, np.minimum(theirs[at], mine))
            out[at] = 100 * common >= self.percent * (both - common)
        return out


class _Sets(_Bitmaps):
    """Sets themselves: which of them are similar enough.  Bitmaps rule out most pairs first."""

    def __init__(self, rows: pa.Table, percent: int):
        self.sets = [np.frombuffer(b, np.uint64) for b in rows.column("shingles").to_pylist()]
        self._hold(np.array([len(s) for s in self.sets]), [parity_bits(s) for s in self.sets], percent)

    def linked(self, i: int, others: np.ndarray) -> np.ndarray:
        mine = self.sets[i]
        out = super().linked(i, others)
        for k in np.flatnonzero(out):
            other = self.sets[others[k]]
            at = np.searchsorted(mine, other)
            common = int((mine[np.minimum(at, len(mine) - 1)] == other).sum())
            out[k] = 100 * common >= self.percent * (len(mine) + len(other) - common)
        return out


def _sets_of(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to shingle sets; a text whose set is not the expected one (its id occurs twice) is left out."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [v.tobytes() for v in shingle_sets(batch.column("text"), size)]
            keep = pa.array([hashlib.blake2b(v, digest_size=16).digest() == k
                             for v, k in zip(sets, batch.column("set_key").to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("task_key"), batch.column("set_key"), pa.array(sets, pa.binary())],
                ["task_key", "node", "shingles"]).filter(keep)
    return read


def groups_of_like_size(met: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """(task_key, group) of groups that meet under a shingle, under a key for each range of set sizes.

    Similar sets differ in size by a factor of 100 / percent at most.  Ranges are that wide, and a
    group is in its own and the next, so two such groups meet in one of them.
    """
    width = 1.0001 * max(math.log(100 / percent), 1e-9)  # a little wider, since logarithms are rounded
    own = F.floor(F.log("n_shingles") / F.lit(width))
    ranged = met.join(sizes, "group").select("group", "task_key", F.explode(F.array(own, own + 1)).alias("range"))
    return shared_keys(saved(ranged.select(F.xxhash64("task_key", "range").alias("task_key"), "group"), "groups-of-like-size"), "group")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK_MEMBERS) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of percent / 100 or more.

    docs needs doc_id and text.  Returns one row per input row: doc_id,
    n_shingles (distinct runs of `size` words; a shorter text's whole sequence
    counts as one) and component_id, the smallest doc_id that links reach.
    Letters A-Z count as a-z.  Null, empty and blank texts have no shingles and
    stay alone; rows with a null id join components but never name them, unless
    all of a component's ids are null.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    counts = spark.sparkContext.broadcast(shingle_counts(docs.select("text"), size))
    signed = saved(texts.mapInArrow(
        _signatures(size, percent, counts),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_key binary, group_key binary, "
        "prefix array<long>, bits binary"), "shingle-signatures")

    full = signed.filter("n_shingles > 0")
    sets = full.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), *[
        F.first(c).alias(c) for c in ("group_key", "n_shingles", "bits")])
    sets = sets.withColumn("group", F.xxhash64("group_key"))
    listed = full.groupBy("group_key").agg(F.first("prefix").alias("prefix")).select(
        F.xxhash64("group_key").alias("group"), F.explode("prefix").alias("task_key"))
    shared = groups_of_like_size(shared_keys(listed, "group"), sets.select("group", "n_shingles").distinct(), percent)
    alike = sets.groupBy("group").count().filter("count > 1").select("group")
    own = sets.join(alike, "group").select(F.col("group").alias("task_key"), "set_key", "n_shingles", "bits")
    candidates = saved(shared.join(sets, "group").select(own.columns).unionByName(own), "shingle-candidates")
    families = linked_nodes(candidates.withColumnRenamed("set_key", "node"), _Bitmaps, percent, block)

    wanted = families.withColumnRenamed("node", "set_key").join(sets, "set_key").select(
        F.col("doc_id").alias("_id"), F.col("set_key"), F.xxhash64("cluster").alias("task_key"))
    members = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))).select("task_key", "set_key", "text")
    members = saved(members.mapInArrow(_sets_of(size), "task_key long, node binary, shingles binary"), "shingle-sets")
    found = linked_nodes(members, _Sets, percent, block)

    placed = sets.select("set_key", "doc_id").join(found.withColumnRenamed("node", "set_key"), "set_key")
    named = placed.join(placed.groupBy("cluster").agg(F.min("doc_id").alias("component_id")), "cluster").select("set_key", "component_id").unionByName(
        sets.join(found.withColumnRenamed("node", "set_key"), "set_key", "left_anti").select("set_key", F.col("doc_id").alias("component_id")))
    return signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
