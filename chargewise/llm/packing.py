"""Token sequences of a fixed capacity, filled with whole documents as tightly as possible.

Each document is tokenized where it lies.  Only lengths travel: pieces are
dealt at random over shards of bounded size, and each shard is packed by best
fit and then improved by local search.  A random shard of several thousand
lengths packs as well as the whole, so a shard costs at most one bin more.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.tables import saved
from chargewise.llm.text_arrays import BLOCK_BYTES, IS_SPACE, mix, span_hashes, text_blocks

SHARD_PIECES = 10_000
# Distinct words whose ids a task remembers.
REMEMBERED = 1_000_000


# Tokenizer files write each byte as a visible character: itself, or the next one from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {
    chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
# How byte-level vocabularies part a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelEncoder:
    """Token ids of many texts with a byte-level vocabulary, each distinct word encoded once.

    Such vocabularies never join a visible character with white space after it,
    so a text may be cut there and its parts encoded apart.
    """

    def __init__(self, definition: str):
        """definition: a tokenizer file of the `tokenizers` library, byte-level BPE with ids in merge order."""
        model = json.loads(definition)
        ids = {bytes(_BYTE_OF[c] for c in token): i for token, i in model["model"]["vocab"].items()
               if all(c in _BYTE_OF for c in token)}
        # A special token's name in a text stands for that token, as in the `tokenizers` library.
        special = {added["content"]: added["id"] for added in model.get("added_tokens", [])}
        for name in special:
            ids.pop(name.encode(), None)
        merged = [ids.get(bytes(_BYTE_OF[c] for c in "".join(pair if isinstance(pair, list) else pair.split(" "))))
                  for pair in model["model"]["merges"]]
        if model["pre_tokenizer"]["type"] != "ByteLevel" or None in merged or merged != sorted(merged):
            raise ValueError("not a byte-level vocabulary with ids in merge order")
        self.encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens=special)
        self.width = np.zeros(max(*ids.values(), *special.values()) + 1, np.int64)
        self.width[list(ids.values())] = [len(token) for token in ids]
        self.width[list(special.values())] = [len(name.encode()) for name in special]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.at, self.count, self.words = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32), 0
        self.pool, self.used = np.zeros(1 << 18, np.uint32), 0

    def _remember(self, hashes: list[int], ids: np.ndarray, counts: np.ndarray) -> None:
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        while self.words + len(hashes) > len(self.at):
            self.at, self.count = (np.concatenate([x, np.zeros_like(x)]) for x in (self.at, self.count))
        new = slice(self.words, self.words + len(hashes))
        self.pool[self.used:self.used + len(ids)] = ids
        self.at[new], self.count[new] = self.used + np.cumsum(counts) - counts, counts
        self.known.update(zip(hashes, range(new.start, new.stop)))
        self.used, self.words = self.used + len(ids), new.stop

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and each text's first index among them (one more at the end)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        # The character before a cut is surely no white space: visible ASCII, or two bytes from U+00C0 on.
        visible = (data > 32) & (data < 127)
        visible[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        cut = np.zeros(len(data), bool)
        cut[1:] = IS_SPACE[data[1:]] & visible[:-1]
        filled = offsets[:-1][np.diff(offsets) > 0]
        cut[filled] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, where, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if self.words + len(hashes) > REMEMBERED:
            self._forget()
        names = hashes.tolist()
        index = np.array([self.known.get(h, -1) for h in names])
        new = np.flatnonzero(index < 0)
        if len(new):
            s, e = starts[where[new]], ends[where[new]]
            inner = IS_SPACE[data[s]] & visible[e - 1]
            for group, apart in ((new[inner], False), (new[~inner], True)):
                if len(group):
                    self._encode_new(data, starts[where[group]], ends[where[group]], [names[i] for i in group], apart)
            index[new] = [self.known[names[i]] for i in new]
        index = index[which]
        counts = self.count[index]
        total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        ids = self.pool[np.repeat(self.at[index] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

    def _encode_new(self, data, starts, ends, hashes: list[int], apart: bool) -> None:
        raw = data.tobytes()
        parts = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        if apart:
            ids = [self.encoding.encode(p.decode("utf-8", "replace"), allowed_special="all") for p in parts]
            flat, counts = np.array([x for i in ids for x in i], np.uint32), np.array([len(i) for i in ids])
        else:
            flat = np.array(self.encoding.encode(b"".join(parts).decode("utf-8", "replace"), allowed_special="all"), np.uint32)
            counts = np.diff(np.searchsorted(np.cumsum(self.width[flat]), np.cumsum(ends - starts)) + 1, prepend=0)
        self._remember(hashes, flat, counts)


def _pieces_of(definition, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(definition.value)
        context = TaskContext.get()
        seen = (context.partitionId() if context else 0) << 40
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column("text"), 4 * BLOCK_BYTES):
                ids, first = encoder.encode(data, offsets)
                rows: list[tuple[int, int, int, int, int]] = []
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    start, end, piece = 0, (len(own) - 1) % capacity + 1, 0
                    while start < len(own):
                        rows.append((lo + i, piece, start, end - start, zlib.crc32(own[start:end].tobytes())))
                        start, end, piece = end, end + capacity, piece + 1
                row, *rest = zip(*rows)
                order = mix(np.arange(seen, seen + len(rows), dtype=np.uint64)).view(np.int64)
                seen += len(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), *(pa.array(x, t) for x, t in zip(
                        rest, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))), pa.array(order)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "dealt"])
    return cut


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Documents as runs of at most `capacity` token ids, each document ending with `end_id`.

    Only a longer document is cut; its first piece takes what is left over.  A
    null or empty text is the end id alone.  ids_crc32 is the checksum of the ids as
    little-endian 32-bit numbers; `dealt` is a random number for spreading pieces.
    """
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _pieces_of(definition, capacity, end_id),
        f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, dealt long")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Each item's bin: longest first, into the fullest bin that has room."""
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set while a bin has room r
    count = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = some >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                some &= ~(1 << room)
        else:
            b, room = count, capacity
            count += 1
        bins[i] = b
        by_room[room - n].append(b)
        some |= 1 << (room - n)
    return bins


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search: empty bins by moving their items into fuller bins or exchanging them for shorter ones.

    One item, or two for one, leave the emptiest bin for a bin at least as full;
    the sum of squared fills grows with each step, so the search ends.
    """
    bins = bins.copy()
    lengths = lengths.astype(np.int64)
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    emptied = True
    while emptied and (fill > 0).sum() > least:
        emptied = False
        for v in np.argsort(fill, kind="stable").tolist():
            if not 0 < fill[v] < capacity:
                continue
            while fill[v]:
                own = np.flatnonzero(bins == v)
                own = own[np.argsort(-lengths[own], kind="stable")][:8]
                room = np.where((fill > 0) & (fill >= fill[v]), capacity - fill, -1)
                room[v] = -1
                step = None
                for i in own:
                    fits = np.where(room >= lengths[i], room, capacity + 1)
                    b = int(np.argmin(fits))
                    if fits[b] <= capacity:
                        step = ([i], None, b)
                        break
                if step is None:
                    reach = np.where(room[bins] >= 0, lengths + room[bins], -1)
                    offers = [[i] for i in own] + [[i, j] for k, i in enumerate(own) for j in own[k + 1:]]
                    best = 0
                    for offer in offers:
                        x = int(lengths[offer].sum())
                        gives = np.where((reach >= x) & (lengths < x), x - lengths, 0)
                        j = int(np.argmax(gives))
                        if gives[j] > best:
                            best, step = int(gives[j]), (offer, j, int(bins[j]))
                if step is None:
                    break
                offer, back, b = step
                moved = int(lengths[offer].sum()) - (int(lengths[back]) if back is not None else 0)
                bins[offer] = b
                if back is not None:
                    bins[back] = v
                fill[b] += moved
                fill[v] -= moved
            if not fill[v]:
                emptied = True
                if (fill > 0).sum() <= least:
                    break
    return bins


def packed_sequences(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0,
                     shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Every piece of every document with its place: sequence_id and offset, without gaps.

    See token_pieces for the other columns and for null, empty and long texts.
    Rows that repeat an id are packed as documents of their own.
    """
    pieces = saved(token_pieces(docs, tokenizer_json, capacity, end_id), "token-pieces")
    full = pieces.filter(F.col("length") == capacity)
    short = pieces.filter(F.col("length") < capacity)
    shards = max(1, -(-short.count() // shard_pieces))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("dealt", ignore_index=True)
        lengths = shard["length"].to_numpy()
        bins = improve(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        b, n = bins[order], lengths[order]
        before = np.cumsum(n) - n
        new = np.r_[True, b[1:] != b[:-1]]
        out = shard.iloc[order]
        return out.assign(sequence_id=(out["shard"].to_numpy() << 32) + b,
                          offset=before - np.maximum.accumulate(np.where(new, before, 0)))[columns]

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    types = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, "
    dealt = short.withColumn("shard", F.pmod("dealt", F.lit(shards)))
    packed = dealt.groupBy("shard").applyInPandas(pack, types + "sequence_id long, offset long")
    alone = full.select(*columns[:5], (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                        F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)
