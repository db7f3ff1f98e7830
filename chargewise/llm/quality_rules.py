"""Quality rules: repetition and length limits, then likeness to trusted text.

A text's character n-grams are hashed to slots.  The mean logarithm of how much
likelier its slots are in trusted text than in the whole corpus tells whether
it reads like trusted text; a fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.ngrams import ngram_counts, slot_totals
from chargewise.llm.text_arrays import mix, shingles, span_hashes, text_blocks, word_bounds

SIZES = (2, 3)
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _again(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice or more in their text, and which have an equal one earlier in it."""
    own = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    later = np.zeros(len(own), bool)
    later[order[1:]] = same
    twice = later.copy()
    twice[order[:-1]] |= same
    return twice, later


def text_metrics(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines, words in repeated five-word windows."""
    for lo, hi, data, offsets in text_blocks(texts):
        n = hi - lo
        starts, ends, first = word_bounds(data, offsets)
        total = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        in_words = np.concatenate([[0], np.cumsum(total[ends] - total[starts])])[first]
        symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])[offsets]

        breaks = np.flatnonzero(data == 10)
        begin = np.union1d(offsets[:-1], breaks + 1)
        text = np.searchsorted(offsets, begin, "right") - 1
        finish = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begin)], offsets[np.minimum(text + 1, n)])
        worded = np.searchsorted(starts, begin) < np.searchsorted(starts, finish)
        begin, finish, text = begin[worded], finish[worded], text[worded]
        _, later = _again(span_hashes(data, begin, finish), text)

        runs, at = shingles(span_hashes(data, starts, ends), first, 5)
        text_of_run = np.repeat(np.arange(n), np.diff(at))
        twice, _ = _again(runs, text_of_run)
        begins = (first[:-1][text_of_run] + np.arange(len(runs)) - at[text_of_run])[twice]
        cover = np.zeros(len(starts) + 6, np.int64)
        np.add.at(cover, begins, 1)
        np.add.at(cover, begins + 5, -1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:len(starts)] > 0)])[first]
        yield np.stack([np.diff(first), np.diff(in_words), np.diff(symbols), np.bincount(text[later], minlength=n),
                        np.diff(covered)], axis=1)


# Hashed ids that the bitmap of `among` tells apart; it takes 8 MB.
ID_SLOTS = 1 << 26


def among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id is in ids, any number of them.

    A bitmap of hashed ids, of a fixed size, goes to every task first.  So only the
    wanted rows, and a few that share a hash with them, are shuffled for the exact join.
    That join is an inner one, as Spark would carry out a semi join before the bitmap's, and
    is merged at any size, as ids have no bound.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    bitmaps = ids.select(slot.alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))
    place = F.bitmap_bit_position("_slot")
    octet = F.conv(F.hex(F.substring("_bits", F.expr("int(bitmap_bit_position(_slot) div 8 + 1)"), F.lit(1))), 16, 10).cast("int")
    likely = docs.withColumn("_slot", slot).join(F.broadcast(bitmaps), F.bitmap_bucket_number("_slot") == F.col("_bucket")).filter(
        F.getbit(octet, (place % 8).cast("int")) == 1)
    return likely.select(docs.columns).join(ids.select("doc_id").distinct().hint("merge"), "doc_id").select(docs.columns)


def likeness(docs: DataFrame, trusted: DataFrame, prior: float = 1e5) -> np.ndarray:
    """Each slot's log ratio of its probability in trusted text to that in all of docs.

    trusted holds doc_ids, any number of them.  Slots rare in the trusted text lean
    towards a ratio of one, by `prior` n-grams.
    """
    def count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for counts in ngram_counts(batch.column("text"), SIZES, fold_case=False):
            yield counts.sum(axis=0, keepdims=True)

    chosen = among(docs.select("doc_id", "text"), trusted)
    raw, good = (slot_totals(rows.select("text"), count, ["n"])[0] for rows in (docs, chosen))
    share = (raw + 1) / (raw + 1).sum()
    return np.log((good + prior * share) / (good.sum() + prior) / share).astype(np.float32)


def _rating(texts: pa.Array, ratio: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Metrics, score, base_failed and kept of each text."""
    metrics = np.concatenate(list(text_metrics(texts)))
    score = np.concatenate([c @ ratio / np.maximum(c.sum(axis=1), 1) for c in ngram_counts(texts, SIZES, fold_case=False)]).astype(float)
    failed = (metrics[:, 0] < 10) | (100 * metrics[:, 4] > 20 * metrics[:, 0])
    return metrics, score, failed, ~failed & (score >= threshold)


def rated(docs: DataFrame, trusted: DataFrame, threshold: float = -0.2) -> DataFrame:
    """doc_id, the metrics, `score` (mean log ratio), base_failed and kept, a row for each row of docs.

    base_failed: fewer than 10 words, or over a fifth of the words stand in
    five-word windows that the text repeats.  kept: not base_failed and a score of at
    least `threshold`.  A null or empty text has no words and fails.
    """
    ratio = docs.sparkSession.sparkContext.broadcast(likeness(docs, trusted))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                metrics, score, failed, kept = _rating(batch.column("text"), ratio.value, threshold)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(m, pa.int64()) for m in metrics.T), pa.array(score), pa.array(failed),
                     pa.array(kept)], ["doc_id", *METRICS, "score", "base_failed", "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        rate, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in METRICS)
        + ", score double, base_failed boolean, kept boolean")


def good_documents(docs: DataFrame, trusted: DataFrame, threshold: float = -0.2) -> DataFrame:
    """The rows of docs that `rated` keeps, with all their columns."""
    ratio = docs.sparkSession.sparkContext.broadcast(likeness(docs, trusted))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_rating(batch.column("text"), ratio.value, threshold)[3]))

    return docs.mapInArrow(keep, docs.schema)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The ids of all documents labelled good and not toxic."""
    return labels.filter("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id")
