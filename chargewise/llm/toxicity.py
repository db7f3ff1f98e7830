"""Toxicity of whole texts: subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams and itself, so a misspelling that was never
seen still shares most vectors with the word it hides.  Embeddings and the linear
layer are trained together, on the driver, from a bounded labelled sample.  A text is as toxic as
its most toxic passage of a few words, since a long text would dilute an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.ngrams import characters, fixed_sample, held_out
from chargewise.llm.text_arrays import LOWER, mix, span_hashes, text_blocks, word_bounds

SLOTS = 1 << 17
DIMENSIONS = 16
SIZES = (3, 4, 5)
# Words in a passage; passages overlap by half.
PASSAGE = 12


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the words' character n-grams and of the words themselves, and the word each belongs to."""
    length = ends - starts + 1
    at = np.concatenate([[0], np.cumsum(length)])
    spaced = np.full(at[-1] + 1, 32, np.uint8)
    inner = np.ones(len(spaced), bool)
    inner[at] = False
    spaced[inner] = data[np.repeat(starts - at[:-1] - 1, length)[inner[:-1]] + np.flatnonzero(inner)]
    codes = characters(spaced, np.array([0, len(spaced)]))[0]
    gap = codes == 32
    word = np.cumsum(gap) - 1
    slots, words = [(span_hashes(data, starts, ends) % SLOTS).astype(np.int64)], [np.arange(len(starts))]
    for size in SIZES:
        n = len(codes) - size + 1
        if n < 1:
            continue
        whole = word[:n] == word[size - 2:n + size - 2]  # no gap but at either end
        begin = np.flatnonzero(whole)
        h = np.full(len(begin), size, np.uint64)
        for k in range(size):
            h = mix(h + codes[begin + k])
        slots.append((h % SLOTS).astype(np.int64))
        words.append(word[begin])
    return np.concatenate(slots), np.concatenate(words)


@dataclass
class TextWords:
    """Texts as numbers of distinct words, and the slots of those words."""

    words: np.ndarray
    first: np.ndarray
    slots: np.ndarray
    word_of_slot: np.ndarray
    distinct: int

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> TextWords:
        data = LOWER[data]
        starts, ends, first = word_bounds(data, offsets)
        _, at, words = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        order = np.argsort(at)
        rank = np.empty(len(at), np.int64)
        rank[order] = np.arange(len(at))
        return cls(rank[words], first, *subwords(data, starts[at[order]], ends[at[order]]), len(at))

    def passages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word of each passage, the word after its last, and its text."""
        n = np.diff(self.first)
        count = np.maximum(-(-n // (PASSAGE // 2)) - 1, np.minimum(n, 1))
        text = np.repeat(np.arange(len(n)), count)
        begin = self.first[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * (PASSAGE // 2)
        return begin, np.minimum(begin + PASSAGE, self.first[1:][text]), text

    def means(self, value: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The mean of the slots' values over runs of words."""
        total = np.bincount(self.word_of_slot, value[self.slots], self.distinct)[self.words]
        count = np.bincount(self.word_of_slot, minlength=self.distinct)[self.words]
        total, count = (np.concatenate([[0], np.cumsum(x)]) for x in (total, count))
        return (total[end] - total[begin]) / (count[end] - count[begin])


@dataclass
class ToxicityModel:
    """The linear layer applied to each slot's embedding; averages of these are the softmax's margin for toxic."""

    margin: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        texts = TextWords.of(data, offsets)
        begin, end, text = texts.passages()
        top = np.full(len(offsets) - 1, -np.inf)
        if len(text):
            np.maximum.at(top, text, texts.means(self.margin, begin, end) + self.bias)
        return 1 / (1 + np.exp(-np.clip(top, -700, 700))) * np.isfinite(top)


def train(texts: TextWords, toxic: np.ndarray, passes: int = 10, rate: float = 0.5, batch: int = 64) -> ToxicityModel:
    """Learn embeddings and linear softmax together, once from whole texts, then from each text's most toxic passage."""
    rng = np.random.default_rng(11)
    vectors = rng.uniform(-1, 1, (SLOTS, DIMENSIONS)) / DIMENSIONS
    layer, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    slot_squares, layer_squares, bias_squares = np.full(SLOTS, 1e-8), np.full(layer.shape, 1e-8), np.full(2, 1e-8)
    by_word = np.argsort(texts.word_of_slot, kind="stable")
    slots = texts.slots[by_word]
    count = np.bincount(texts.word_of_slot, minlength=texts.distinct)
    start = np.cumsum(count) - count
    begin, end, text = texts.passages()
    worded = np.flatnonzero(np.diff(texts.first))
    share = np.array([0.5 / max((toxic[worded] == k).sum(), 1) for k in (0, 1)]) * len(worded)

    for turn in range(passes):
        if turn == 0:
            lo, hi = texts.first[worded], texts.first[worded + 1]
        else:
            margin = texts.means(vectors @ (layer[:, 1] - layer[:, 0]), begin, end)
            order = np.lexsort((margin, text))
            top = order[np.append(text[order][1:] != text[order][:-1], True)]
            lo, hi = begin[top], end[top]
        for part in np.array_split(rng.permutation(len(worded)), -(-len(worded) // batch)):
            size = hi[part] - lo[part]
            row = np.repeat(np.arange(len(part)), size)
            word = texts.words[np.arange(len(row)) + np.repeat(lo[part] - (np.cumsum(size) - size), size)]
            many = count[word]
            bag = slots[np.arange(many.sum()) + np.repeat(start[word] - (np.cumsum(many) - many), many)]
            owner = np.repeat(row, many)
            # Distinct slots of each bag with their weight in its average.
            pair, weight = np.unique(owner * SLOTS + bag, return_counts=True)
            owner, bag = np.divmod(pair, SLOTS)
            weight = weight / np.bincount(owner, weight)[owner]
            used, place = np.unique(bag, return_inverse=True)
            mean = np.zeros((len(part), DIMENSIONS))
            spread = vectors[bag] * weight[:, None]
            for d in range(DIMENSIONS):
                mean[:, d] = np.bincount(owner, spread[:, d], len(part))
            score = mean @ layer + bias
            error = np.exp(score - score.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            truth = toxic[worded[part]]
            error[np.arange(len(part)), truth] -= 1
            error *= share[truth][:, None] / len(part)
            back = error @ layer.T
            slope = np.stack([np.bincount(place, weight * back[owner, d], len(used)) for d in range(DIMENSIONS)], axis=1)
            for value, square, change in ((layer, layer_squares, mean.T @ error), (bias, bias_squares, error.sum(axis=0))):
                square += change ** 2
                value -= rate * change / np.sqrt(square) / 10
            slot_squares[used] += (slope ** 2).mean(axis=1)
            vectors[used] -= rate * slope / np.sqrt(slot_squares[used])[:, None]
    return ToxicityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 2000) -> ToxicityModel:
    """Learn from up to `most` documents of each label value; docs needs doc_id and text, labels doc_id and toxic.

    Held-out documents and null labels teach nothing.  A document labelled both ways counts as toxic.
    """
    known = labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = fixed_sample(known, "toxic", most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow().combine_chunks()
    toxic = sample["toxic"].to_numpy().astype(np.int64)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(SLOTS, np.float32), 700.0 if toxic.any() else -700.0)
    # In an order of their own, so that a run doesn't depend on how tasks end.
    sample = sample.sort_by([("toxic", "ascending"), ("text", "ascending")])
    texts = sample["text"].combine_chunks()
    (_, _, data, offsets), = text_blocks(texts, size=1 << 62)
    return train(TextWords.of(data, offsets), sample["toxic"].to_numpy().astype(np.int64))


def predict_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from `threshold` on) for each row of docs.

    A null text, or one without a word, scores 0.  If all labels were equal, every
    text with a word gets that label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = np.concatenate([shared.value.scores(data, offsets) for _, _, data, offsets in text_blocks(batch.column("text"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double, predicted int")
