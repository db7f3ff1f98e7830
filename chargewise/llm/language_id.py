"""The language of whole texts, by multinomial logistic regression on character n-grams.

The model is sparse: follow-the-regularised-leader with elastic-net penalties
leaves most weights at zero.  It learns on the driver from a bounded sample of
labelled documents; document frequencies come from all texts, and every text is
scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.ngrams import SLOTS, SparseRows, fixed_sample, held_out, inverse_document_frequency, ngram_counts, tfidf

SIZES = (1, 2, 3)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax(tfidf(counts, self.idf) @ self.weights / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def follow_leader(sample: SparseRows, idf: np.ndarray, rows: np.ndarray, truth: np.ndarray, classes: int, *, rate: float = 1.0,
                  l1: float = 0.01, l2: float = 0.01, passes: int = 6, batch: int = 64) -> np.ndarray:
    """Weights (slot, class) that follow the regularised leader over the rows, each coordinate with its own rate."""
    lean = np.zeros((SLOTS, classes), np.float32)
    squares = np.zeros_like(lean)
    rng = np.random.default_rng(0)

    def leader() -> np.ndarray:
        return np.where(np.abs(lean) <= l1, 0, -(lean - np.sign(lean) * l1) / ((1e-3 + np.sqrt(squares)) / rate + l2))

    for _ in range(passes):
        order = rng.permutation(len(rows))
        for lo in range(0, len(rows), batch):
            part = order[lo:lo + batch]
            x = tfidf(sample.dense(rows[part]), idf)
            weights = leader()
            error = softmax(x @ weights)
            error[np.arange(len(part)), truth[part]] -= 1
            slope = x.T @ error.astype(np.float32)
            grown = squares + slope * slope
            lean += slope - (np.sqrt(grown) - np.sqrt(squares)) / rate * weights
            squares = grown
    return leader().astype(np.float32)


def fit_language_model(docs: DataFrame, most: int = 800) -> LanguageModel:
    """Learn from up to `most` documents of each language; docs needs doc_id, text and lang.

    Held-out documents and null labels teach nothing.  A fifth of the sample only sets
    the temperature, so that scores match how often predictions are right.
    """
    chosen = fixed_sample(docs.filter(~held_out(F.col("doc_id")) & F.col("text").isNotNull()), "lang", most)
    sample = SparseRows(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "lang", SIZES)
    idf = inverse_document_frequency(docs, SIZES)
    languages = sorted(set(sample.labels))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((SLOTS, len(languages)), np.float32), idf, 1.0)
    truth = np.array([languages.index(x) for x in sample.labels])
    last = np.arange(len(sample)) % 5 == 4
    learned = np.flatnonzero(~last)
    weights = follow_leader(sample, idf, learned, truth[learned], len(languages))
    temperature = 1.0
    if last.any():
        checked = np.flatnonzero(last)
        scores = np.concatenate([tfidf(sample.dense(checked[lo:lo + 128]), idf) @ weights for lo in range(0, len(checked), 128)])
        loss = {t: -np.log(softmax(scores / t)[np.arange(len(checked)), truth[checked]] + 1e-12).mean() for t in np.geomspace(0.05, 5, 60)}
        temperature = float(min(loss, key=loss.get))
    return LanguageModel(languages, weights, idf, temperature)


def _lettered(texts: pa.Array) -> np.ndarray:
    """Which texts hold a letter of any script."""
    ascii_letter = pa.compute.match_substring_regex(texts, "[A-Za-z]").fill_null(False).to_numpy(zero_copy_only=False).copy()
    for i in np.flatnonzero(~ascii_letter):
        ascii_letter[i] = any(c.isalpha() for c in texts[int(i)].as_py() or "")
    return ascii_letter


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred and score (its probability) for each row of docs.

    A null text, or one without a letter, is `und` with a score of 1; so is every
    text if no document was labelled, with a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("text")
            names, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if m.languages:
                found = np.concatenate([m.probabilities(c) for c in ngram_counts(texts, SIZES)])
                names, score = np.array(m.languages, object)[found.argmax(axis=1)], found.max(axis=1).astype(float)
                blank = ~_lettered(texts)
                names[blank], score[blank] = UNKNOWN, 1.0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()),
                                              pa.array(np.clip(score, 0, 1))], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double")
