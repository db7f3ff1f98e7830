"""Document quality by the vote of labelled neighbours in a latent-semantic space.

Character n-grams of whole texts, weighted by inverse document frequency, are
projected on the leading singular vectors of a bounded labelled sample.  Each
document's cosine to every labelled vector is computed exactly, in blocks, and
its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.ngrams import SLOTS, SparseRows, fixed_sample, held_out, inverse_document_frequency, ngram_counts, tfidf

SIZES = (1, 2, 3)


@dataclass
class LatentNeighbours:
    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of similarity-weighted votes for label 1 among the nearest labelled vectors."""
        filled = counts.any(axis=1)
        if not len(self.labels):
            return np.where(filled, 0.5, 0.0)
        x = tfidf(counts, self.idf) @ self.projection
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
        cosine = x @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-6).astype(float)
        return np.where(filled, (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0.0)


def latent_space(sample: SparseRows, idf: np.ndarray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Projection (slot, dimension) on the sample's leading right singular vectors, and the projected sample.

    The vectors come from a random projection that repeated products with the
    sample turn towards them, so the sample's matrix is never held whole.
    """
    n, step = len(sample), 128

    def blocks():
        for lo in range(0, n, step):
            yield slice(lo, lo + step), tfidf(sample.dense(range(lo, min(lo + step, n))), idf)

    width = min(dimensions + 16, n)
    basis = np.random.default_rng(0).standard_normal((SLOTS, width)).astype(np.float32)
    for _ in range(4):
        turned = np.zeros_like(basis)
        for _, x in blocks():
            turned += x.T @ (x @ basis)
        basis = np.linalg.qr(turned)[0]
    seen = np.concatenate([x @ basis for _, x in blocks()])
    _, values, right = np.linalg.svd(seen, full_matrices=False)
    top = min(dimensions, int((values > 1e-3).sum()))
    return (basis @ right[:top].T).astype(np.float32), seen @ right[:top].T


def fit_neighbours(docs: DataFrame, labels: DataFrame, most: int = 1500, dimensions: int = 48, neighbours: int = 15) -> LatentNeighbours:
    """Learn from up to `most` documents of each label value; docs needs doc_id and text, labels doc_id and quality.

    Held-out documents and null labels teach nothing; document frequencies cover all texts.
    A document with several labels has the lowest of them.
    """
    known = labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = fixed_sample(known, "quality", most)
    sample = SparseRows(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "quality", SIZES, fold_case=False)
    idf = inverse_document_frequency(docs, SIZES, fold_case=False)
    if not len(sample):
        return LatentNeighbours(idf, np.zeros((SLOTS, 0), np.float32), np.zeros((0, 0), np.float32), np.zeros(0), neighbours)
    projection, vectors = latent_space(sample, idf, dimensions)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return LatentNeighbours(idf, projection, vectors, sample.labels.astype(float), neighbours)


def predict_quality(docs: DataFrame, model: LatentNeighbours, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from `threshold` on) for each row of docs.

    A null or empty text resembles nothing and scores 0.  Without labels every other score is one half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            score = np.clip(np.concatenate([shared.value.scores(c) for c in ngram_counts(batch.column("text"), SIZES, fold_case=False)]), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double, predicted int")
