"""Learned operators against plain versions on small data; all texts are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chargewise.llm import ngrams
from chargewise.llm.language_id import fit_language_model, predict_languages
from chargewise.llm.neighbour_quality import SIZES, fit_neighbours, predict_quality
from chargewise.llm.ngrams import SLOTS, ngram_counts
from chargewise.llm.quality_rules import among

WORDS = {"en": "the water and this that with house from good day".split(), "de": "das Wasser und dieser mit Haus vom guten Tag schön".split(),
         "fr": "cette eau avec maison depuis bonjour été le français".split()}


def _texts(count, seed=1):
    rng = np.random.default_rng(seed)
    return [(i, (lang := ("en", "de", "fr")[i % 3]), " ".join(rng.choice(WORDS[lang], rng.integers(8, 60)))) for i in range(count)]


def test_languages_of_held_out_and_odd_texts(spark):
    rows = _texts(300)
    docs = spark.createDataFrame([(i, None if i % 7 == 0 else lang, text, "extra") for i, lang, text in rows], "doc_id long, lang string, text string, score string")
    model = fit_language_model(docs)
    truth = {i: lang for i, lang, _ in rows}
    found = predict_languages(docs, model).filter("held_out").collect()
    assert len(found) > 40 and sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, "the water " * 30_000), (4, "das Wasser und")], "doc_id long, text string")
    assert [(r.lang_pred, r.score == 1.0) for r in predict_languages(odd.coalesce(1), model).collect()][:3] == [("und", True)] * 3
    assert [r.lang_pred for r in predict_languages(odd.coalesce(1), model).collect()][3:] == ["en", "de"]
    assert predict_languages(docs.limit(0), fit_language_model(docs.limit(0))).count() == 0


def test_probabilities_are_a_softmax_of_plain_sums(spark):
    docs = spark.createDataFrame([(i, lang, text) for i, lang, text in _texts(60)], "doc_id long, lang string, text string")
    model = fit_language_model(docs)
    (counts,) = ngram_counts(docs.select("text").toArrow()["text"].combine_chunks(), SIZES)
    for row, got in zip(counts, model.probabilities(counts)):
        x = np.array([np.log1p(row[s]) * model.idf[s] for s in range(SLOTS)])
        margin = (x / np.linalg.norm(x)) @ model.weights / model.temperature
        score = np.exp(margin - margin.max())
        assert got == pytest.approx(score / score.sum(), abs=1e-4)


def _quality(spark):
    rng = np.random.default_rng(2)
    rows = [(i, text if i % 4 else " ".join("zq#xk%"[k] * 3 for k in rng.integers(0, 6, 30))) for i, _, text in _texts(400)]
    labels = [(i, int(i % 4 != 0)) for i in range(400)] + [(3, 1), (8, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_neighbours_vote_by_similarity(spark):
    docs, labels = _quality(spark)
    model = fit_neighbours(docs, labels, neighbours=5)
    (counts, *_) = ngram_counts(docs.select("text").toArrow()["text"].combine_chunks(), SIZES, fold_case=False)
    for row, got in zip(counts[:40], model.scores(counts[:40])):
        x = np.log1p(row) * model.idf @ model.projection
        cosine = model.vectors @ x / np.linalg.norm(x)
        votes = sorted(zip(cosine, model.labels), reverse=True)[:5]
        assert got == pytest.approx(sum(max(c, 1e-6) * label for c, label in votes) / sum(max(c, 1e-6) for c, _ in votes), abs=0.02)


def test_quality_of_held_out_and_odd_texts(spark):
    docs, labels = _quality(spark)
    model = fit_neighbours(docs, labels)
    found = predict_quality(docs, model).filter("held_out").collect()
    assert len(found) > 50 and sum(r.predicted == (r.doc_id % 4 != 0) for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "the water and this " * 20_000)], "doc_id long, text string")
    assert [(r.score, r.predicted) for r in predict_quality(odd.coalesce(1), model).collect()][:2] == [(0.0, 0)] * 2
    nothing = fit_neighbours(docs.limit(0), labels)
    assert predict_quality(docs.limit(0), nothing).count() == 0
    assert {r.score for r in predict_quality(odd, nothing).collect()} == {0.0, 0.5}


def test_rows_of_given_ids(spark):
    docs = spark.range(5000).selectExpr("if(id = 0, NULL, id * 977) AS doc_id", "'x' AS _slot", "id AS text")
    ids = spark.range(5000).filter("id % 3 = 1").selectExpr("id * 977 AS doc_id").union(spark.sql("SELECT 5L")).union(spark.sql("SELECT 977L"))
    assert sorted(r.text for r in among(docs.drop("_slot"), ids).collect()) == list(range(1, 5000, 3))
    assert among(docs.drop("_slot"), ids.filter(F.lit(False))).count() == 0


@pytest.mark.parametrize("part", [1, 2, 7, 64])
def test_long_texts_are_counted_in_parts(monkeypatch, part):
    texts = pa.array(["Schön 水 été 🙂 the WATER " * 9, "é", "", None, "ab"])
    sizes = (1, 2, 3, 4)
    whole = [np.concatenate(list(ngram_counts(texts.slice(i, 1), sizes))) for i in range(len(texts))]
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", part)
    assert all((np.concatenate(list(ngram_counts(texts.slice(i, 1), sizes))) == whole[i]).all() for i in range(len(texts)))
    characters = len(texts[0].as_py())
    assert whole[0].sum() == sum(characters - size + 1 for size in sizes)
