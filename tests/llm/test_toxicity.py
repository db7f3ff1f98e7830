import numpy as np
from pyspark.sql import functions as F

from chargewise.llm.toxicity import SIZES, fit_toxicity, predict_toxicity, subwords

# Made up for the test: harmless stems that stand for insults.
RUDE = ("blorgface", "snurfbag", "grumblehead")
CALM = ("garden", "water", "letter", "window", "morning", "paper", "bridge", "story", "music", "river", "winter", "market")


def _documents(spark, count=600):
    rng = np.random.default_rng(5)
    rows, labels = [], []
    for i in range(count):
        words = [CALM[k] for k in rng.integers(0, len(CALM), rng.integers(5, 120))]
        toxic = i % 6 == 0
        if toxic:
            words[rng.integers(len(words))] = RUDE[rng.integers(3)]
        rows.append((i, " ".join(words), "score"))
        labels.append((i, int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents_and_unseen_misspellings(spark):
    docs, labels = _documents(spark)
    model = fit_toxicity(docs, labels)
    found = predict_toxicity(docs, model).join(labels, "doc_id").filter("held_out").toPandas()
    assert len(found) > 80 and (found["predicted"] == found["toxic"]).mean() > 0.97
    calm = " ".join(CALM)
    odd = [(1, f"{calm} {calm} blorgfacee {calm}"), (2, f"{calm} SNURFBAGG!"), (3, calm), (4, None), (5, ""), (6, " \n\t "),
           (7, (calm + " ") * 20_000 + "grumbleheads"), (7, (calm + " ") * 20_000), (None, "\U0001f600 é \u0000 x")]
    scored = predict_toxicity(spark.createDataFrame(odd, "doc_id long, text string").coalesce(1), model).collect()
    assert [r["predicted"] for r in scored][:8] == [1, 1, 0, 0, 0, 0, 1, 0]
    assert [r["score"] for r in scored][3:6] == [0.0] * 3 and all(0 <= r["score"] <= 1 for r in scored)


def test_labels_of_one_kind_and_empty_tables(spark):
    docs, labels = _documents(spark, 20)
    clean = predict_toxicity(docs, fit_toxicity(docs, labels.withColumn("toxic", F.lit(0))))
    assert clean.filter("predicted = 0").count() == 20
    none = fit_toxicity(docs.filter(F.lit(False)), labels)
    assert predict_toxicity(docs.filter(F.lit(False)), none).count() == 0
    assert predict_toxicity(docs, none).filter("predicted = 0").count() == 20


def test_subwords_are_the_ngrams_within_a_word():
    data = np.frombuffer("ab  wörter".encode(), np.uint8)
    slots, word = subwords(data, np.array([0, 4]), np.array([2, 11]))
    # With a gap at either end, a word of n characters has n + 3 - size n-grams.
    expected = [1 + sum(max(n + 3 - size, 0) for size in SIZES) for n in (2, 6)]
    assert np.bincount(word).tolist() == expected and len(slots) == sum(expected)
