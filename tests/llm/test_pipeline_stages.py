"""The corpus pipeline's stages, one after another; all texts are made up for the test."""

import numpy as np

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    rng = np.random.default_rng(7)
    words = [f"{a}{b}" for a in ("sun", "moon", "river", "stone", "leaf") for b in ("light", "way", "side", "fall", "", "s")]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(40)]
    passage = "\n".join(" ".join(rng.choice(words, 8)) for _ in range(6))
    rows = [(i, t, "en", "a" if i % 3 else "b", len(t), i, -i) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "a", 1, 1, 1), (101, texts[0] + " end", "en", "a", 1, 1, 1), (102, "too short", "en", "a", 9, 1, 1), (103, None, None, None, None, 1, 1)]
    rows += [(200 + i, f"{' '.join(rng.choice(words, 50))}\n{passage}", "en", None, 1, 1, 1) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row long, _row long")
    spark.createDataFrame([(i, 1, 0) for i in (*range(40), 200, 201)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, docs, scratch), "stage")
        assert after.columns == docs.columns
        docs, kept[name] = after, [r.doc_id for r in after.collect()]
    assert set(kept["quality rules"]) == {*range(40), 100, 101, 200, 201}
    assert len(kept["line dedup"]) == 44
    assert sorted(kept["near duplicates"]) == [*range(40), 200, 201]
    assert set(kept["source mix"]) <= set(kept["near duplicates"])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert packed.count() == len(kept["source mix"]) and packed.agg({"offset": "min"}).first()[0] == 0
