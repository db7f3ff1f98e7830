"""Near-duplicate components against a brute-force comparison of all pairs; all texts are made up for the tests."""

import random
import re

import pytest

from chargewise.llm.shingle_join import similar_documents
from corpus_pipeline import drop_near_duplicates


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        grams = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets.append(grams)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted(((doc, len(sets[i]), least.get(find(i))) for i, (doc, _) in enumerate(rows)), key=str)


def corpus(seed=5):
    rng = random.Random(seed)
    word = lambda: rng.choice("ab cd ef gé Ünd x1 Foo bar, q. zz".split()) + rng.choice("abcdefgh")
    rows, n = [], 0
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 4, 9, 40, 120]))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = word()
            rows.append((n, rng.choice([" ", "\n", "\t "]).join(words)))
            n += 1
    return rows + [(n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, "one"), (n + 4, "ONE"), (n + 5, "w " * 30_000),
                   (n + 6, "x" * 9_000), (n + 7, "x" * 9_000), (3, rows[3][1]), (3, rows[3][1])]


@pytest.mark.parametrize("block", [2000, 4])
def test_matches_all_pairs(spark, block):
    rows = corpus()
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, component_id string")
    got = similar_documents(docs, size=4, percent=85, block=block).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(rows, 4, 85)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "zz"), (7, "a b c d e f")], "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {(None, 2, 7), (None, 1, None), (7, 2, 7)}


def test_one_row_of_each_component_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (7, text("c")), (7, text("c")), (7, text("d")),
            (None, text("e")), (9, text("e") + " more"), (8, text("e"))]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (8, text("e"))], key=str)
