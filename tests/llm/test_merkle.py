import hashlib
import zlib

from pyspark.sql import functions as F

from chargewise.llm.merkle import spot_checked_manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree string, hash string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def plain_tree(nodes):
    """Each leaf's siblings, level by level, and the root, by walking lists."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = at[i] // 16 * 16
            path.append((nodes[run:at[i]], nodes[at[i] + 1:run + 16]))
            at[i] //= 16
        nodes = [h(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return paths, nodes[0]


def plain_manifest(rows):
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))):
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r, r[4]) for r in by_source[s]]) for s in order}
    tops, root = plain_tree([trees[s][1] for s in order])
    out = []
    for s, top in zip(order, tops):
        for row, path in zip(by_source[s], trees[s][0]):
            siblings = [*path, *top]
            text = row[4]
            if text is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(row, text)
            for before, after in siblings:
                folded = h(*before, folded, *after)
            out.append((row[0], leaf(row, row[4]), trees[s][1], root, h(*[x for b, a in siblings for x in (*b, *a)]), folded, folded == root))
    return sorted(out, key=str)


def test_manifest_equals_plain_trees(spark):
    rows = [(i, f"s{i % 3}" if i % 2 else "big", "en", i, f"Text É {i}", "x", "y") for i in range(600)]
    rows += [(1000 + i, f"only-{i}", None, None, "A" * i, None, None) for i in range(20)]
    rows += [(2000, None, "en", 3, None, "x", "y"), (2001, None, None, 0, "", "x", "y"), (2002, "é", "en", 1, "Long " * 20_000, "x", "y")]
    rows += [(7, "s1", "en", 7, "Text É 7", "x", "y"), (7, "s1", "en", 7, "another", "x", "y"), (None, "big", None, None, "No id", "x", "y")]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(7)
    found = [tuple(r) for r in spot_checked_manifest(docs).collect()]
    assert sorted(found, key=str) == plain_manifest(rows)
    assert {r[6] for r in found} == {True, False}


def test_manifest_of_one_row_and_of_none(spark):
    one = [(4, "a", "en", 1, "b", None, None)]
    docs = spark.createDataFrame(one, COLUMNS)
    assert [tuple(r) for r in spot_checked_manifest(docs).collect()] == plain_manifest(one)
    assert spot_checked_manifest(docs.filter(F.lit(False))).count() == 0
