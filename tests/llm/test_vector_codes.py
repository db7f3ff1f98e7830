import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from chargewise.llm.vector_codes import Codebook, compressed

COLUMNS = "vec_id long, embedding array<float>, label int, code string, entry int"


def plain_codes(rows):
    """The same fit over every entry, one vector at a time."""
    sound = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = [[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in sound]
    width = len(whole[0]) // 4
    parts = [[v[k * width:(k + 1) * width] for v in whole] for k in range(4)]
    books = [part[:256] for part in parts]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(4):
        for k in range(4):
            own = [nearest(p, books[k])[1] for p in parts[k]]
            books[k] = [[sum(c) // len(c) for c in zip(*[p for p, o in zip(parts[k], own) if o == i])] if i in own else entry
                        for i, entry in enumerate(books[k])]
    found = [[nearest(parts[k][i], books[k]) for k in range(4)] for i in range(len(sound))]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for r, e in zip(sound, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((r[0], "".join(f"{i:02x}" for _, i in f), e, by_label[r[2]], digest) for r, f, e in zip(sound, found, errors))


def test_codes_equal_a_plain_fit(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((420, 12)).round(1) / 8
    rows = [(i, v.tolist(), i % 4 if i % 5 else None, "x", 1) for i, v in enumerate(vectors)]
    rows += [(500 + i, vectors[0].tolist(), 9, "x", 1) for i in range(60)] + [(600, [0.0] * 12, 9, "x", 1)]
    odd = [(-1, None, 1, "x", 1), (-2, [], 1, "x", 1), (-3, [None] + [0.0] * 11, 1, "x", 1), (-4, [float("nan")] * 12, 1, "x", 1),
           (-5, [float("inf")] + [0.0] * 11, 1, "x", 1)]
    found = compressed(spark.createDataFrame(rows + odd, COLUMNS).repartition(5))
    assert sorted(tuple(r) for r in found.collect()) == plain_codes(rows)


def test_few_vectors_other_lengths_and_none(spark):
    rows = [(1, [0.5, 0.25, 1.0, -1.0], 1, "x", 1), (2, [0.5, 0.25, 1.0, -1.0], 1, "x", 1), (3, [1.0] * 8, 1, "x", 1), (4, [1e30] * 4, 1, "x", 1)]
    vectors = spark.createDataFrame(rows, COLUMNS)
    assert [(r[0], r[1], r[2]) for r in compressed(vectors).orderBy("vec_id").collect()] == [(1, "00000000", 0), (2, "00000000", 0), (4, "02020202", 0)]
    assert compressed(vectors.filter(F.lit(False))).count() == 0


def test_search_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(4)
    for spread in (2, 6, 1000):
        entries = rng.integers(-spread, spread, (256, 5))
        points = np.concatenate([rng.integers(-spread, spread, (3000, 5)), entries])
        gaps = ((points[:, None] - entries) ** 2).sum(axis=2)
        index, distance = Codebook(entries).nearest(points)
        assert (index == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()
