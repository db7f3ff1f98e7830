"""One-edit clustering against a brute-force all-pairs computation on small inputs."""

import itertools

from chargewise.operators.graph import connected_components, one_edit_links


def _one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


def _brute(keys):
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.combinations(keys, 2):
        if _one_edit(a, b):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {k: min(x for x in keys if find(x) == find(k)) for k in keys}


def test_components_match_brute_force(spark):
    # Odd rows on purpose: an empty key, one letter, repeated letters, chains and near misses.
    keys = ["", "a", "b", "ab", "ba", "aab", "abb", "reportview", "reportveiw", "reportviews", "eportview",
            "notebookrun", "notebookruns", "notebookrum", "gen", "gena", "genb", "xyz", "xy", "x", "zzzz"]
    nodes = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.key: r.cluster for r in connected_components(nodes, one_edit_links(nodes), spark).collect()}
    assert got == _brute(keys)


def test_long_chains_match_brute_force(spark):
    # Chains of insertions where each key is one edit from the next, plus a detached chain.
    keys = ["x" * i for i in range(1, 26)] + ["pq" + "r" * i for i in range(0, 12)] + ["zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz"]
    nodes = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.key: r.cluster for r in connected_components(nodes, one_edit_links(nodes), spark).collect()}
    assert got == _brute(keys)
