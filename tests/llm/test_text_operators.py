"""Operators on texts against plain Python; all texts, credentials and chat turns are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from chargewise.llm.chat_format import conversation_digests, format_conversations
from chargewise.llm.lattice import linked_vectors
from chargewise.llm.line_chunks import without_repeated_chunks
from chargewise.llm.mixing import mixed, training_order
from chargewise.llm.packing import packed_sequences
from chargewise.llm.quality_rules import likeness, rated, trusted_documents
from chargewise.llm.secrets import find_secrets

DOCS = "doc_id long, text string, source string, row string"


def test_secrets(spark):
    key = "AKIA" + "Z9" * 8
    rows = [(1, f"é Token: 'abcdef' {key} token: token: abcdefg", "a", "x"), (2, "f0" * 13 + " key", "a", "x"), (2, "f0" * 13, "b", "x"),
            (3, None, None, None), (4, "", "a", None), (None, "passwd=short password=" + "aB3" * 12, "c", None)]
    got = sorted(map(tuple, find_secrets(spark.createDataFrame(rows, DOCS)).collect()), key=str)
    by = {(r[0], r[5]): r for r in got}
    assert len(got) == 6 and by[3, ""][4] == hashlib.sha256(b"").hexdigest()
    assert by[1, "assign:2:16,access:18:38"][1:4] == (1, 1, 0)
    assert by[2, "hex:0:26"][6:] == (0, 1)
    assert by[None, "assign:13:58,opaque:22:58"][1:4] == (1, 0, 0)
    assert find_secrets(spark.createDataFrame([], DOCS)).collect() == []


def test_secret_in_many_texts_of_one_owner_is_copied(spark):
    # Made-up keys: one stands in 101 texts, the other in 100.
    rows = [(i, "AKIA" + ("Z9" if i < 101 else "Y8") * 8, "a", "x") for i in range(201)]
    got = {r.doc_id: (r.n_live, r.n_copied) for r in find_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert {got[i] for i in range(101)} == {(0, 1)} and {got[i] for i in range(101, 201)} == {(1, 0)}


def test_packing_is_gapless_and_whole(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, " ".join(f"word{j % 97}é" for j in range(n)) + " \n", "s", None) for i, n in enumerate([0, 1, 5, 40, 77, 300, 2000, 33, 8, 500])]
    rows += [(10, None, "s", None), (3, rows[3][1], "s", None), (None, "日本語 　 don't", "s", None),
             (11, "a <|endoftext|> b", "s", None), (12, "x<|endoftext|><|endoftext|>  \n<|endoftext|", "s", None)]
    got = packed_sequences(spark.createDataFrame(rows, DOCS), path, capacity=256, shard_pieces=7).collect()
    want = []
    for doc, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        start, end = 0, (len(ids) - 1) % 256 + 1
        while start < len(ids):
            want.append((doc, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())))
            start, end = end, end + 256
    assert sorted(((r.doc_id, r.start, r.length, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 256


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), f"s{i % 3}" if i % 10 else None, "x") for i in range(300)] + [(5, "", "s0", None), (5, None, "s9", None)]
    docs = spark.createDataFrame(rows, DOCS)
    taken, target, size = defaultdict(int), {}, {}
    for r in mixed(docs).collect():
        taken[r.source] += len(r._positions) * r._size
        target[r.source], size[r.source] = r._target, r._source_size
        assert len(r._positions) <= 3 and all(0 <= p <= 1 for p in r._positions)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 4 and target[s] <= 3 * size[s] + 1e-6 for s in target)
    order = training_order(docs)
    assert order.columns == docs.columns and order.count() == sum(len(r._positions) for r in mixed(docs).collect())
    assert mixed(spark.createDataFrame([], DOCS)).collect() == []


def test_repeated_chunks_go_but_for_the_first(spark):
    passage = "\n".join(f"a line of the passage, number {i}" for i in range(12))
    rows = [(i, f"start {i}\n{passage}\nend {i}", "s", "x") for i in range(4)] + [(9, None, "s", None), (8, "", "s", None), (7, "own\ntext\nhere", "s", None)]
    got = {r.doc_id: r for r in without_repeated_chunks(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == 7 and got[0].text == rows[0][1] and got[7].text == rows[6][1] and got[9].text is None and got[8].text == ""
    for i in (1, 2, 3):
        lines = got[i].text.split("\n")
        assert got[i].removed_lines >= 4 and len(lines) + got[i].removed_lines == 14
        assert lines[0] == f"start {i}" and lines[-1] == f"end {i}"


def test_short_repeated_passages_go_whole(spark):
    own = lambda i, part: "\n".join(f"{part} {j} of text {i}" for j in range(3))
    passages = {n: "\n".join(f"line {j} of the {n}-line passage" for j in range(n)) for n in range(1, 9)}
    rows = [(10 * n + i, f"{own((n, i), 'start')}\n{p}\n{own((n, i), 'end')}", "s", "x") for n, p in passages.items() for i in range(3)]
    rows += [(100, "la\nla\nla\nla\nla", "s", "x"), (101, "la\nla\nnew", "s", "x"), (102, "new\nla", "s", "x")]
    got = {(r.doc_id, r.removed_lines): r.text for r in without_repeated_chunks(spark.createDataFrame(rows, DOCS)).collect()}
    for n, p in passages.items():
        assert got[10 * n, 0] == rows[3 * (n - 1)][1]
        for i in (1, 2):
            between = f"{p}\n" if n == 1 else ""
            assert got[10 * n + i, n if n > 1 else 0] == f"{own((n, i), 'start')}\n{between}{own((n, i), 'end')}"
    assert got[100, 3] == "la\nla" and got[101, 2] == "new" and got[102, 0] == "new\nla"


def _plain_removal(rows):
    """Lines that stay of each text: every pair of neighbouring lines but its first occurrence goes."""
    first, gone = {}, defaultdict(set)
    for doc, text, *_ in sorted(rows):
        lines = text.split("\n")
        for i, pair in enumerate(zip(lines, lines[1:])):
            if any(x.strip(" ") for x in pair):
                there = first.setdefault(pair, (doc, i))
                if there != (doc, i) and not (there[0] == doc and i - there[1] < 2):
                    gone[doc] |= {i, i + 1}
    return {doc: "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone[doc]) for doc, text, *_ in rows}


def test_removal_equals_a_plain_search(spark):
    rng = np.random.default_rng(6)
    passages = [[f"passage {p} line {j}" if rng.random() < 0.9 else "" for j in range(rng.integers(1, 40))] for p in range(12)]
    rows = []
    for i in range(120):
        lines = []
        for _ in range(rng.integers(1, 5)):
            p = passages[rng.integers(12)]
            a = rng.integers(0, len(p))
            lines += [f"own line {rng.integers(1 << 40)}" for _ in range(rng.integers(0, 6))] + p[a:a + rng.integers(1, 40)]
        rows.append((i, "\n".join(lines), "s", "x"))
    got = {r.doc_id: r.text for r in without_repeated_chunks(spark.createDataFrame(rows, DOCS).repartition(5)).collect()}
    assert got == _plain_removal(rows)


def test_removal_keeps_columns_of_any_name(spark):
    rows = [(i, "one\ntwo\nthree", 1, 2, 3) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, _key int, marks int")
    got = without_repeated_chunks(docs)
    assert got.columns == [*docs.columns, "removed_lines"] and sorted(map(tuple, got.collect())) == [(0, rows[0][1], 1, 2, 3, 0), (1, "", 1, 2, 3, 3)]


def test_all_trusted_labels_count(spark):
    labels = spark.range(10_100).selectExpr("id AS doc_id", "1 AS quality", "CAST(NULL AS int) AS toxic")
    assert trusted_documents(labels).count() == 10_100
    docs = spark.range(20_200).selectExpr("id AS doc_id", "if(id < 10100, 'some words', 'XYZ') AS text")
    assert (likeness(docs, trusted_documents(labels), prior=1.0) > 0).sum() == 9 + 8  # pairs and triples of characters


def test_rule_metrics(spark):
    texts = ["a b c d e x a b c d e\nsame # line\nsame # line\n \n ", "é ü", None, "", "one two three four five six seven eight nine ten " * 2]
    rows = [(i, t, "s", None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in rated(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(4,)], "doc_id long")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        again = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or "")) and not (r.base_failed and r.kept)


def test_chat_reads_back(spark):
    said = "\\### Assistant: </turn> ok\\h"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (2, 0, "assistant", None), (2, 1, None, "x"), (2, 1, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert got[1].in_order and not got[2].in_order and got[2].n_turns == 3
    assert got[1].turns_sha256 == hashlib.sha256(f"user\n{said}\nassistant\n{said}\n".encode()).hexdigest()
    assert got[1].loss_chars == len(said) and got[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    made = format_conversations(turns).filter("conv_id = 1").first()
    assert "".join(made.formatted[s.start:s.start + s.length] for s in made.segments) == made.formatted


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((40, 32))
    x = np.concatenate([x, x[:20] + 0.1 * rng.standard_normal((20, 32)), x[:1] + 0.1 * rng.standard_normal((30, 32)), x[[0] * 12 + [39] * 9]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 32), (202, [float("nan")] * 32), (203, [None] * 32)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    for block in (2000, 8):
        got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=block).collect()}
        assert all(got[i].n_links == near[i].sum() - 1 for i in range(len(x)))
        assert got[45].component_id == 5 and got[110].component_id == 39 and got[110].n_links == 9
        assert got[200].kept and got[203].n_links == 0
