"""A manifest that proves which rows a dataset holds: hash trees over rows, one a group, and one over the groups.

Rows of a group stand in order, and every 16 neighbours become one parent, until
one node remains.  A level's parents and siblings come from lag and lead columns
of fixed offsets.  Rows are numbered by a range sort and small counts of each sorted
part, so no task holds a whole group, however large.  Everything runs in DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewise.llm.tables import saved

FAN = 16
# Nodes that one window holds while parents are made; a multiple of FAN.
STRETCH = 256 * FAN
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text, or `-` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """rows with `no`, each one's place in its `tree` by `order` from 0, and `size`, how many rows the tree has."""
    placed = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("_row", F.monotonically_increasing_id()), "sorted-rows")
    # The upper bits of _row name the sorted part, the lower ones count its rows.
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    counts = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = counts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return placed.join(shifts, ["tree", "_part"]).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("no"), "size")


def _siblings(nodes: DataFrame, span: int) -> tuple[Column, Column]:
    """The hashes before and after a node in its run of FAN, joined; each window holds `span` nodes of a tree."""
    near = Window.partitionBy("tree", F.expr(f"no div {span}")).orderBy("no")
    slot = F.col("no") % FAN
    length = F.least(F.lit(FAN), F.col("size") - F.col("no") + slot)
    before = [F.when(slot >= k, F.lag("hash", k).over(near)) for k in range(FAN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("hash", k).over(near)) for k in range(1, FAN)]
    return F.concat_ws("", *before), F.concat_ws("", *after)


def levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, then each level of parents: tree, no, size (nodes of the tree on that level) and hash.

    A tree is on every level up to the one where it has a single node.
    """
    found = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        nodes = found[-1].filter("size > 1")
        parents = nodes.select("tree", "no", "size", F.concat("hash", _siblings(nodes, STRETCH)[1]).alias("run")).filter(F.col("no") % FAN == 0)
        found.append(saved(parents.select("tree", F.expr(f"no div {FAN}").alias("no"), F.expr(f"(size + {FAN - 1}) div {FAN}").alias("size"),
                                          F.sha2("run", 256).alias("hash")), "tree-level"))
        most = -(-most // FAN)
    return found


def with_paths(found: list[DataFrame], tops: DataFrame, kept: list[str]) -> DataFrame:
    """`kept` columns of the leaves, and the columns of tops, with `path` leading from the leaf up.

    tops: a row for each tree, with the `path` from its single node on.  A path holds
    the siblings before and after the node, level by level.
    """
    others = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for nodes in reversed(found):
        own = kept if nodes is found[0] else ["tree", "no"]
        single = nodes.filter("size = 1").join(tops, "tree").select(*own, "path", *others)
        if above is None:
            above = single
            continue
        before, after = _siblings(nodes, FAN)
        # Windows and join use the same keys, so siblings are joined to their parent where they lie.
        run = nodes.filter("size > 1").withColumn("run", F.expr(f"no div {FAN}"))
        near = run.withColumns({"before": before, "after": after})
        up = above.select(F.col("tree"), F.col("no").alias("run"), F.col("path").alias("_up"), *others)
        lower = near.join(up, ["tree", "run"]).select(
            *own, F.concat(F.array(F.struct("before", "after")), "_up").alias("path"), *others)
        above = single.unionByName(lower)
    return above


def subroots(found: list[DataFrame]) -> DataFrame:
    """tree and the hash of its single node."""
    single = [nodes.filter("size = 1").select("tree", "hash") for nodes in found]
    out = single[0]
    for more in single[1:]:
        out = out.unionByName(more)
    return out


def manifest(docs: DataFrame, changed: Column, changed_text: Column) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified for each row of docs.

    docs needs doc_id, source, lang, n_chars and text; other columns don't count.  Each
    source has a tree over its rows by doc_id, and its single node, the subroot, is a leaf of
    the tree over sources, in which a null source comes first.  folded_root is what
    a reader computes from a row and its siblings, whose joined hash is proof_sha256; rows where `changed`
    holds are read with `changed_text`, and verified tells whether the root still comes out.
    Nulls count as values of their own.  Rows that repeat an id are ordered by their
    hash, and equal rows are leaves of their own.  An empty table gives no rows.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = saved(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id", row_digest(*fields, F.col("text")).alias("hash"),
        F.when(changed, row_digest(*fields, changed_text)).alias("read"), F.monotonically_increasing_id().alias("any")), "leaves")
    # Equal rows may be many: their numbers spread them over the sorted parts.
    rows = levels(numbered(leaves, ["doc_id", "hash", "any"]).drop("any"))
    sources = saved(subroots(rows), "subroots")
    groups = levels(numbered(sources.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash"), ["source"]))
    root = subroots(groups).select("tree", F.col("hash").alias("root"), F.expr("array()").cast("array<struct<before:string,after:string>>").alias("path"))
    tops = with_paths(groups, root, ["source", "hash"]).select(F.col("source").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    proven = with_paths(rows, saved(tops, "source-paths"), ["doc_id", "hash", "read"])
    folded = F.aggregate("path", F.coalesce("read", "hash"), lambda h, p: F.sha2(F.concat(p["before"], h, p["after"]), 256))
    return proven.select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(F.transform("path", lambda p: F.concat(p["before"], p["after"])), ""), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def spot_checked_manifest(docs: DataFrame) -> DataFrame:
    """The manifest, read with a fifth of the texts in lower case (A-Z only), so that tampering must show there."""
    text = F.translate("text", UPPER, LOWER)
    return manifest(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, text)
