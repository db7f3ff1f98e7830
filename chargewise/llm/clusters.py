"""Nodes that meet under common keys, joined into clusters without listing pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from chargewise.llm.tables import key_runs, saved
from chargewise.operators.graph import connected_components

# More members than this are compared block by block, with a few members common to all blocks.
BLOCK_MEMBERS = 2000


def _clusters(members, count: int) -> np.ndarray:
    """Each member's cluster, named by a member; clusters are closed under links."""
    label = np.arange(count)
    waiting = np.arange(count)
    while len(waiting):
        front, waiting = [int(waiting[0])], waiting[1:]
        root = front[0]
        while front and len(waiting):
            hit = members.linked(front.pop(), waiting)
            found, waiting = waiting[hit], waiting[~hit]
            label[found] = root
            front.extend(found.tolist())
    return label


def _edges_within(rows: DataFrame, kind, threshold) -> DataFrame:
    """(src, dst) from each linked member to its cluster's first, for rows with `task_key` and `node`."""
    node_type = rows.schema["node"].dataType
    kind_of = to_arrow_type(node_type)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src, dst = [], []
        for run in key_runs(batches, ["task_key", "part"]):
            if run.num_rows > 1:
                # Clusters are named by their smallest member, so that many keys give the same few edges.
                run = run.sort_by("node")
                names = run.column("node").to_pylist()
                label = _clusters(kind(run, threshold), len(names))
                for i in np.flatnonzero(label != np.arange(len(names))):
                    if names[i] != names[label[i]]:
                        src.append(names[i])
                        dst.append(names[label[i]])
            if len(src) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(src, kind_of), pa.array(dst, kind_of)], ["src", "dst"])
                src, dst = [], []
        yield pa.RecordBatch.from_arrays([pa.array(src, kind_of), pa.array(dst, kind_of)], ["src", "dst"])

    return (rows.repartition("task_key", "part").sortWithinPartitions("task_key", "part")
            .mapInArrow(link, f"src {node_type.simpleString()}, dst {node_type.simpleString()}"))


def shared_keys(rows: DataFrame, node: str) -> DataFrame:
    """(task_key, node) for keys that several nodes have; of keys with the same nodes, one is enough.

    Counts are joined back, so that no task holds all nodes of a common key.
    """
    keys = rows.groupBy("task_key").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64(node)).alias("list")).filter("members > 1")
    return rows.join(keys.groupBy("members", "list").agg(F.min("task_key").alias("task_key")), "task_key").select("task_key", node)


def linked_nodes(rows: DataFrame, kind, threshold, block: int) -> DataFrame:
    """(node, cluster) for all nodes that link with another under some `task_key`; links may chain.

    A key with more than `block` members is dealt over several parts.  Some
    members go to every part, so that most clusters join up; nodes outside a key's
    largest cluster then meet all its other members, in parts again.
    """
    spark = rows.sparkSession
    # Only large keys need their size, and they are few: the rows themselves are shuffled once, to be compared.
    large = saved(rows.groupBy("task_key").agg(F.count("*").alias("members")).filter(F.col("members") > block), "large-keys")
    rows = rows.join(large, "task_key", "left").withColumn("members", F.coalesce("members", F.lit(1)))
    parts = F.ceil(F.col("members") / F.lit(block)).cast("int")
    shuffled = F.xxhash64("node", F.lit(1))
    common = (parts > 1) & (F.pmod(shuffled, F.col("members")) < block // 8)
    dealt = rows.withColumn("part", F.explode(
        F.when(common, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), parts).cast("int")))))
    edges = saved(_edges_within(dealt, kind, threshold), "links").distinct()

    def clusters(links: DataFrame) -> DataFrame:
        # A node found under many keys has many roots: it keeps the smallest, and the others are tied to that one.
        tied = links.withColumn("least", F.min("dst").over(Window.partitionBy("src")))
        links = saved(tied.select("src", "least").union(tied.filter("dst <> least").select("dst", "least")).distinct()
                      .toDF("src", "dst"), "tied-links")
        # Where every node hangs on one root, and no root on another, the links name the clusters already.
        loose = links.groupBy("src").count().filter("count > 1").select("src").union(
            links.select("src").join(links.select(F.col("dst").alias("src")), "src", "left_semi"))
        if loose.isEmpty():
            return links.toDF("node", "cluster").union(links.select("dst", "dst").distinct())
        nodes = links.select(F.col("src").alias("key")).union(links.select("dst")).distinct()
        return connected_components(nodes, links, spark).select(F.col("key").alias("node"), "cluster")

    found = clusters(edges)
    if large.isEmpty():
        return found
    rest = rows.filter(F.col("members") > block).join(found, "node", "left").withColumn(
        "cluster", F.coalesce("cluster", "node"))
    tops = (rest.groupBy("task_key", "cluster").agg(F.count("*").alias("n")).groupBy("task_key")
            .agg(F.max(F.struct("n", "cluster")).alias("top"), F.sum("n").alias("all"))
            .select("task_key", F.col("top.cluster").alias("top"), (F.col("all") - F.col("top.n")).alias("left_out")))
    rest = saved(rest.join(tops.filter("left_out > 0"), "task_key"), "left-out-nodes")
    few = F.ceil(F.col("left_out") / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    every = rest.withColumn("few", F.explode(F.sequence(F.lit(0), few - 1))).withColumn("many", own)
    alone = (rest.filter(F.col("cluster") != F.col("top")).withColumn("few", F.pmod(F.xxhash64("node"), few).cast("int"))
             .withColumn("many", F.explode(F.sequence(F.lit(0), parts - 1))))
    again = every.unionByName(alone).withColumn("part", F.col("few") * parts + F.col("many")).dropDuplicates(
        ["task_key", "part", "node"])
    return clusters(edges.union(saved(_edges_within(again, kind, threshold), "links")).distinct())
