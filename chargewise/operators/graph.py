"""Links between strings one edit apart, and connected components.

Candidate pairs come from deletion variants: a key with one character
deleted either equals another key (insertion/deletion) or equals another
key's deletion at the same position (substitution).  Keys sharing a variant
are linked to the group's smallest key instead of pairwise, which keeps the
components while emitting one edge per key and variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.sources.store import new_store


def deletion_variants(nodes: DataFrame, key: str = "key") -> DataFrame:
    """(key, variant, pos) for each single-character deletion of each non-empty key."""
    dels = F.expr(
        f"transform(sequence(0, length({key}) - 1), i -> named_struct('pos', i, "
        f"'variant', concat(substring({key}, 1, i), substring({key}, i + 2))))")
    return (nodes.filter(F.length(key) > 0).select(key, F.explode(dels).alias("d"))
            .select(key, "d.variant", "d.pos"))


def one_edit_links(nodes: DataFrame, key: str = "key") -> DataFrame:
    """Edges (src, dst) whose transitive closure links keys one insert, delete or substitute apart."""
    v = deletion_variants(nodes, key)
    # Deletion: a key minus one character is another key.
    deletions = v.join(nodes.select(F.col(key).alias("variant")), "variant").select(
        F.col(key).alias("src"), F.col("variant").alias("dst"))
    # Substitution: keys equal after deleting the same position share a representative.
    reps = v.groupBy("variant", "pos").agg(F.min(key).alias("_rep"))
    subs = v.join(reps, ["variant", "pos"]).filter(F.col(key) != F.col("_rep")).select(
        F.col(key).alias("src"), F.col("_rep").alias("dst"))
    return deletions.unionByName(subs).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, spark: SparkSession,
                         key: str = "key") -> DataFrame:
    """(key, cluster) with cluster the smallest key of each component.

    Min-label propagation over undirected edges, with pointer jumping, until
    no label changes.
    The edges and each round's labels are written as tables in a folder of
    this run under the shared folder, so every round reads short lineage
    and a lost executor only repeats the current round.
    """
    root = new_store(spark, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = saved(und.filter(F.col("src") != F.col("dst")).distinct(), "edges")
    labels = saved(nodes.select(F.col(key).alias("key"), F.col(key).alias("cluster")).distinct(), "labels-0")
    round_no = 0
    while True:
        round_no += 1
        pushed = labels.join(und, labels["key"] == und["src"]).select(F.col("dst").alias("key"), "cluster")
        spread = labels.unionByName(pushed).groupBy("key").agg(F.min("cluster").alias("cluster"))
        # Pointer jumping: a key also takes its label's label (a key of the same
        # component), so long chains converge in far fewer rounds.
        hop = spread.select(F.col("key").alias("_via"), F.col("cluster").alias("_hop"))
        jumped = spread.join(hop, spread["cluster"] == hop["_via"], "left").select(
            "key", F.least("cluster", F.coalesce("_hop", "cluster")).alias("cluster"))
        new = saved(jumped, f"labels-{round_no}")
        changed = new.join(labels.withColumnRenamed("cluster", "_old"), "key") \
            .filter(F.col("cluster") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("key").alias(key), "cluster")
