"""Session settings the jobs rely on.

The plans leave join strategies to adaptive execution: dimension joins turn
into broadcasts once their measured size is small, hot join partitions are
split, and small shuffle partitions are coalesced.  Days are computed in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.mergeSchema": "false",
}


def builder(app_name: str = "chargewise", **overrides: str) -> SparkSession.Builder:
    """A session builder with the recommended settings; keyword overrides win.

    The cluster's shared folder (spark.checkpoint.dir) is left to the
    cluster's own configuration.
    """
    b = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED, **{k.replace("_", "."): v for k, v in overrides.items()}}.items():
        b = b.config(key, value)
    return b
