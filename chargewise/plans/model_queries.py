"""Queries across the model's relationships: drill-across, slicers, cross-filters, link checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions import normalize_key
from chargewise.operators import pricing
from chargewise.operators.snapshots import latest_day_rows
from chargewise.plans.model import Model

DEFAULT_REGIONS = ("north-a",)
DEFAULT_OPERATIONS = ("Notebook Run",)


def _capacity_of_key(m: Model) -> DataFrame:
    """CapacityWorkspaceKey -> capacityId through the latest workspace and capacity rows."""
    w = m.workspaces.select("CapacityWorkspaceKey", "PremiumCapacityId").distinct()
    c = m.capacities.select(F.col("capacityId").alias("PremiumCapacityId")).distinct()
    return w.join(c, "PremiumCapacityId").select("CapacityWorkspaceKey", F.col("PremiumCapacityId").alias("capacityId"))


def drill_across(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage CU-hours, stored GB and billed cost side by side per day and capacity."""
    m = Model(spark, tables_dir)
    keys = _capacity_of_key(m)
    cu = (m.usage.groupBy("CapacityWorkspaceKey", "Date").agg(F.sum("sum_CU").alias("cu"))
          .join(keys, "CapacityWorkspaceKey").groupBy("Date", "capacityId")
          .agg((F.sum("cu") / F.lit(pricing.SECONDS_PER_HOUR)).alias("cu_hours")))
    gb = (m.storage.groupBy("CapacityWorkspaceKey", "Date").agg(F.sum("StaticStorageInGb").alias("gb"))
          .join(keys, "CapacityWorkspaceKey").groupBy("Date", "capacityId").agg(F.sum("gb").alias("static_gb")))
    names = m.capacities.select("capacityId", "CapacityName").distinct()
    billed = (m.billing.groupBy(F.col("UsageDate").alias("Date"), F.col("ResourceName").alias("CapacityName"))
              .agg(F.sum("PreTaxCost").alias("cost"))
              .join(names, "CapacityName").groupBy("Date", "capacityId").agg(F.sum("cost").alias("billed_cost")))
    both = cu.join(gb, ["Date", "capacityId"], "full").join(billed, ["Date", "capacityId"], "full")
    label = names.groupBy("capacityId").agg(F.min("CapacityName").alias("CapacityName"))
    return both.join(label, "capacityId", "left").select(
        "Date", "capacityId", "CapacityName", "cu_hours", "static_gb", "billed_cost")


def slice_by_region(spark: SparkSession, tables_dir: str, regions=DEFAULT_REGIONS) -> DataFrame:
    """Rows and totals of each fact left after slicing capacities by region."""
    m = Model(spark, tables_dir)
    chosen = m.capacities.filter(F.col("region").isin(list(regions)))
    ids = chosen.select(F.col("capacityId").alias("PremiumCapacityId")).distinct()
    keys = m.workspaces.join(ids, "PremiumCapacityId", "left_semi").select("CapacityWorkspaceKey").distinct()
    names = chosen.select(F.col("CapacityName").alias("ResourceName")).distinct()

    def total(df: DataFrame, fact: str, value: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("fact_rows"),
                      F.coalesce(F.sum(value), F.lit(0.0)).alias("total")).select(
            F.lit(fact).alias("fact"), "fact_rows", "total")

    return (total(m.usage.join(keys, "CapacityWorkspaceKey", "left_semi"), "usage", "sum_CU")
            .unionByName(total(m.storage.join(keys, "CapacityWorkspaceKey", "left_semi"), "storage",
                               "StaticStorageInGb"))
            .unionByName(total(m.billing.join(names, "ResourceName", "left_semi"), "billing", "PreTaxCost")))


def cross_filter_operations(spark: SparkSession, tables_dir: str, operations=DEFAULT_OPERATIONS) -> DataFrame:
    """Billing lines reached by following chosen operations to their meters and hosting capacities."""
    m = Model(spark, tables_dir)
    ops = spark.createDataFrame([(o,) for o in operations], "operation string") \
        .select(normalize_key("operation").alias("operation_cleaned")).distinct()
    meters = (m.mapping.join(ops, "operation_cleaned", "left_semi")
              .select(F.col("billing_meter_cleaned").alias("Meter_cleaned")).distinct())
    keys = (m.usage.join(ops.withColumnRenamed("operation_cleaned", "OperationName_cleaned"),
                         "OperationName_cleaned", "left_semi").select("CapacityWorkspaceKey").distinct())
    hosts = m.workspaces.join(keys, "CapacityWorkspaceKey", "left_semi") \
        .select(F.col("PremiumCapacityId").alias("capacityId")).distinct()
    names = m.capacities.join(hosts, "capacityId", "left_semi") \
        .select(F.col("CapacityName").alias("ResourceName")).distinct()
    b = m.billing
    return b.join(meters, "Meter_cleaned", "left_semi").join(names, "ResourceName", "left_semi").select(*b.columns)


def _violations(name: str, many: DataFrame, many_col: str, one: DataFrame, one_col: str) -> DataFrame:
    one_keys = one.select(F.col(one_col).alias("_k")).filter(F.col("_k").isNotNull())
    orphans = (many.groupBy(F.col(many_col).alias("_k")).agg(F.count(F.lit(1)).alias("rows"))
               .join(one_keys.distinct(), "_k", "left_anti")
               .select(F.lit(name).alias("relationship"), F.lit("orphan").alias("kind"),
                       F.col("_k").alias("key_value"), "rows"))
    dupes = (one_keys.groupBy("_k").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
             .select(F.lit(name).alias("relationship"), F.lit("duplicate").alias("kind"),
                     F.col("_k").alias("key_value"), "rows"))
    return orphans.unionByName(dupes)


def relationship_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys breaking the model's many-to-one links: duplicate one-side keys and orphan many-side keys."""
    m = Model(spark, tables_dir)
    links = [
        ("usage_mapping", m.usage, "OperationName_cleaned", m.mapping, "operation_cleaned"),
        ("storage_mapping", m.storage, "OperationName_cleaned", m.mapping, "operation_cleaned"),
        ("mapping_meters", m.mapping, "billing_meter_cleaned", m.meters, "billing_meter_cleaned"),
        ("billing_meters", m.billing, "Meter_cleaned", m.meters, "billing_meter_cleaned"),
        ("billing_capacities", m.billing, "ResourceName", m.capacities, "CapacityName"),
        ("usage_workspaces", m.usage, "CapacityWorkspaceKey", m.workspaces, "CapacityWorkspaceKey"),
        ("storage_workspaces", m.storage, "CapacityWorkspaceKey", m.workspaces, "CapacityWorkspaceKey"),
        ("workspaces_capacities", m.workspaces, "PremiumCapacityId", m.capacities, "capacityId"),
    ]
    out = None
    for name, many, many_col, one, one_col in links:
        part = _violations(name, many, many_col, one, one_col)
        out = part if out is None else out.unionByName(part)
    return out


FACT_VALUES = {
    "usage": ("sum_CU", "sum_duration"),
    "storage": ("UtilizationInGb", "StaticStorageInGb"),
    "billing": ("PreTaxCost", "UsageQuantity"),
}


def _reached(rows: DataFrame, links: DataFrame, key: str, by: list[str], where: dict) -> DataFrame:
    """rows with the attributes `by` that links give their key; rows that reach no allowed value go.

    A row repeats only for distinct combinations of `by`.  Attributes are named `_a_...`.
    """
    for name, allowed in where.items():
        links = links.filter(F.col(f"_a_{name}").isin(list(allowed)))
    links = links.filter(F.col("_key").isNotNull()).select("_key", *[f"_a_{c}" for c in by]).distinct()
    return rows.join(links, rows[key] == links["_key"], "inner" if where else "left").drop("_key")


def summarize(m: Model, fact: str, by=(), where: dict | None = None) -> DataFrame:
    """Sums of a fact's two values by any attributes of the model, under filters on any attributes.

    fact: 'usage', 'storage' or 'billing'.  by: attribute names; where: allowed values
    by attribute, compared exactly.  Attributes are columns of workspaces, capacities
    and meters, else of the fact itself, and the day's Year and Month.  One that the fact
    doesn't reach is null and passes no filter.  The fact is summed by its keys before
    it meets the dimensions.
    """
    by, where = list(by), dict(where or {})
    df, values = getattr(m, fact), FACT_VALUES[fact]
    day = "UsageDate" if fact == "billing" else "Date"
    wanted = list(dict.fromkeys([*by, *where]))
    workspace = [c for c in wanted if c in m.workspaces.columns]
    capacity = [c for c in wanted if c in m.capacities.columns and c not in workspace]
    meter = [c for c in wanted if c in ("billing_meter_cleaned", "billing_meter")]
    own = [c for c in wanted if c not in workspace + capacity + meter]
    part = {"Year": F.year(day), "Month": F.month(day)}
    types = {f.name: f.dataType for f in [*m.workspaces.schema.fields, *m.capacities.schema.fields]}
    df = df.withColumns({f"_a_{c}": part[c] if c in part else F.col(c) if c in df.columns else F.lit(None).cast("string") for c in own} or {
        "_a_": F.lit(0)})
    for c in own:
        if c in where:
            df = df.filter(F.col(f"_a_{c}").isin(list(where[c])))
    keys = ["ResourceName", "Meter_cleaned"] if fact == "billing" else ["CapacityWorkspaceKey", "OperationName_cleaned"]
    df = df.groupBy(*keys, *[f"_a_{c}" for c in own]).agg(*[F.sum(v).alias(v) for v in values])

    hosts = m.capacities.select(F.col("capacityId").alias("_id"), "CapacityName", *[F.col(c).alias(f"_a_{c}") for c in capacity])
    if fact == "billing":
        df = df.withColumns({f"_a_{c}": F.lit(None).cast(types[c]) for c in workspace}) if workspace else df
        if any(c in where for c in workspace):
            df = df.filter(F.lit(False))
        if capacity:
            df = _reached(df, hosts.withColumnRenamed("CapacityName", "_key"), "ResourceName", [c for c in capacity if c in by],
                          {c: where[c] for c in capacity if c in where})
    elif workspace or capacity:
        homes = m.workspaces.select(F.col("CapacityWorkspaceKey").alias("_key"), "PremiumCapacityId",
                                    *[F.col(c).alias(f"_a_{c}") for c in workspace])
        links = homes.join(hosts, homes["PremiumCapacityId"] == hosts["_id"], "left")
        df = _reached(df, links, "CapacityWorkspaceKey", [c for c in workspace + capacity if c in by],
                      {c: where[c] for c in workspace + capacity if c in where})
    if meter:
        links = m.meter_spellings.select(F.col("billing_meter_cleaned").alias("_a_billing_meter_cleaned"), F.col("billing_meter").alias("_a_billing_meter"))
        if fact == "billing":
            links = links.withColumn("_key", F.col("_a_billing_meter_cleaned"))
        else:
            links = links.join(m.meter_links.select(F.col("operation_cleaned").alias("_key"), F.col("billing_meter_cleaned").alias("_m")),
                               F.col("_m") == F.col("_a_billing_meter_cleaned")).drop("_m")
        df = _reached(df, links, keys[1], [c for c in meter if c in by], {c: where[c] for c in meter if c in where})
    return df.groupBy(*[F.col(f"_a_{c}").alias(c) for c in by]).agg(*[F.sum(v).alias(v) for v in values])


def summarize_model(spark: SparkSession, tables_dir: str, by=("region", "sku", "billing_meter_cleaned"),
                    where: dict | None = None) -> DataFrame:
    """Usage, storage and billing totals side by side, by any attributes and under any filters of the model."""
    m = Model(spark, tables_dir)
    out = None
    for fact in FACT_VALUES:
        part = summarize(m, fact, by, where)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.groupBy(*by).agg(*[F.sum(v).alias(v) for values in FACT_VALUES.values() for v in values])


def billing_with_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every billing fact row once, with its capacity's id, region, sku and owners and its meter's display name."""
    m = Model(spark, tables_dir)
    return pricing.join_billing_dimensions(m.billing, latest_day_rows(m.raw.capacity_extract), m.meter_spellings)
