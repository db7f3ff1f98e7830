"""The three daily facts, built from the raw extracts.

Each builder takes the raw rows (already bounded by whatever landing instant
and day window the caller wants) and returns fact rows.  Repeats are removed
on the full row key, then rows are pre-aggregated before any join, so a hot
item or workspace never reaches a join as millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise import schemas
from chargewise.functions import composite_key, normalize_key, parse_day, path_segment, unit_rate
from chargewise.sources import store

CAPACITY_RESOURCE_TYPE = "example.analytics/capacities"
RESOURCE_NAME_SEGMENT = 8


def _both_null_dropped(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.filter(F.col(a).isNotNull() | F.col(b).isNotNull())


def usage_item_days(usage: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct metering windows summed per item, day and operation, with the item's attributes.

    This is the usage fact before namesake items merge: summing it by any
    columns of the fact's key gives the same totals as summing the fact.
    The hot-item safe shape is: exact dedupe on the window (partial
    aggregation collapses copies before the shuffle), a partial aggregate
    to one row per item-day-operation, then the join with items.
    """
    return distinct_item_days(usage.select(*schemas.USAGE_WINDOW).dropDuplicates(), items)


def distinct_item_days(windows: DataFrame, items: DataFrame) -> DataFrame:
    """usage_item_days of metering windows that hold no repeats."""
    per_item = (windows.groupBy("ItemId", F.to_date("Date").alias("Date"), "OperationName")
                .agg(F.sum("sum_CU").alias("sum_CU"), F.sum("sum_duration").alias("sum_duration")))
    return with_item_attributes(_both_null_dropped(per_item, "sum_CU", "sum_duration"), items)


def with_item_attributes(per_item: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of items and operations with the item's attributes and the keys that link them; unknown items have none."""
    attrs = items.select("ItemId", "WorkspaceName", "ItemKind", "ItemName", "capacityId", "WorkspaceId")
    return per_item.join(attrs, "ItemId", "left").withColumns({
        "OperationName_cleaned": normalize_key("OperationName"),
        "CapacityWorkspaceKey": composite_key("capacityId", "WorkspaceId"),
    })


def usage_fact(usage: DataFrame, items: DataFrame, days: int = 0) -> DataFrame:
    """Usage fact: CU and duration per item attributes, day and operation.

    usage: raw usage_extract rows; items: item_extract.  Rows equal in
    (ItemId, Date, OperationName, sum_CU, sum_duration) count once; items
    sharing workspace, kind and name merge.  With the number of days given, the
    rows come dealt by day, ready for a day-partitioned write.
    """
    joined, sums = usage_item_days(usage, items), ["sum_CU", "sum_duration"]
    if days:
        fact = store.summed_by_day(joined.select(*schemas.USAGE_KEY, *sums), sums, "Date", days)
    else:
        fact = joined.groupBy(*schemas.USAGE_KEY).agg(*[F.sum(c).alias(c) for c in sums])
    return _both_null_dropped(fact, "sum_CU", "sum_duration").select(
        *schemas.USAGE_KEY[:-1], "OperationName", "sum_CU", "sum_duration",
        normalize_key("OperationName").alias("OperationName_cleaned"),
        composite_key("capacityId", "WorkspaceId").alias("CapacityWorkspaceKey"),
    ).select(*[f.name for f in schemas.USAGE_FACT.fields])


def storage_fact(storage: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Storage fact: GB per workspace, workload operation and day.

    storage: raw storage_extract rows; workspaces: a workspace snapshot that
    names each WorkspaceId.  Rows equal in all columns but landed_at count once.
    """
    cols = [c for c in schemas.STORAGE_EXTRACT.fieldNames() if c != "landed_at"]
    rows = storage.select(*cols).dropDuplicates()
    keys = ["WorkspaceId", "PremiumCapacityId", "WorkloadKind", "WorkloadOperationKey", "OperationName"]
    per_day = (rows.groupBy(*keys, F.to_date("Date").alias("Date"))
               .agg(F.sum("UtilizationGb").alias("UtilizationInGb"),
                    F.sum("StaticStorageInGb").alias("StaticStorageInGb")))
    names = workspaces.select("WorkspaceId", "WorkspaceName").dropDuplicates()
    fact = _both_null_dropped(per_day, "UtilizationInGb", "StaticStorageInGb").join(names, "WorkspaceId", "left")
    return fact.select(
        "WorkspaceId", "PremiumCapacityId", "WorkloadKind", "WorkloadOperationKey", "OperationName", "Date",
        "UtilizationInGb", "StaticStorageInGb",
        normalize_key("OperationName").alias("OperationName_cleaned"),
        "WorkspaceName",
        composite_key("PremiumCapacityId", "WorkspaceId").alias("CapacityWorkspaceKey"),
    )


def capacity_lines(lines: DataFrame, resource_type: str = CAPACITY_RESOURCE_TYPE,
                   subscriptions=None) -> DataFrame:
    """Billing lines of capacity resources with a valid day, as column `day`."""
    out = lines.filter(F.lower("ResourceType") == F.lit(resource_type.lower()))
    if subscriptions is not None:
        out = out.filter(F.col("SubscriptionId").isin(list(subscriptions)))
    out = out.withColumn("day", parse_day("UsageDate"))
    return out.filter(F.col("day").isNotNull())


def latest_pull(lines: DataFrame, key=("SubscriptionId", "day"), ts_col: str = "pulled_at") -> DataFrame:
    """Only the lines of each key's latest pull.

    The latest instant per key is a partial aggregate joined back, which
    stays balanced when one subscription-day holds most lines.  A NULL in the key is a value.
    """
    latest = lines.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(F.max(ts_col).alias("_latest"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    return lines.join(latest, [*same, F.col(ts_col) == F.col("_latest")], "left_semi")


def billing_fact(lines: DataFrame) -> DataFrame:
    """Billing fact from lines already filtered to capacity resources and a window.

    lines must carry `day` (the parsed UsageDate).  Only each
    subscription-day's latest pull counts; exact repeats count once.
    """
    raw = schemas.BILLING_LINES.fieldNames()
    current = latest_pull(lines).select(*raw, "day").dropDuplicates(raw)
    summed = (current.groupBy(F.col("day").alias("UsageDate"), "ResourceId", "Meter", "ResourceGuid",
                              "MeterSubCategory", "Currency")
              .agg(F.sum("PreTaxCost").alias("PreTaxCost"), F.sum("UsageQuantity").alias("UsageQuantity")))
    return with_billing_keys(summed)


def with_billing_keys(df: DataFrame) -> DataFrame:
    """Adds ResourceName, Meter_cleaned and Rate to summed billing rows."""
    return df.select(
        "PreTaxCost", "UsageQuantity", "UsageDate", "ResourceId", "Meter", "ResourceGuid",
        "MeterSubCategory", "Currency",
        path_segment("ResourceId", RESOURCE_NAME_SEGMENT).alias("ResourceName"),
        normalize_key("Meter").alias("Meter_cleaned"),
        unit_rate("PreTaxCost", "UsageQuantity").alias("Rate"),
    )
