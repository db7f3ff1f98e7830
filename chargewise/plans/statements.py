"""Chargeback statements: the whole bill, corrections of closed months, accruals, and why cost changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise import schemas
from chargewise.functions import composite_key, normalize_key, utc_time
from chargewise.operators import facts, mapping, pricing, rates, snapshots
from chargewise.plans.costs import workspace_chargeback_monthly
from chargewise.plans.model import Model
from chargewise.sources import store

CLOSING_DELAY_DAYS = 3
CENTS = 4


def full_bill_chargeback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole monthly bill of each capacity, charged to its workspaces in proportion to their priced use.

    shared_cost is what a workspace bears beyond its direct cost, negative where
    allocation exceeded the bill.  A bill that nothing was priced against stays one row without a workspace,
    so the rows of a capacity and month always add up to its bill.
    """
    month = ["CapacityName", "Year", "Month"]
    billed = (pricing.with_month(Model(spark, tables_dir).billing, "UsageDate").groupBy(F.col("ResourceName").alias("CapacityName"), "Year", "Month")
              .agg(F.sum("PreTaxCost").alias("billed")))
    direct = workspace_chargeback_monthly(spark, tables_dir).withColumnRenamed("total_cost", "direct_cost")
    totals = direct.groupBy(*month).agg(F.sum("direct_cost").alias("_all")).filter("_all > 0")
    shares = direct.select(*month, "WorkspaceName", "direct_cost").join(totals, month)
    total = F.coalesce(F.col("billed") * F.col("direct_cost") / F.col("_all"), F.col("billed"))
    cost = F.coalesce("direct_cost", F.lit(0.0))
    return billed.join(shares, month, "left").select(
        "CapacityName", "WorkspaceName", "Year", "Month", cost.alias("direct_cost"), (total - cost).alias("shared_cost"),
        total.alias("total_cost"))


def _before_close(arrived: str, day: Column, delay_days: int) -> Column:
    """Whether an instant lies before the close of the day's month: 00:00 UTC on the next month's first day, plus the delay."""
    close = F.date_add(F.add_months(F.trunc(day, "month"), 1), delay_days)
    return utc_time(arrived) < close.cast("timestamp_ntz")


def _on_statements(sums: DataFrame) -> DataFrame:
    """Each row once for every statement it has a value on: `statement` is current or issued, `value` its sum."""
    return sums.select("*", F.inline(F.array(
        F.struct(F.lit("current").alias("statement"), F.col("current").alias("value")),
        F.struct(F.lit("issued").alias("statement"), F.col("issued").alias("value"))))).filter("value is not null")


def month_close_adjustments(spark: SparkSession, tables_dir: str, delay_days: int = CLOSING_DELAY_DAYS) -> DataFrame:
    """What each workspace must still be charged (positive) or refunded for closed months.

    The issued statement knows only usage, storage and bills that had arrived when
    its month closed; the current one knows all.  Usage and storage are read once: a distinct row counts
    on the issued statement if its first copy was in time.  Snapshots, items and mapping are today's on both.
    """
    m = Model(spark, tables_dir)
    day = F.to_date("Date")

    def sums(rows: DataFrame, columns: list[str], keys: list, value: str) -> DataFrame:
        first = rows.groupBy(*columns).agg(F.min("landed_at").alias("_arrived"))
        return _on_statements(first.groupBy(*keys, day.alias("Date")).agg(
            F.sum(value).alias("current"), F.sum(F.when(_before_close("_arrived", day, delay_days), F.col(value))).alias("issued")))

    used = facts.with_item_attributes(sums(m.raw.usage_extract, schemas.USAGE_WINDOW, ["ItemId", "OperationName"], "sum_CU"), m.raw.item_extract)
    stored = sums(m.raw.storage_extract, [c for c in schemas.STORAGE_EXTRACT.fieldNames() if c != "landed_at"],
                  [composite_key("PremiumCapacityId", "WorkspaceId").alias("CapacityWorkspaceKey"),
                   normalize_key("OperationName").alias("OperationName_cleaned")], "StaticStorageInGb")

    lines = facts.capacity_lines(m.raw.billing_lines)
    known = facts.billing_fact(lines.filter(_before_close("pulled_at", F.col("day"), delay_days)))
    cells = m.rates.withColumn("rated", F.lit("current")).unionByName(rates.daily_rates(known).withColumn("rated", F.lit("issued")))

    def priced(rows: DataFrame, rate: str, per: float) -> DataFrame:
        linked = pricing.link(rows, "value", m.capacity_links, m.meter_links, keep=["statement"])
        return pricing.with_month(pricing.price(linked, cells, rate, per).filter("statement = rated and contribution is not null")).select(
            *by, "statement", "contribution")

    by = ["CapacityName", "WorkspaceName", "Year", "Month"]
    both = priced(used, "rate_rounded", pricing.SECONDS_PER_HOUR).unionByName(priced(stored, "rate", pricing.DAYS_PER_MONTH))
    issued, current = (F.coalesce(F.sum(F.when(F.col("statement") == s, F.col("contribution"))), F.lit(0.0)) for s in ("issued", "current"))
    return both.groupBy(*by).agg(issued.alias("issued_cost"), current.alias("current_cost")).withColumn(
        "adjustment", F.round(F.col("current_cost") - F.col("issued_cost"), CENTS))


def cost_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each capacity's compute cost by meter, split into use and price.

    usage_effect prices the change in hours at the old price, price_effect the change in price
    at the new hours.  A month without cost counts as 0 beside its neighbours, and the change is then all use.
    Every month's sums are counted once as its own and once as the next month's previous ones, which needs no self-join.
    They are kept as a small table, so usage is priced once.
    """
    priced = pricing.with_month(Model(spark, tables_dir).compute_contributions()).filter("contribution is not null")
    key = ["CapacityName", "billing_meter_cleaned"]
    sums = store.kept(spark, priced.groupBy(*key, (F.col("Year") * 12 + F.col("Month") - 1).alias("month")).agg(
        F.sum("contribution").alias("cost"), (F.sum("amount") / pricing.SECONDS_PER_HOUR).alias("hours")), "monthly_sums")
    none = F.lit(0.0)
    own = sums.select(*key, "month", "cost", "hours", none.alias("previous_cost"), none.alias("previous_hours"))
    next_ = sums.select(*key, (F.col("month") + 1).alias("month"), none.alias("cost"), none.alias("hours"),
                        F.col("cost").alias("previous_cost"), F.col("hours").alias("previous_hours"))
    values = ["previous_cost", "cost", "previous_hours", "hours"]
    pairs = own.unionByName(next_).groupBy(*key, "month").agg(*[F.sum(v).alias(v) for v in values])
    # Months after the first and up to the last one with any cost.
    span = sums.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).filter("lo < hi")
    axis = span.select(F.explode(F.sequence(F.col("lo") + 1, F.col("hi"))).alias("month"))
    split = (F.col("hours") != 0) & (F.col("previous_hours") != 0)
    old, new = F.try_divide("previous_cost", "previous_hours"), F.try_divide("cost", "hours")
    change = F.col("cost") - F.col("previous_cost")
    return pairs.join(axis, "month").select(
        *key, F.floor(F.col("month") / 12).cast("int").alias("Year"), (F.col("month") % 12 + 1).cast("int").alias("Month"),
        "previous_cost", "cost",
        F.round(F.when(split, (F.col("hours") - F.col("previous_hours")) * old).otherwise(change), CENTS).alias("usage_effect"),
        F.round(F.when(split, (new - old) * F.col("hours")).otherwise(0.0), CENTS).alias("price_effect"))


def chargeback_by_hosting_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cost of each workspace at every capacity that hosted it, by the day of use.

    A moved workspace is charged to both capacities, and one that was removed keeps its past cost.
    Names are the latest ones of each id.
    """
    m = Model(spark, tables_dir)
    hosts = snapshots.daily_state(m.raw.workspace_extract, "WorkspaceId", ["PremiumCapacityId"])
    names = snapshots.daily_state(m.raw.capacity_extract, "capacityId", ["CapacityName"])

    def on_day(rows: DataFrame, states: DataFrame, key: str) -> DataFrame:
        held = rows["Date"].between(states["first_day"], states["last_day"])
        return rows.join(states, (rows[key] == states[key]) & held).drop(states[key]).drop("first_day", "last_day")

    def priced(rows: DataFrame, value: str, rate: str, per: float, name: str) -> DataFrame:
        """rows: WorkspaceId, capacityId, Date, OperationName_cleaned and the value."""
        sums = rows.groupBy("WorkspaceId", "capacityId", "Date", "OperationName_cleaned").agg(F.sum(value).alias("amount"))
        metered = sums.join(m.meter_links, F.col("OperationName_cleaned") == F.col("operation_cleaned"))
        cost = pricing.price(on_day(metered, names, "capacityId"), m.rates, rate, per)
        return cost.select("capacityId", "WorkspaceId", "Date", F.lit(name).alias("kind"), "contribution").filter("contribution is not null")

    used = m.usage_item_days.groupBy("WorkspaceId", "Date", "OperationName_cleaned").agg(F.sum("sum_CU").alias("sum_CU"))
    hosted = on_day(used, hosts, "WorkspaceId").withColumnRenamed("PremiumCapacityId", "capacityId")
    stored = m.storage.withColumnRenamed("PremiumCapacityId", "capacityId")
    both = priced(hosted, "sum_CU", "rate_rounded", pricing.SECONDS_PER_HOUR, "compute").unionByName(
        priced(stored, "StaticStorageInGb", "rate", pricing.DAYS_PER_MONTH, "storage"))
    by = ["capacityId", "WorkspaceId", "Year", "Month"]
    sums = pricing.with_month(both).groupBy(*by).agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("contribution"))), F.lit(0.0)).alias(f"{k}_cost") for k in ("compute", "storage")])

    def latest(extract: DataFrame, key: str, name: str) -> DataFrame:
        return extract.groupBy(key).agg(F.max_by(name, "extracted_at").alias(name))

    return (sums.join(latest(m.raw.capacity_extract, "capacityId", "CapacityName"), "capacityId", "left")
            .join(latest(m.raw.workspace_extract, "WorkspaceId", "WorkspaceName"), "WorkspaceId", "left")
            .select(*by, "CapacityName", "WorkspaceName", "compute_cost", "storage_cost",
                    (F.col("compute_cost") + F.col("storage_cost")).alias("total_cost")))


def chargeback_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost with subtotals: all, month, region, capacity, workspace and meter, `level` 0 to 5.

    All levels come from one pass over the priced rows.  Attributes below a level are
    NULL there; a NULL region is told from a subtotal by the level.
    """
    m = Model(spark, tables_dir)
    links = pricing.workspace_capacity_links(m.workspaces, m.capacities, keep=["WorkspaceId"])
    by = ["Year", "Month", "region", "CapacityName", "WorkspaceName", "billing_meter_cleaned"]

    def priced(rows: DataFrame, value: str, rate: str, per: float, name: str) -> DataFrame:
        cost = pricing.with_month(pricing.price(pricing.link(rows, value, links, m.meter_links), m.rates, rate, per))
        return pricing.total(cost, [*by, "WorkspaceId"], name)

    compute = priced(m.usage_item_days, "sum_CU", "rate_rounded", pricing.SECONDS_PER_HOUR, "compute_cost")
    stored = priced(m.storage, "StaticStorageInGb", "rate", pricing.DAYS_PER_MONTH, "storage_cost")
    both = compute.unionByName(stored, allowMissingColumns=True)
    sets = [[F.col(c) for c in by[:n]] for n in (0, 2, 3, 4, 5, 6)]
    cost = {c: F.coalesce(F.sum(c), F.lit(0.0)) for c in ("compute_cost", "storage_cost")}
    rows = both.groupingSets(sets, *[F.col(c) for c in by]).agg(
        F.grouping_id().alias("_left_out"), *[v.alias(c) for c, v in cost.items()], F.count_distinct("WorkspaceId").alias("workspaces"))
    level = F.greatest(F.lit(5) - F.bit_count("_left_out"), F.lit(0)).cast("int")
    return rows.select(level.alias("level"), *by, "compute_cost", "storage_cost",
                       (F.col("compute_cost") + F.col("storage_cost")).alias("total_cost"), "workspaces")


def accrue_unbilled_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use on days without a billed rate, priced at the capacity's last earlier rate for the meter.

    Without an earlier rate the row stays with an open cost.  A row disappears
    once its day is billed, so accruals and allocated cost never overlap.
    """
    m = Model(spark, tables_dir)
    by = ["Date", "CapacityName", "billing_meter_cleaned"]
    earlier = Window.partitionBy("ResourceName", "Meter_cleaned").orderBy("UsageDate")
    cells = m.rates.select("UsageDate", "ResourceName", "Meter_cleaned", "rate", "rate_rounded",
                           F.lead("UsageDate").over(earlier).alias("_next"))

    def accrued(links: DataFrame, source: str, per: float, rate: str) -> DataFrame:
        open_ = pricing.unpriced(links, m.rates).groupBy(*by).agg((F.sum("amount") / per).alias("quantity")).filter("quantity is not null")
        r = cells.select(F.col("UsageDate").alias("rate_day"), "_next", "ResourceName", "Meter_cleaned", F.col(rate).alias("rate"))
        last = ((F.col("CapacityName") == F.col("ResourceName")) & (F.col("billing_meter_cleaned") == F.col("Meter_cleaned"))
                & (F.col("rate_day") < F.col("Date")) & (F.col("_next").isNull() | (F.col("_next") > F.col("Date"))))
        return open_.join(r, last, "left").select(
            F.lit(source).alias("source"), *by, "quantity", "rate_day", "rate", (F.col("quantity") * F.col("rate")).alias("accrued_cost"))

    return accrued(m.usage_links(), "usage", pricing.SECONDS_PER_HOUR, "rate_rounded").unionByName(
        accrued(m.storage_links(), "storage", pricing.DAYS_PER_MONTH, "rate"))


def mapping_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations that the latest page fetches map to other meters than the fetches before, with their cost under both.

    A page fetched once counts on both sides, and so do the overrides.
    Usage and storage are priced once, against both mappings.
    """
    m = Model(spark, tables_dir)
    pages = m.raw.meter_pages
    newest = pages.groupBy(F.col("url").alias("_url")).agg(F.max("fetched_at").alias("_latest"), F.count_distinct("fetched_at").alias("_fetches"))
    before = pages.join(newest, F.col("url") == F.col("_url")).filter((F.col("fetched_at") < F.col("_latest")) | (F.col("_fetches") == 1))
    old = mapping.meter_links(mapping.mapping_table(before.select(pages.columns), m.raw.meter_overrides))
    both = m.meter_links.withColumn("version", F.lit("new")).unionByName(old.withColumn("version", F.lit("old"))).filter("operation_cleaned != ''")

    def by_version(of, value: Column) -> list[Column]:
        return [of(F.when(F.col("version") == v, value)) for v in ("old", "new")]

    old_meters, new_meters = by_version(lambda c: F.sort_array(F.collect_set(c)), F.col("billing_meter_cleaned"))
    changed = both.groupBy("operation_cleaned").agg(old_meters.alias("old_meters"), new_meters.alias("new_meters")).filter("old_meters != new_meters")
    meters = both.join(changed.select("operation_cleaned"), "operation_cleaned", "left_semi")
    cost = None
    for rows, value, rate, per in ((m.usage_item_days, "sum_CU", "rate_rounded", pricing.SECONDS_PER_HOUR),
                                   (m.storage, "StaticStorageInGb", "rate", pricing.DAYS_PER_MONTH)):
        priced = pricing.price(pricing.link(rows, value, m.capacity_links, meters), m.rates, rate, per).select(
            "OperationName_cleaned", "version", "contribution")
        cost = priced if cost is None else cost.unionByName(priced)
    old_cost, new_cost = by_version(F.sum, F.col("contribution"))
    sums = cost.groupBy(F.col("OperationName_cleaned").alias("operation_cleaned")).agg(old_cost.alias("old_cost"), new_cost.alias("new_cost"))
    return changed.join(sums, "operation_cleaned", "left").select(
        "operation_cleaned", "old_meters", "new_meters", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("old_cost", "new_cost")])
