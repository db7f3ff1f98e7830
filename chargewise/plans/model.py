"""The cost model over one folder of landing tables.

`Model` builds every model table lazily from the raw extracts: the usage (U),
storage (S) and billing (B) facts, the latest workspace (W) and capacity (C)
snapshots, the mapping (M), the meter dimension and the daily rates.  Only the
small mapping table is materialised when first used (written under the shared
folder); everything else runs when a query's result is written or collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chargewise import schemas
from chargewise.operators import facts, mapping, pricing, rates, snapshots
from chargewise.sources import store
from chargewise.sources.extracts import Tables


class Model:
    """Model tables and priced contributions over the landing tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.raw = Tables(spark, tables_dir)

    # Dimensions -----------------------------------------------------------
    @cached_property
    def workspaces(self) -> DataFrame:
        return snapshots.workspaces_snapshot(self.raw.workspace_extract)

    @cached_property
    def capacities(self) -> DataFrame:
        return snapshots.capacities_snapshot(self.raw.capacity_extract)

    @cached_property
    def mapping(self) -> DataFrame:
        """The mapping, built from the current pages and overrides and written as a table under the shared folder.

        It is a small dimension that priced queries read several times; the
        written table keeps the page parse and the override upsert from
        running again for each use, cuts their lineage, and gives the planner
        its real (small) size.
        """
        path = f"{store.new_store(self.spark, 'model')}/mapping"
        mapping.mapping_table(self.raw.meter_pages, self.raw.meter_overrides).write.parquet(path)
        return self.spark.read.schema(schemas.MAPPING).parquet(path)

    @cached_property
    def meters(self) -> DataFrame:
        return mapping.meter_table(self.mapping)

    @cached_property
    def meter_links(self) -> DataFrame:
        return mapping.meter_links(self.mapping)

    @cached_property
    def meter_spellings(self) -> DataFrame:
        return mapping.meter_spellings(self.mapping)

    @cached_property
    def capacity_links(self) -> DataFrame:
        return pricing.workspace_capacity_links(self.workspaces, self.capacities)

    # Facts ----------------------------------------------------------------
    @cached_property
    def usage(self) -> DataFrame:
        return facts.usage_fact(self.raw.usage_extract, self.raw.item_extract)

    @cached_property
    def usage_item_days(self) -> DataFrame:
        """Usage before namesakes merge; sums over it equal sums over the usage fact."""
        return facts.usage_item_days(self.raw.usage_extract, self.raw.item_extract)

    @cached_property
    def storage(self) -> DataFrame:
        return facts.storage_fact(self.raw.storage_extract, self.workspaces)

    @cached_property
    def billing(self) -> DataFrame:
        return facts.billing_fact(facts.capacity_lines(self.raw.billing_lines))

    @cached_property
    def rates(self) -> DataFrame:
        return rates.daily_rates(self.billing)

    # Pricing --------------------------------------------------------------
    def usage_links(self, keep=(), via: str = "workspace", fact_rows: bool = False) -> DataFrame:
        """Usage linked to capacity and meter, reduced to (key, Date, operation, keep).

        Totals come from the item-level rows, one shuffle short of the usage
        fact; fact_rows=True links the fact itself so `fact_rows` counts its rows.
        """
        links = self.capacity_links if via == "workspace" else pricing.direct_capacity_links(self.capacities)
        fact = self.usage if fact_rows else self.usage_item_days
        return pricing.link(fact, "sum_CU", links, self.meter_links, keep=keep, via=via)

    def storage_links(self, keep=()) -> DataFrame:
        return pricing.link(self.storage, "StaticStorageInGb", self.capacity_links, self.meter_links, keep=keep)

    def compute_contributions(self, keep=(), via: str = "workspace", rounded: bool = True,
                              rate_table: DataFrame | None = None, fact_rows: bool = False) -> DataFrame:
        """Usage priced at the day's rate: sum_CU / 3600 x rate (rounded to 4 digits by default)."""
        table = self.rates if rate_table is None else rate_table
        return pricing.price(self.usage_links(keep, via, fact_rows), table,
                             "rate_rounded" if rounded else "rate", pricing.SECONDS_PER_HOUR)

    def storage_contributions(self, keep=()) -> DataFrame:
        """Stored GB priced at a thirtieth of the day's unrounded rate."""
        return pricing.price(self.storage_links(keep), self.rates, "rate", pricing.DAYS_PER_MONTH)
