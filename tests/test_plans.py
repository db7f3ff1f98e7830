"""Physical plans: no cartesian products, filters reach the scan, day filters prune partitions."""

import datetime as dt

from pyspark.sql import functions as F

from chargewise import schemas
from chargewise.operators import facts
from chargewise.plans import billing, costs, mapping, model_queries, statements, usage
from chargewise.plans.loads import day_range
from chargewise.sources.extracts import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_products(spark, sf_dir):
    for query in (costs.compute_cost, costs.storage_cost, costs.cost_by_month, costs.top_items_by_cost,
                  billing.unallocated_bill, model_queries.drill_across, usage.usage_summary,
                  mapping.operation_spelling_variants):
        plan = _plan(query(spark, sf_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, query.__name__


def test_load_filters_reach_the_scan(spark, sf_dir):
    u = Tables(spark, sf_dir).usage_extract
    rows = u.filter((F.col("landed_at") <= F.lit(dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)))
                    & day_range("Date", dt.date(2026, 10, 1), dt.date(2026, 10, 31)))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters: ["):]
    pushed = pushed[:pushed.index("]")]
    assert "LessThanOrEqual(landed_at" in pushed
    assert "GreaterThanOrEqual(Date,2026-10-02" in pushed and "LessThan(Date,2026-11-01" in pushed


def test_day_filter_prunes_fact_partitions(spark, scratch):
    df = spark.createDataFrame([(dt.date(2025, 3, d), float(d)) for d in range(1, 6)], "Date date, v double")
    df.write.partitionBy("Date").parquet(scratch + "/fact")
    read = spark.read.parquet(scratch + "/fact").filter(F.col("Date") == dt.date(2025, 3, 2))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Date" in plan and read.count() == 1


def test_hot_item_is_reduced_before_the_item_join(spark, sf_dir):
    plan = _plan(usage.daily_usage(spark, sf_dir))
    # The join with items sits above the (ItemId, day, operation) partial aggregate.
    join_at = plan.find("HashJoin [ItemId")
    if join_at < 0:
        join_at = plan.find("SortMergeJoin [ItemId")
    assert join_at >= 0 and "HashAggregate(keys=[ItemId" in plan[join_at:]


def test_fact_dealt_by_day_needs_no_further_shuffle(spark, sf_dir):
    raw = Tables(spark, sf_dir)
    plain, dealt = (facts.usage_fact(raw.usage_extract, raw.item_extract, days) for days in (0, 91))
    assert _plan(dealt).count("Exchange hashpartitioning") == _plan(plain).count("Exchange hashpartitioning")
    assert "Exchange hashpartitioning(Date" in _plan(dealt)


def test_copies_are_counted_and_ranked_in_two_shuffles(spark, sf_dir):
    rows = Tables(spark, sf_dir).usage_extract
    plan = _plan(billing.counted_copies(rows, schemas.USAGE_WINDOW, order=["landed_at"]))
    assert plan.count("Exchange") == 2 and "Join" not in plan


READ_ONLY = {
    statements: ["full_bill_chargeback", "month_close_adjustments", "cost_change_drivers", "chargeback_by_hosting_capacity",
                 "chargeback_report", "accrue_unbilled_cost", "mapping_change_impact"],
    costs: ["compute_cost", "storage_cost", "item_cost", "compute_cost_direct", "priced_usage", "compute_cost_by_day",
            "compute_cost_by_operation", "compute_cost_by_item_kind", "compute_cost_by_region",
            "compute_cost_by_resource_guid", "cost_by_month", "workspace_chargeback_monthly",
            "cost_share_by_workspace", "top_items_by_cost", "month_to_date_cost", "forecast_capacity_cost"],
    billing: ["daily_billing", "daily_rates", "billing_response_rows", "billing_restatements", "billing_summary",
              "unallocated_bill", "metered_vs_billed_quantity", "rate_changes", "unknown_billing_capacities",
              "mixed_currency_cells", "missing_billing_days", "allocation_coverage", "meter_rate_summary"],
    usage: ["daily_usage", "daily_storage", "usage_summary", "dedupe_usage_extract", "late_arrivals", "idle_items",
            "item_namesakes", "usage_spikes", "approx_distinct_items", "approx_cu_quantiles", "unmapped_operations",
            "unpriced_usage", "storage_growth", "calendar_gaps"],
    mapping: ["page_table_rows", "scraped_mapping_rows", "preview_meters", "mapping_conflicts",
              "operation_spelling_variants"],
    model_queries: ["drill_across", "slice_by_region", "cross_filter_operations", "relationship_violations"],
}


def test_no_read_only_query_plans_a_cartesian_product(spark, sf_dir):
    for module, names in READ_ONLY.items():
        for name in names:
            plan = _plan(getattr(module, name)(spark, sf_dir))
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
