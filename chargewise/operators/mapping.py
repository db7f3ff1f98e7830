"""Operation-to-meter mapping from documentation tables and overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions import normalize_key, rewrite_alias
from chargewise.sources.html_tables import html_table_rows
from chargewise.sources.store import upsert

MAPPING_COLUMNS = ["operation", "billing_meter", "operation_cleaned", "billing_meter_cleaned"]


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Only the latest fetch (greatest fetched_at) of each url."""
    latest = pages.groupBy("url").agg(F.max("fetched_at").alias("_latest"))
    return (pages.join(latest, "url").filter(F.col("fetched_at") == F.col("_latest"))
            .drop("_latest"))


def header_name(cell) -> F.Column:
    """Column name from a header cell: lower case, spaces as '_'."""
    return F.replace(F.lower(cell), F.lit(" "), F.lit("_"))


def promote_header(rows: DataFrame, wanted=("operation", "billing_meter")) -> DataFrame:
    """Each table's row 0 names its columns; later rows become records.

    rows: page_id, table_idx, row_idx, cells.  A name used twice resolves to
    its first column; a missing column or a short row gives NULL.
    """
    headers = rows.filter(F.col("row_idx") == 0).select(
        "page_id", "table_idx", F.transform("cells", header_name).alias("names"))
    body = rows.filter(F.col("row_idx") > 0)
    joined = body.join(headers, ["page_id", "table_idx"])
    picked = []
    for name in wanted:
        pos = F.array_position("names", F.lit(name))
        picked.append(F.when(pos > 0, F.try_element_at("cells", pos.cast("int"))).alias(name))
    return joined.select("page_id", "table_idx", "row_idx", *picked)


def with_mapping_keys(df: DataFrame) -> DataFrame:
    return df.select(
        "operation", "billing_meter",
        normalize_key("operation").alias("operation_cleaned"),
        normalize_key("billing_meter").alias("billing_meter_cleaned"),
    )


def scraped_mapping(pages: DataFrame) -> DataFrame:
    """Distinct (operation, billing_meter, keys) rows from the latest page fetches."""
    records = promote_header(html_table_rows(latest_fetches(pages)))
    renamed = records.select("operation", rewrite_alias("billing_meter").alias("billing_meter"))
    return with_mapping_keys(renamed).distinct()


def override_rows(overrides: DataFrame) -> DataFrame:
    """Distinct overrides with their cleaned keys."""
    return with_mapping_keys(overrides.select("operation", "billing_meter")).distinct()


def mapping_table(pages: DataFrame, overrides: DataFrame) -> DataFrame:
    """Scraped mapping with overrides winning on operation_cleaned."""
    return upsert(scraped_mapping(pages), override_rows(overrides), "operation_cleaned")


def meter_table(mapping: DataFrame) -> DataFrame:
    """Distinct (billing_meter_cleaned, billing_meter) pairs."""
    return mapping.select("billing_meter_cleaned", "billing_meter").distinct()


def meter_links(mapping: DataFrame) -> DataFrame:
    """Distinct non-null (operation_cleaned, billing_meter_cleaned) pairs."""
    return (mapping.select("operation_cleaned", "billing_meter_cleaned")
            .filter(F.col("operation_cleaned").isNotNull() & F.col("billing_meter_cleaned").isNotNull())
            .distinct())


def meter_spellings(mapping: DataFrame) -> DataFrame:
    """Smallest display spelling of each cleaned meter, by code point."""
    return (mapping.filter(F.col("billing_meter_cleaned").isNotNull())
            .groupBy("billing_meter_cleaned").agg(F.min("billing_meter").alias("billing_meter")))
