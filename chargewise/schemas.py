"""Declared schemas of the raw inputs and of the stored model tables.

Every read goes through one of these, so an empty batch or a column that
mixes integral and fractional numbers never depends on inference.
"""

from pyspark.sql import types as T

S, D, L, I, TS, NTZ, DT = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.IntegerType(),
    T.TimestampType(),
    T.TimestampNTZType(),
    T.DateType(),
)


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Raw landing tables.
CAPACITY_EXTRACT = _struct(
    ("capacityId", S), ("state", L), ("source", L), ("capacityPlan", S),
    ("capacityNumberOfVCores", L), ("capacityMemoryInGB", L), ("o365AddonId", S),
    ("mode", L), ("region", S), ("CapacityName", S), ("sku", S),
    ("creationDate", NTZ), ("Owners", S), ("extracted_at", TS),
)
WORKSPACE_EXTRACT = _struct(
    ("WorkspaceId", S), ("WorkspaceKey", S), ("WorkspaceName", S),
    ("PremiumCapacityId", S), ("WorkspaceProvisionState", S), ("extracted_at", TS),
)
ITEM_EXTRACT = _struct(
    ("ItemId", S), ("WorkspaceName", S), ("ItemKind", S), ("ItemName", S),
    ("capacityId", S), ("WorkspaceId", S),
)
USAGE_EXTRACT = _struct(
    ("ItemId", S), ("Date", NTZ), ("OperationName", S), ("sum_CU", D),
    ("sum_duration", D), ("landed_at", TS),
)
STORAGE_EXTRACT = _struct(
    ("WorkspaceId", S), ("PremiumCapacityId", S), ("WorkloadKind", S),
    ("WorkloadOperationKey", S), ("OperationName", S), ("Date", NTZ),
    ("UtilizationGb", D), ("StaticStorageInGb", D), ("landed_at", TS),
)
BILLING_LINES = _struct(
    ("SubscriptionId", S), ("ResourceType", S), ("UsageDate", L), ("ResourceId", S),
    ("Meter", S), ("ResourceGuid", S), ("MeterSubCategory", S), ("Currency", S),
    ("PreTaxCost", D), ("UsageQuantity", D), ("pulled_at", TS),
)
BILLING_RESPONSES = _struct(("response_id", L), ("pulled_at", TS), ("body", S))
METER_PAGES = _struct(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S))
METER_OVERRIDES = _struct(("operation", S), ("billing_meter", S))

RAW = {
    "capacity_extract": CAPACITY_EXTRACT,
    "workspace_extract": WORKSPACE_EXTRACT,
    "item_extract": ITEM_EXTRACT,
    "usage_extract": USAGE_EXTRACT,
    "storage_extract": STORAGE_EXTRACT,
    "billing_lines": BILLING_LINES,
    "billing_responses": BILLING_RESPONSES,
    "meter_pages": METER_PAGES,
    "meter_overrides": METER_OVERRIDES,
}

# Stored model tables.
USAGE_FACT = _struct(
    ("WorkspaceName", S), ("ItemKind", S), ("ItemName", S), ("capacityId", S),
    ("WorkspaceId", S), ("Date", DT), ("OperationName", S), ("sum_CU", D),
    ("sum_duration", D), ("OperationName_cleaned", S), ("CapacityWorkspaceKey", S),
)
STORAGE_FACT = _struct(
    ("WorkspaceId", S), ("PremiumCapacityId", S), ("WorkloadKind", S),
    ("WorkloadOperationKey", S), ("OperationName", S), ("Date", DT),
    ("UtilizationInGb", D), ("StaticStorageInGb", D), ("OperationName_cleaned", S),
    ("WorkspaceName", S), ("CapacityWorkspaceKey", S),
)
BILLING_FACT = _struct(
    ("PreTaxCost", D), ("UsageQuantity", D), ("UsageDate", DT), ("ResourceId", S),
    ("Meter", S), ("ResourceGuid", S), ("MeterSubCategory", S), ("Currency", S),
    ("ResourceName", S), ("Meter_cleaned", S), ("Rate", D),
)
CAPACITIES = _struct(*[(f.name, f.dataType) for f in CAPACITY_EXTRACT.fields if f.name != "extracted_at"])
WORKSPACES = _struct(
    ("WorkspaceId", S), ("WorkspaceKey", S), ("WorkspaceName", S),
    ("PremiumCapacityId", S), ("WorkspaceProvisionState", S), ("CapacityWorkspaceKey", S),
)
MAPPING = _struct(
    ("operation", S), ("billing_meter", S), ("operation_cleaned", S), ("billing_meter_cleaned", S),
)
METERS = _struct(("billing_meter_cleaned", S), ("billing_meter", S))
CALENDAR = _struct(("Date", DT), ("Year", I), ("Month", I))

USAGE_KEY = ["WorkspaceName", "ItemKind", "ItemName", "capacityId", "WorkspaceId", "Date", "OperationName"]
STORAGE_KEY = ["WorkspaceId", "WorkspaceName", "PremiumCapacityId", "WorkloadKind",
               "WorkloadOperationKey", "OperationName", "Date"]
BILLING_KEY = ["UsageDate", "ResourceId", "Meter", "ResourceGuid", "MeterSubCategory", "Currency"]
USAGE_WINDOW = ["ItemId", "Date", "OperationName", "sum_CU", "sum_duration"]
