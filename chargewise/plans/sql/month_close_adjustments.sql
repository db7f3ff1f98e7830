-- over model_views
, usage_known AS (
  SELECT DISTINCT ItemId, "Date", OperationName, sum_CU, sum_duration FROM usage_extract
  WHERE timezone('UTC', landed_at) < date_trunc('month', "Date") + INTERVAL 1 MONTH + INTERVAL 3 DAY),
storage_known AS (
  SELECT DISTINCT WorkspaceId, PremiumCapacityId, WorkloadKind, WorkloadOperationKey, OperationName, "Date", UtilizationGb, StaticStorageInGb
  FROM storage_extract WHERE timezone('UTC', landed_at) < date_trunc('month', "Date") + INTERVAL 1 MONTH + INTERVAL 3 DAY),
lines_known AS (
  SELECT * FROM capacity_lines WHERE timezone('UTC', pulled_at) < date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 3 DAY),
lines_then AS (
  SELECT DISTINCT b.* FROM lines_known b
  JOIN (SELECT SubscriptionId, day, max(pulled_at) AS latest FROM lines_known GROUP BY ALL) l
    ON l.SubscriptionId = b.SubscriptionId AND l.day = b.day AND b.pulled_at = l.latest),
bill_then AS (
  SELECT day, string_split(ResourceId, '/')[9] AS name, lower(regexp_replace(Meter, '[^a-zA-Z]', '', 'g')) AS meter,
         CASE WHEN sum(UsageQuantity) <> 0 THEN sum(PreTaxCost) / sum(UsageQuantity) END AS Rate
  FROM lines_then GROUP BY day, ResourceId, Meter, ResourceGuid, MeterSubCategory, Currency),
rates_then AS (
  SELECT day, name, meter, max(Rate) AS rate,
         CAST(round(CAST(CAST(max(Rate) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS rate_rounded
  FROM bill_then GROUP BY ALL HAVING max(Rate) IS NOT NULL),
issued AS (
  SELECT L.CapacityName, L.link_workspace AS ws, u."Date" AS d, u.sum_CU / 3600 * r.rate_rounded AS c
  FROM usage_known u JOIN item_extract i ON i.ItemId = u.ItemId
  JOIN L ON L.CapacityWorkspaceKey = concat_ws('-', i.capacityId, i.WorkspaceId)
  JOIN ML ON ML.operation_cleaned = lower(regexp_replace(u.OperationName, '[^a-zA-Z]', '', 'g'))
  JOIN rates_then r ON r.day = CAST(u."Date" AS DATE) AND r.name = L.CapacityName AND r.meter = ML.billing_meter_cleaned
  WHERE u.sum_CU IS NOT NULL
  UNION ALL
  SELECT L.CapacityName, L.link_workspace, s."Date", s.StaticStorageInGb / 30 * r.rate
  FROM storage_known s JOIN L ON L.CapacityWorkspaceKey = concat_ws('-', s.PremiumCapacityId, s.WorkspaceId)
  JOIN ML ON ML.operation_cleaned = lower(regexp_replace(s.OperationName, '[^a-zA-Z]', '', 'g'))
  JOIN rates_then r ON r.day = CAST(s."Date" AS DATE) AND r.name = L.CapacityName AND r.meter = ML.billing_meter_cleaned
  WHERE s.StaticStorageInGb IS NOT NULL),
sides AS (
  SELECT CapacityName, ws, d, c AS issued, NULL AS current FROM issued
  UNION ALL SELECT CapacityName, link_workspace, "Date", NULL, contribution FROM UP
  UNION ALL SELECT CapacityName, link_workspace, "Date", NULL, contribution FROM SPR)
SELECT CapacityName, ws AS WorkspaceName, CAST(year(d) AS INTEGER) AS "Year", CAST(month(d) AS INTEGER) AS "Month",
       coalesce(sum(issued), 0) AS issued_cost, coalesce(sum(current), 0) AS current_cost,
       round(coalesce(sum(current), 0) - coalesce(sum(issued), 0), 4) AS adjustment
FROM sides GROUP BY CapacityName, ws, year(d), month(d)
