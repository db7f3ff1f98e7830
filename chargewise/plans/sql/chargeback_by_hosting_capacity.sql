-- over model_views
, hosts AS (
  SELECT DISTINCT WorkspaceId, PremiumCapacityId, CAST(timezone('UTC', extracted_at) AS DATE) AS d, extracted_at FROM workspace_extract),
names AS (
  SELECT DISTINCT capacityId, CapacityName, CAST(timezone('UTC', extracted_at) AS DATE) AS d, extracted_at FROM capacity_extract),
use_days AS (SELECT DISTINCT WorkspaceId, "Date" FROM U),
host_of AS (
  SELECT u.WorkspaceId, u."Date", coalesce(max(h.extracted_at) FILTER (h.d <= u."Date"), min(h.extracted_at)) AS at
  FROM use_days u JOIN hosts h ON h.WorkspaceId = u.WorkspaceId GROUP BY ALL),
charged AS (
  SELECT h.PremiumCapacityId AS cap, u.WorkspaceId, u."Date", u.OperationName_cleaned AS op, u.sum_CU AS cu, NULL AS gb
  FROM U JOIN host_of o ON o.WorkspaceId = u.WorkspaceId AND o."Date" = u."Date"
  JOIN hosts h ON h.WorkspaceId = o.WorkspaceId AND h.extracted_at = o.at
  UNION ALL SELECT PremiumCapacityId, WorkspaceId, "Date", OperationName_cleaned, NULL, StaticStorageInGb FROM S),
cap_days AS (SELECT DISTINCT cap, "Date" FROM charged WHERE cap IS NOT NULL),
name_of AS (
  SELECT c.cap, c."Date", coalesce(max(n.extracted_at) FILTER (n.d <= c."Date"), min(n.extracted_at)) AS at
  FROM cap_days c JOIN names n ON n.capacityId = c.cap GROUP BY ALL),
priced AS (
  SELECT c.cap, c.WorkspaceId, c."Date" AS d, c.cu / 3600 * r.rate_rounded AS compute, c.gb / 30 * r.rate AS storage
  FROM charged c JOIN name_of o ON o.cap = c.cap AND o."Date" = c."Date"
  JOIN names n ON n.capacityId = o.cap AND n.extracted_at = o.at
  JOIN ML ON ML.operation_cleaned = c.op
  JOIN R r ON r.UsageDate = c."Date" AND r.ResourceName = n.CapacityName AND r.Meter_cleaned = ML.billing_meter_cleaned
  WHERE c.cu IS NOT NULL OR c.gb IS NOT NULL)
SELECT cap AS capacityId, WorkspaceId, CAST(year(d) AS INTEGER) AS "Year", CAST(month(d) AS INTEGER) AS "Month",
       (SELECT max_by(CapacityName, extracted_at) FROM capacity_extract e WHERE e.capacityId = cap) AS CapacityName,
       (SELECT max_by(WorkspaceName, extracted_at) FROM workspace_extract e WHERE e.WorkspaceId = priced.WorkspaceId) AS WorkspaceName,
       coalesce(sum(compute), 0) AS compute_cost, coalesce(sum(storage), 0) AS storage_cost,
       coalesce(sum(compute), 0) + coalesce(sum(storage), 0) AS total_cost
FROM priced GROUP BY cap, WorkspaceId, year(d), month(d)
