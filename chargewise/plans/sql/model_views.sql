-- Model tables derived from the landing tables (DuckDB dialect).
WITH
W AS (
  SELECT WorkspaceId, WorkspaceKey, WorkspaceName, PremiumCapacityId, WorkspaceProvisionState,
         concat_ws('-', PremiumCapacityId, WorkspaceId) AS CapacityWorkspaceKey
  FROM workspace_extract
  WHERE CAST(timezone('UTC', extracted_at) AS DATE) =
        (SELECT max(CAST(timezone('UTC', extracted_at) AS DATE)) FROM workspace_extract)),
C AS (
  SELECT * EXCLUDE (extracted_at) FROM capacity_extract
  WHERE CAST(timezone('UTC', extracted_at) AS DATE) =
        (SELECT max(CAST(timezone('UTC', extracted_at) AS DATE)) FROM capacity_extract)),
usage_windows AS (
  SELECT DISTINCT ItemId, "Date", OperationName, sum_CU, sum_duration FROM usage_extract),
U0 AS (
  SELECT i.WorkspaceName, i.ItemKind, i.ItemName, i.capacityId, i.WorkspaceId,
         CAST(u."Date" AS DATE) AS "Date", u.OperationName,
         sum(u.sum_CU) AS sum_CU, sum(u.sum_duration) AS sum_duration
  FROM usage_windows u LEFT JOIN item_extract i ON i.ItemId = u.ItemId
  GROUP BY ALL),
U AS (
  SELECT WorkspaceName, ItemKind, ItemName, capacityId, WorkspaceId, "Date", OperationName, sum_CU, sum_duration,
         lower(regexp_replace(OperationName, '[^a-zA-Z]', '', 'g')) AS OperationName_cleaned,
         concat_ws('-', capacityId, WorkspaceId) AS CapacityWorkspaceKey
  FROM U0 WHERE sum_CU IS NOT NULL OR sum_duration IS NOT NULL),
storage_rows AS (
  SELECT DISTINCT WorkspaceId, PremiumCapacityId, WorkloadKind, WorkloadOperationKey, OperationName, "Date",
         UtilizationGb, StaticStorageInGb
  FROM storage_extract),
S0 AS (
  SELECT WorkspaceId, PremiumCapacityId, WorkloadKind, WorkloadOperationKey, OperationName,
         CAST("Date" AS DATE) AS "Date", sum(UtilizationGb) AS UtilizationInGb,
         sum(StaticStorageInGb) AS StaticStorageInGb
  FROM storage_rows GROUP BY ALL),
S AS (
  SELECT s.WorkspaceId, s.PremiumCapacityId, s.WorkloadKind, s.WorkloadOperationKey, s.OperationName, s."Date",
         s.UtilizationInGb, s.StaticStorageInGb,
         lower(regexp_replace(s.OperationName, '[^a-zA-Z]', '', 'g')) AS OperationName_cleaned,
         n.WorkspaceName, concat_ws('-', s.PremiumCapacityId, s.WorkspaceId) AS CapacityWorkspaceKey
  FROM S0 s LEFT JOIN (SELECT DISTINCT WorkspaceId, WorkspaceName FROM W) n ON n.WorkspaceId = s.WorkspaceId
  WHERE s.UtilizationInGb IS NOT NULL OR s.StaticStorageInGb IS NOT NULL),
billing_days AS (
  SELECT *, CASE WHEN regexp_full_match(CAST(UsageDate AS VARCHAR), '[0-9]{8}')
                 THEN CAST(try_strptime(CAST(UsageDate AS VARCHAR), '%Y%m%d') AS DATE) END AS day
  FROM billing_lines),
capacity_lines AS (
  SELECT * FROM billing_days WHERE day IS NOT NULL AND lower(ResourceType) = 'example.analytics/capacities'),
current_lines AS (
  SELECT DISTINCT b.* FROM capacity_lines b
  JOIN (SELECT SubscriptionId, day, max(pulled_at) AS latest FROM capacity_lines GROUP BY ALL) l
    ON l.SubscriptionId = b.SubscriptionId AND l.day = b.day AND b.pulled_at = l.latest),
B0 AS (
  SELECT day AS UsageDate, ResourceId, Meter, ResourceGuid, MeterSubCategory, Currency,
         sum(PreTaxCost) AS PreTaxCost, sum(UsageQuantity) AS UsageQuantity
  FROM current_lines GROUP BY ALL),
B AS (
  SELECT PreTaxCost, UsageQuantity, UsageDate, ResourceId, Meter, ResourceGuid, MeterSubCategory, Currency,
         string_split(ResourceId, '/')[9] AS ResourceName,
         lower(regexp_replace(Meter, '[^a-zA-Z]', '', 'g')) AS Meter_cleaned,
         CASE WHEN UsageQuantity <> 0 THEN PreTaxCost / UsageQuantity END AS Rate
  FROM B0),
R AS (
  SELECT UsageDate, ResourceName, Meter_cleaned, max(Rate) AS rate,
         CAST(round(CAST(CAST(max(Rate) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS rate_rounded,
         count(*) AS lines, count(DISTINCT Currency) AS currencies
  FROM B GROUP BY ALL HAVING max(Rate) IS NOT NULL),
latest_pages AS (
  SELECT p.* FROM meter_pages p
  JOIN (SELECT url, max(fetched_at) AS latest FROM meter_pages GROUP BY url) l
    ON l.url = p.url AND p.fetched_at = l.latest),
page_tables AS (
  SELECT page_id, unnest(t) AS tbl, unnest(generate_series(0, len(t) - 1)) AS table_idx
  FROM (SELECT page_id, regexp_extract_all(html, '(?s)<table\b.*?</table>') AS t FROM latest_pages)),
table_rows AS (
  SELECT page_id, table_idx, unnest(r) AS tr, unnest(generate_series(0, len(r) - 1)) AS row_idx
  FROM (SELECT page_id, table_idx, regexp_extract_all(tbl, '(?s)<tr\b.*?</tr>') AS r FROM page_tables)),
row_cells AS (
  SELECT page_id, table_idx, row_idx,
         list_transform(regexp_extract_all(tr, '(?s)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
           lambda x: trim(replace(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'),
                '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'))) AS cells
  FROM table_rows),
headers AS (
  SELECT page_id, table_idx, list_transform(cells, lambda x: replace(lower(x), ' ', '_')) AS names
  FROM row_cells WHERE row_idx = 0),
scraped AS (
  SELECT b.page_id, b.table_idx, b.row_idx,
         CASE WHEN list_position(h.names, 'operation') > 0 THEN b.cells[list_position(h.names, 'operation')] END
           AS operation,
         CASE WHEN list_position(h.names, 'billing_meter') > 0
              THEN b.cells[list_position(h.names, 'billing_meter')] END AS billing_meter
  FROM row_cells b JOIN headers h ON h.page_id = b.page_id AND h.table_idx = b.table_idx
  WHERE b.row_idx > 0),
target AS (
  SELECT DISTINCT operation, billing_meter,
         lower(regexp_replace(operation, '[^a-zA-Z]', '', 'g')) AS operation_cleaned,
         lower(regexp_replace(billing_meter, '[^a-zA-Z]', '', 'g')) AS billing_meter_cleaned
  FROM (SELECT operation, replace(billing_meter, 'Operations via API', 'Operations via Proxy') AS billing_meter
        FROM scraped)),
overrides AS (
  SELECT DISTINCT operation, billing_meter,
         lower(regexp_replace(operation, '[^a-zA-Z]', '', 'g')) AS operation_cleaned,
         lower(regexp_replace(billing_meter, '[^a-zA-Z]', '', 'g')) AS billing_meter_cleaned
  FROM meter_overrides),
M AS (
  SELECT CASE WHEN o.operation_cleaned IS NOT NULL THEN o.operation ELSE t.operation END AS operation,
         CASE WHEN o.operation_cleaned IS NOT NULL THEN o.billing_meter ELSE t.billing_meter END AS billing_meter,
         CASE WHEN o.operation_cleaned IS NOT NULL THEN o.operation_cleaned ELSE t.operation_cleaned END
           AS operation_cleaned,
         CASE WHEN o.operation_cleaned IS NOT NULL THEN o.billing_meter_cleaned ELSE t.billing_meter_cleaned END
           AS billing_meter_cleaned
  FROM target t LEFT JOIN overrides o ON o.operation_cleaned = t.operation_cleaned
  UNION ALL
  SELECT o.operation, o.billing_meter, o.operation_cleaned, o.billing_meter_cleaned FROM overrides o
  WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.operation_cleaned = o.operation_cleaned)),
ML AS (
  SELECT DISTINCT operation_cleaned, billing_meter_cleaned FROM M
  WHERE operation_cleaned IS NOT NULL AND billing_meter_cleaned IS NOT NULL),
SP AS (
  SELECT billing_meter_cleaned, min(billing_meter) AS billing_meter FROM M
  WHERE billing_meter_cleaned IS NOT NULL GROUP BY billing_meter_cleaned),
L AS (
  SELECT w.CapacityWorkspaceKey, w.WorkspaceName AS link_workspace, c.capacityId AS link_capacity_id,
         c.CapacityName, c.region
  FROM (SELECT DISTINCT CapacityWorkspaceKey, WorkspaceName, PremiumCapacityId FROM W) w
  JOIN (SELECT DISTINCT capacityId, CapacityName, region FROM C) c ON c.capacityId = w.PremiumCapacityId),
UL AS (
  SELECT u.*, l.link_workspace, l.link_capacity_id, l.CapacityName, l.region, ml.billing_meter_cleaned
  FROM U u JOIN L l ON l.CapacityWorkspaceKey = u.CapacityWorkspaceKey
  JOIN ML ml ON ml.operation_cleaned = u.OperationName_cleaned),
UP AS (
  SELECT ul.*, r.rate, r.rate_rounded, ul.sum_CU / 3600 * r.rate_rounded AS contribution
  FROM UL ul JOIN R r ON r.UsageDate = ul."Date" AND r.ResourceName = ul.CapacityName
                     AND r.Meter_cleaned = ul.billing_meter_cleaned
  WHERE ul.sum_CU IS NOT NULL),
SL AS (
  SELECT s.*, l.link_workspace, l.link_capacity_id, l.CapacityName, l.region, ml.billing_meter_cleaned
  FROM S s JOIN L l ON l.CapacityWorkspaceKey = s.CapacityWorkspaceKey
  JOIN ML ml ON ml.operation_cleaned = s.OperationName_cleaned),
SPR AS (
  SELECT sl.*, r.rate, sl.StaticStorageInGb / 30 * r.rate AS contribution
  FROM SL sl JOIN R r ON r.UsageDate = sl."Date" AND r.ResourceName = sl.CapacityName
                     AND r.Meter_cleaned = sl.billing_meter_cleaned
  WHERE sl.StaticStorageInGb IS NOT NULL)
