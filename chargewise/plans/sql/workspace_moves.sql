-- Consecutive workspace snapshots on different capacities (DuckDB dialect).
WITH o AS (
  SELECT *, lag(PremiumCapacityId) OVER w AS prev_cap, lag(extracted_at) OVER w AS prev_ts, row_number() OVER w AS n
  FROM workspace_extract WINDOW w AS (PARTITION BY WorkspaceId ORDER BY extracted_at))
SELECT WorkspaceId, prev_ts AS last_seen_before, extracted_at AS first_seen_after, prev_cap AS from_capacity,
       PremiumCapacityId AS to_capacity, WorkspaceName
FROM o WHERE n > 1 AND prev_cap IS DISTINCT FROM PremiumCapacityId
