-- over model_views
, reached AS (SELECT u."Date", l.CapacityName, u.sum_CU FROM U u JOIN L l ON l.CapacityWorkspaceKey = u.CapacityWorkspaceKey)
SELECT CapacityName, "Date", sum(sum_CU) / 3600 AS cu_hours FROM reached r
WHERE NOT EXISTS (SELECT 1 FROM B b WHERE b.UsageDate = r."Date" AND b.ResourceName = r.CapacityName)
GROUP BY ALL
