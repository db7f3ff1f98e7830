-- over model_views
, d AS (SELECT WorkspaceId, "Date", sum(StaticStorageInGb) AS static_gb FROM S GROUP BY ALL
        HAVING sum(StaticStorageInGb) IS NOT NULL),
  p AS (SELECT *, lag("Date") OVER w AS previous_date, lag(static_gb) OVER w AS prev FROM d
        WINDOW w AS (PARTITION BY WorkspaceId ORDER BY "Date"))
SELECT WorkspaceId, "Date", static_gb, previous_date, static_gb - prev AS change_gb,
       CASE WHEN prev <> 0 THEN (static_gb - prev) / prev END AS pct_change
FROM p
