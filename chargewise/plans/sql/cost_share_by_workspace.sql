-- over model_views
, per_ws AS (SELECT CapacityName, CAST(year("Date") AS INTEGER) AS "Year", CAST(month("Date") AS INTEGER) AS "Month",
                    link_workspace AS WorkspaceName, sum(contribution) AS compute_cost FROM UP GROUP BY ALL)
SELECT *, CASE WHEN sum(compute_cost) OVER (PARTITION BY CapacityName, "Year", "Month") <> 0
               THEN compute_cost / sum(compute_cost) OVER (PARTITION BY CapacityName, "Year", "Month") END AS share
FROM per_ws
