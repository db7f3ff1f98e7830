-- over model_views
SELECT CapacityName, OperationName_cleaned, sum(contribution) AS compute_cost, sum(sum_CU) / 3600 AS cu_hours
FROM UP GROUP BY ALL
