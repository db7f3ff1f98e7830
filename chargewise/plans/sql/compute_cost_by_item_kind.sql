-- over model_views
SELECT CapacityName, ItemKind, sum(contribution) AS compute_cost FROM UP GROUP BY ALL
