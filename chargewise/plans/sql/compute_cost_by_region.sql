-- over model_views
SELECT region, billing_meter_cleaned, sum(contribution) AS compute_cost FROM UP GROUP BY ALL
