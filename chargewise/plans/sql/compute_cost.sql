-- over model_views
SELECT p.CapacityName, p.link_workspace AS WorkspaceName, p.billing_meter_cleaned, sp.billing_meter,
       sum(p.contribution) AS compute_cost
FROM UP p LEFT JOIN SP sp ON sp.billing_meter_cleaned = p.billing_meter_cleaned
GROUP BY ALL
