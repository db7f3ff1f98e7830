-- over model_views
SELECT ul."Date", ul.CapacityName, ul.billing_meter_cleaned, sum(ul.sum_CU) / 3600 AS cu_hours, count(*) AS usage_rows
FROM UL ul
WHERE NOT EXISTS (SELECT 1 FROM R r WHERE r.UsageDate = ul."Date" AND r.ResourceName = ul.CapacityName
                                      AND r.Meter_cleaned = ul.billing_meter_cleaned)
GROUP BY ALL
