-- over model_views
SELECT "Date", CapacityName, billing_meter_cleaned, OperationName_cleaned,
       sum(sum_CU) / 3600 AS cu_hours, any_value(rate_rounded) AS rate,
       sum(sum_CU) / 3600 * any_value(rate_rounded) AS cost, count(*) AS usage_rows
FROM (SELECT ul.*, r.rate_rounded FROM UL ul JOIN R r ON r.UsageDate = ul."Date" AND r.ResourceName = ul.CapacityName
                                              AND r.Meter_cleaned = ul.billing_meter_cleaned)
GROUP BY ALL
