-- over model_views
, guid_rates AS (
  SELECT ResourceGuid, UsageDate, ResourceName, Meter_cleaned,
         CAST(round(CAST(CAST(max(Rate) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS rate_rounded
  FROM B GROUP BY ALL HAVING max(Rate) IS NOT NULL)
SELECT g.ResourceGuid, ul.CapacityName, ul.billing_meter_cleaned, sum(ul.sum_CU / 3600 * g.rate_rounded) AS compute_cost
FROM UL ul JOIN guid_rates g ON g.UsageDate = ul."Date" AND g.ResourceName = ul.CapacityName
                             AND g.Meter_cleaned = ul.billing_meter_cleaned
WHERE ul.sum_CU IS NOT NULL
GROUP BY ALL
