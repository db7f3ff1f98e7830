-- over model_views
, metered AS (SELECT "Date", CapacityName, billing_meter_cleaned, sum(sum_CU) / 3600 AS metered_cu_hours
              FROM UL GROUP BY ALL),
  billed AS (SELECT UsageDate AS "Date", ResourceName AS CapacityName, Meter_cleaned AS billing_meter_cleaned,
                    sum(UsageQuantity) AS billed_quantity FROM B GROUP BY ALL)
SELECT coalesce(m."Date", b."Date") AS "Date", coalesce(m.CapacityName, b.CapacityName) AS CapacityName,
       coalesce(m.billing_meter_cleaned, b.billing_meter_cleaned) AS billing_meter_cleaned,
       m.metered_cu_hours, b.billed_quantity,
       CASE WHEN b.billed_quantity <> 0 THEN m.metered_cu_hours / b.billed_quantity END AS ratio
FROM metered m FULL JOIN billed b ON b."Date" = m."Date" AND b.CapacityName = m.CapacityName
                                  AND b.billing_meter_cleaned = m.billing_meter_cleaned
