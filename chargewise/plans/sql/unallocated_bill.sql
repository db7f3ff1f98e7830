-- over model_views
, billed AS (SELECT UsageDate, ResourceName, Meter_cleaned, sum(PreTaxCost) AS billed FROM B GROUP BY ALL),
  alloc AS (SELECT "Date", CapacityName, billing_meter_cleaned, sum(contribution) AS allocated
            FROM (SELECT "Date", CapacityName, billing_meter_cleaned, contribution FROM UP
                  UNION ALL SELECT "Date", CapacityName, billing_meter_cleaned, contribution FROM SPR)
            GROUP BY ALL)
SELECT b.UsageDate, b.ResourceName, b.Meter_cleaned, b.billed, coalesce(a.allocated, 0) AS allocated,
       b.billed - coalesce(a.allocated, 0) AS unallocated
FROM billed b LEFT JOIN alloc a ON a."Date" = b.UsageDate AND a.CapacityName = b.ResourceName
                                AND a.billing_meter_cleaned = b.Meter_cleaned
