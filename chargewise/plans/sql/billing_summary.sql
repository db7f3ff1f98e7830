-- over model_views
, summed AS (
  SELECT ResourceName, Meter_cleaned, CAST(year(UsageDate) AS INTEGER) AS "Year",
         CAST(month(UsageDate) AS INTEGER) AS "Month", Currency,
         sum(PreTaxCost) AS cost, sum(UsageQuantity) AS quantity, count(*) AS lines
  FROM B GROUP BY ALL)
SELECT s.*, EXISTS (SELECT 1 FROM C c WHERE c.CapacityName = s.ResourceName) AS capacity_known FROM summed s
