-- over model_views
, amounts AS (
  SELECT 'usage' AS source, "Date" AS d, CapacityName AS c, billing_meter_cleaned AS b, sum(sum_CU) / 3600 AS q FROM UL GROUP BY ALL
  UNION ALL SELECT 'storage', "Date", CapacityName, billing_meter_cleaned, sum(StaticStorageInGb) / 30 FROM SL GROUP BY ALL),
open_ AS (
  SELECT * FROM amounts a WHERE q IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM R WHERE R.UsageDate = a.d AND R.ResourceName = a.c AND R.Meter_cleaned = a.b)),
x AS (
  SELECT o.*, r.UsageDate AS rate_day, CASE source WHEN 'usage' THEN r.rate_rounded ELSE r.rate END AS rate
  FROM open_ o ASOF LEFT JOIN R r ON r.ResourceName = o.c AND r.Meter_cleaned = o.b AND r.UsageDate < o.d)
SELECT source, d AS "Date", c AS CapacityName, b AS billing_meter_cleaned, q AS quantity, rate_day, rate, q * rate AS accrued_cost FROM x
