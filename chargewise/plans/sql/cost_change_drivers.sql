-- over model_views
, months AS (
  SELECT CapacityName AS c, billing_meter_cleaned AS b, date_trunc('month', "Date") AS m, sum(contribution) AS cost, sum(sum_CU) / 3600 AS hours
  FROM UP GROUP BY ALL),
x AS (
  SELECT c, b, k.m, coalesce(p.cost, 0) AS cost0, coalesce(n.cost, 0) AS cost1, coalesce(p.hours, 0) AS h0, coalesce(n.hours, 0) AS h1
  FROM (SELECT c, b, m FROM months UNION SELECT c, b, m + INTERVAL 1 MONTH FROM months) k
  LEFT JOIN months n USING (c, b, m)
  LEFT JOIN (SELECT c, b, m + INTERVAL 1 MONTH AS m, cost, hours FROM months) p USING (c, b, m)
  WHERE k.m > (SELECT min(m) FROM months) AND k.m <= (SELECT max(m) FROM months))
SELECT c AS CapacityName, b AS billing_meter_cleaned, CAST(year(m) AS INTEGER) AS "Year", CAST(month(m) AS INTEGER) AS "Month",
       cost0 AS previous_cost, cost1 AS cost,
       round(CASE WHEN h0 = 0 OR h1 = 0 THEN cost1 - cost0 ELSE (h1 - h0) * (cost0 / h0) END, 4) AS usage_effect,
       round(CASE WHEN h0 = 0 OR h1 = 0 THEN 0 ELSE (cost1 / h1 - cost0 / h0) * h1 END, 4) AS price_effect
FROM x
