WITH span AS (SELECT min(CAST("Date" AS DATE)) AS lo, max(CAST("Date" AS DATE)) AS hi FROM usage_extract),
hours AS (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), hi + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS h FROM span),
use AS (
  SELECT i.capacityId, date_trunc('hour', w."Date") AS h, sum(w.sum_CU) AS cu
  FROM (SELECT DISTINCT ItemId, "Date", OperationName, sum_CU, sum_duration FROM usage_extract) w
  JOIN item_extract i ON i.ItemId = w.ItemId GROUP BY ALL),
sizes AS (
  SELECT DISTINCT capacityId, extracted_at, CAST(timezone('UTC', extracted_at) AS DATE) AS d,
         nullif(TRY_CAST(regexp_extract(sku, '([0-9]+)$', 1) AS BIGINT), 0) AS units
  FROM capacity_extract),
grid AS (
  SELECT c.capacityId, hours.h, coalesce(use.cu, 0) AS cu,
         coalesce((SELECT max_by(units, extracted_at) FROM sizes s WHERE s.capacityId = c.capacityId AND s.d <= CAST(hours.h AS DATE)),
                  (SELECT min_by(units, extracted_at) FROM sizes s WHERE s.capacityId = c.capacityId)) AS units
  FROM (SELECT DISTINCT capacityId FROM capacity_extract) c CROSS JOIN hours
  LEFT JOIN use ON use.capacityId = c.capacityId AND use.h = hours.h),
fits AS (
  SELECT capacityId, p, count(*) FILTER (cu > p * 3600) AS above, count(*) AS n
  FROM grid CROSS JOIN (SELECT unnest([2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096]) AS p) GROUP BY ALL),
now AS (SELECT capacityId, max_by(CapacityName, extracted_at) AS name FROM capacity_extract GROUP BY ALL),
now_units AS (SELECT capacityId, max_by(units, extracted_at) AS units FROM sizes GROUP BY ALL)
SELECT g.capacityId, any_value(now.name) AS CapacityName, any_value(now_units.units) AS current_units, sum(cu) / (sum(g.units) * 3600) AS used_share,
       count(*) FILTER (cu > g.units * 3600) AS overloaded_hours,
       (SELECT CAST(min(p) AS BIGINT) FROM fits f WHERE f.capacityId = g.capacityId AND above <= 0.01 * n) AS recommended_units
FROM grid g JOIN now ON now.capacityId = g.capacityId JOIN now_units ON now_units.capacityId = g.capacityId GROUP BY g.capacityId
