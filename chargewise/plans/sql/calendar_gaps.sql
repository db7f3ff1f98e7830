-- over model_views
SELECT 'usage' AS fact, "Date" AS day, count(*) AS fact_rows FROM U
WHERE "Date" NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY ALL
UNION ALL
SELECT 'storage' AS fact, "Date" AS day, count(*) AS fact_rows FROM S
WHERE "Date" NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY ALL
UNION ALL
SELECT 'billing' AS fact, UsageDate AS day, count(*) AS fact_rows FROM B
WHERE UsageDate NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY ALL
