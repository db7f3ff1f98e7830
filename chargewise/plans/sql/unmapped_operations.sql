-- over model_views
, mk AS (SELECT DISTINCT operation_cleaned FROM M WHERE operation_cleaned IS NOT NULL)
SELECT 'usage' AS source, OperationName_cleaned, sum(sum_CU) AS amount, count(*) AS fact_rows,
       min("Date") AS first_day, max("Date") AS last_day
FROM U WHERE NOT EXISTS (SELECT 1 FROM mk WHERE mk.operation_cleaned = U.OperationName_cleaned) GROUP BY ALL
UNION ALL
SELECT 'storage' AS source, OperationName_cleaned, sum(StaticStorageInGb) AS amount, count(*) AS fact_rows,
       min("Date") AS first_day, max("Date") AS last_day
FROM S WHERE NOT EXISTS (SELECT 1 FROM mk WHERE mk.operation_cleaned = S.OperationName_cleaned) GROUP BY ALL
