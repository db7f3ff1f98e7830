-- Item-days more than three standard deviations above the previous 28 days (DuckDB dialect).
WITH w AS (SELECT DISTINCT ItemId, "Date", OperationName, sum_CU, sum_duration FROM usage_extract),
d AS (SELECT ItemId, CAST("Date" AS DATE) AS "Date", sum(sum_CU) AS cu FROM w GROUP BY ALL HAVING sum(sum_CU) IS NOT NULL),
s AS (
  SELECT *, count(cu) OVER h AS n, avg(cu) OVER h AS mean_cu, stddev_pop(cu) OVER h AS std_cu FROM d
  WINDOW h AS (PARTITION BY ItemId ORDER BY "Date" RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT ItemId, "Date", cu, mean_cu, std_cu, (cu - mean_cu) / std_cu AS z FROM s
WHERE n >= 7 AND std_cu > 0 AND (cu - mean_cu) / std_cu > 3
