-- Raw, late and lateness per metered day (DuckDB dialect).
SELECT d AS "Date", count(*) AS raw_rows, count(*) FILTER (WHERE delay >= 1) AS late_rows,
       coalesce(sum(sum_CU) FILTER (WHERE delay >= 1), 0) AS late_cu, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT CAST("Date" AS DATE) AS d, sum_CU,
             date_diff('day', CAST("Date" AS DATE), CAST(timezone('UTC', landed_at) AS DATE)) - 1 AS delay
      FROM usage_extract)
GROUP BY d
