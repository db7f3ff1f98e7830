-- One row per distinct metering window (DuckDB dialect).
SELECT ItemId, "Date", OperationName, sum_CU, sum_duration, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, count(*) AS copies
FROM usage_extract GROUP BY ALL
