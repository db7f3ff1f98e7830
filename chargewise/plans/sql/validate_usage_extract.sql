-- Usage rows failing a check, with the first failing reason (DuckDB dialect).
WITH chk AS (
  SELECT u.*, min(landed_at) OVER (PARTITION BY ItemId, "Date", OperationName, sum_CU, sum_duration) AS first_landed,
         row_number() OVER (PARTITION BY ItemId, "Date", OperationName, sum_CU, sum_duration, landed_at) AS copy_no
  FROM usage_extract u),
r AS (
  SELECT *, CASE
      WHEN OperationName IS NULL OR lower(regexp_replace(OperationName, '[^a-zA-Z]', '', 'g')) = '' THEN 'null_operation'
      WHEN sum_CU IS NULL AND sum_duration IS NULL THEN 'no_values'
      WHEN NOT EXISTS (SELECT 1 FROM item_extract i WHERE i.ItemId = chk.ItemId) THEN 'unknown_item'
      WHEN landed_at > first_landed OR copy_no > 1 THEN 'repeat' END AS reason
  FROM chk)
SELECT ItemId, "Date", OperationName, sum_CU, sum_duration, landed_at, reason FROM r WHERE reason IS NOT NULL
