-- over model_views
, spell AS (SELECT OperationName, lower(regexp_replace(OperationName, '[^a-zA-Z]', '', 'g')) AS k, count(*) AS n
         FROM usage_extract WHERE OperationName IS NOT NULL GROUP BY OperationName),
  mk AS (SELECT DISTINCT operation_cleaned FROM M WHERE operation_cleaned IS NOT NULL)
SELECT k AS operation_cleaned, list_sort(list(OperationName)) AS spellings, CAST(sum(n) AS BIGINT) AS "rows",
       k IN (SELECT operation_cleaned FROM mk) AS mapped
FROM spell GROUP BY k
