-- over model_views
, per AS (SELECT operation_cleaned, list_sort(list_distinct(list(operation))) AS spellings,
                 list_sort(list_distinct(list(billing_meter_cleaned))) AS meters
          FROM M WHERE operation_cleaned IS NOT NULL GROUP BY operation_cleaned)
SELECT operation_cleaned, spellings, meters, len(meters) > 1 AS conflicting FROM per
WHERE len(spellings) > 1 OR len(meters) > 1
