-- Typed rows of billing API response bodies (DuckDB dialect).
WITH b AS (
  SELECT response_id, pulled_at,
         json_extract_string(body, '$.properties.columns[*].name') AS names,
         CAST(json_extract(body, '$.properties.rows') AS JSON[]) AS rws
  FROM billing_responses),
e AS (
  SELECT response_id, pulled_at, names, unnest(rws) AS rw, unnest(generate_series(0, len(rws) - 1)) AS row_idx FROM b),
v AS (SELECT response_id, pulled_at, names, row_idx, CAST(rw AS JSON[]) AS vals FROM e),
t AS (
  SELECT response_id, row_idx, pulled_at,
         json_extract_string(vals[list_position(names, 'PreTaxCost')], '$') AS PreTaxCost,
         json_extract_string(vals[list_position(names, 'UsageQuantity')], '$') AS UsageQuantity,
         json_extract_string(vals[list_position(names, 'UsageDate')], '$') AS UsageDate,
         json_extract_string(vals[list_position(names, 'ResourceId')], '$') AS ResourceId,
         json_extract_string(vals[list_position(names, 'Meter')], '$') AS Meter,
         json_extract_string(vals[list_position(names, 'ResourceGuid')], '$') AS ResourceGuid,
         json_extract_string(vals[list_position(names, 'MeterSubCategory')], '$') AS MeterSubCategory,
         json_extract_string(vals[list_position(names, 'Currency')], '$') AS Currency
  FROM v)
SELECT response_id, CAST(row_idx AS INTEGER) AS row_idx, pulled_at,
       TRY_CAST(PreTaxCost AS DOUBLE) AS PreTaxCost, TRY_CAST(UsageQuantity AS DOUBLE) AS UsageQuantity,
       coalesce(TRY_CAST(UsageDate AS BIGINT), CAST(TRY_CAST(UsageDate AS DOUBLE) AS BIGINT)) AS UsageDate,
       ResourceId, Meter, ResourceGuid, MeterSubCategory, Currency
FROM t
