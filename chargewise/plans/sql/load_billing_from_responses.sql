-- Billing rows a first load from response bodies appends at the latest pull instant R (days date(R) - 19 .. date(R)).
WITH b AS (SELECT max(pulled_at) AS r, CAST(timezone('UTC', max(pulled_at)) AS DATE) AS t FROM billing_responses),
bodies AS (
  SELECT response_id, pulled_at, json_extract_string(body, '$.properties.columns[*].name') AS names,
         CAST(json_extract(body, '$.properties.rows') AS JSON[]) AS rws
  FROM billing_responses, b WHERE pulled_at <= b.r),
e AS (SELECT pulled_at, names, CAST(unnest(rws) AS JSON[]) AS vals FROM bodies),
v AS (
  SELECT pulled_at, TRY_CAST(json_extract_string(vals[list_position(names, 'PreTaxCost')], '$') AS DOUBLE) AS PreTaxCost,
         TRY_CAST(json_extract_string(vals[list_position(names, 'UsageQuantity')], '$') AS DOUBLE) AS UsageQuantity,
         json_extract_string(vals[list_position(names, 'UsageDate')], '$') AS UsageDateText,
         json_extract_string(vals[list_position(names, 'ResourceId')], '$') AS ResourceId,
         json_extract_string(vals[list_position(names, 'Meter')], '$') AS Meter,
         json_extract_string(vals[list_position(names, 'ResourceGuid')], '$') AS ResourceGuid,
         json_extract_string(vals[list_position(names, 'MeterSubCategory')], '$') AS MeterSubCategory,
         json_extract_string(vals[list_position(names, 'Currency')], '$') AS Currency
  FROM e),
typed AS (
  SELECT * EXCLUDE (UsageDateText),
         coalesce(TRY_CAST(UsageDateText AS BIGINT), CAST(TRY_CAST(UsageDateText AS DOUBLE) AS BIGINT)) AS UsageDate
  FROM v),
latest AS (
  SELECT string_split(ResourceId, '/')[3] AS sub, UsageDate, max(pulled_at) AS latest FROM typed GROUP BY ALL),
dated AS (
  SELECT DISTINCT PreTaxCost, UsageQuantity, t.UsageDate, ResourceId, Meter, ResourceGuid, MeterSubCategory, Currency,
         CASE WHEN regexp_full_match(CAST(t.UsageDate AS VARCHAR), '[0-9]{8}')
              THEN CAST(try_strptime(CAST(t.UsageDate AS VARCHAR), '%Y%m%d') AS DATE) END AS day
  FROM typed t JOIN latest l ON l.sub IS NOT DISTINCT FROM string_split(t.ResourceId, '/')[3] AND l.UsageDate = t.UsageDate
                            AND l.latest = t.pulled_at),
g AS (
  SELECT sum(PreTaxCost) AS PreTaxCost, sum(UsageQuantity) AS UsageQuantity, day AS UsageDate, ResourceId, Meter,
         ResourceGuid, MeterSubCategory, Currency
  FROM dated, b WHERE day IS NOT NULL AND day >= b.t - 19 AND day <= b.t GROUP BY ALL)
SELECT *, string_split(ResourceId, '/')[9] AS ResourceName, lower(regexp_replace(Meter, '[^a-zA-Z]', '', 'g')) AS Meter_cleaned,
       CASE WHEN UsageQuantity <> 0 THEN PreTaxCost / UsageQuantity END AS Rate
FROM g
