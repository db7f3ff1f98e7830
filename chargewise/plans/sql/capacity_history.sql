-- Capacity validity intervals (DuckDB dialect).
WITH o AS (
  SELECT *, lag(CapacityName) OVER w AS pn, lag(sku) OVER w AS pk, lag(state) OVER w AS pst,
         lag(region) OVER w AS pr, row_number() OVER w AS n
  FROM capacity_extract WINDOW w AS (PARTITION BY capacityId ORDER BY extracted_at)),
s AS (
  SELECT * FROM o WHERE n = 1 OR pn IS DISTINCT FROM CapacityName OR pk IS DISTINCT FROM sku
                     OR pst IS DISTINCT FROM state OR pr IS DISTINCT FROM region)
SELECT capacityId, extracted_at AS valid_from, CapacityName, sku, state, region,
       lead(extracted_at) OVER (PARTITION BY capacityId ORDER BY extracted_at) AS valid_to
FROM s
