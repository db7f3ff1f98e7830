-- Billing rows a first load appends at the latest pull instant R: days date(R) - 19 through date(R).
WITH b AS (SELECT max(pulled_at) AS r, CAST(timezone('UTC', max(pulled_at)) AS DATE) AS t FROM billing_lines),
d AS (SELECT l.*, CASE WHEN regexp_full_match(CAST(l.UsageDate AS VARCHAR), '[0-9]{8}')
                       THEN CAST(try_strptime(CAST(l.UsageDate AS VARCHAR), '%Y%m%d') AS DATE) END AS day
      FROM billing_lines l, b WHERE l.pulled_at <= b.r AND lower(l.ResourceType) = 'example.analytics/capacities'),
win AS (SELECT d.* FROM d, b WHERE d.day IS NOT NULL AND d.day >= b.t - 19 AND d.day <= b.t),
cur AS (SELECT DISTINCT w.* FROM win w
        JOIN (SELECT SubscriptionId, day, max(pulled_at) AS latest FROM win GROUP BY ALL) m
          ON m.SubscriptionId = w.SubscriptionId AND m.day = w.day AND w.pulled_at = m.latest),
g AS (SELECT sum(PreTaxCost) AS PreTaxCost, sum(UsageQuantity) AS UsageQuantity, day AS UsageDate, ResourceId, Meter,
             ResourceGuid, MeterSubCategory, Currency FROM cur GROUP BY ALL)
SELECT *, string_split(ResourceId, '/')[9] AS ResourceName, lower(regexp_replace(Meter, '[^a-zA-Z]', '', 'g')) AS Meter_cleaned,
       CASE WHEN UsageQuantity <> 0 THEN PreTaxCost / UsageQuantity END AS Rate
FROM g
