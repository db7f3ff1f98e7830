-- Billing fact after a load at R1 = R2 - 7 days from an empty store and a second load at R2 (the latest pull).
WITH b AS (SELECT max(pulled_at) AS r2, max(pulled_at) - INTERVAL 7 DAY AS r1 FROM billing_lines),
d AS (SELECT l.*, CASE WHEN regexp_full_match(CAST(l.UsageDate AS VARCHAR), '[0-9]{8}')
                       THEN CAST(try_strptime(CAST(l.UsageDate AS VARCHAR), '%Y%m%d') AS DATE) END AS day
      FROM billing_lines l WHERE lower(l.ResourceType) = 'example.analytics/capacities'),
w1 AS (SELECT d.* FROM d, b WHERE d.pulled_at <= b.r1 AND d.day IS NOT NULL
         AND d.day >= CAST(timezone('UTC', b.r1) AS DATE) - 19 AND d.day <= CAST(timezone('UTC', b.r1) AS DATE)),
c1 AS (SELECT DISTINCT w.* FROM w1 w JOIN (SELECT SubscriptionId, day, max(pulled_at) AS latest FROM w1 GROUP BY ALL) m
         ON m.SubscriptionId = w.SubscriptionId AND m.day = w.day AND w.pulled_at = m.latest),
mark AS (SELECT coalesce(max(c1.day), CAST(timezone('UTC', any_value(b.r2)) AS DATE) - 20) AS m FROM c1, b),
w2 AS (SELECT d.* FROM d, b, mark WHERE d.pulled_at <= b.r2 AND d.day IS NOT NULL
         AND d.day > mark.m AND d.day <= CAST(timezone('UTC', b.r2) AS DATE)),
c2 AS (SELECT DISTINCT w.* FROM w2 w JOIN (SELECT SubscriptionId, day, max(pulled_at) AS latest FROM w2 GROUP BY ALL) m
         ON m.SubscriptionId = w.SubscriptionId AND m.day = w.day AND w.pulled_at = m.latest),
g AS (SELECT sum(PreTaxCost) AS PreTaxCost, sum(UsageQuantity) AS UsageQuantity, day AS UsageDate, ResourceId, Meter,
             ResourceGuid, MeterSubCategory, Currency FROM (SELECT * FROM c1 UNION ALL SELECT * FROM c2) GROUP BY ALL)
SELECT *, string_split(ResourceId, '/')[9] AS ResourceName, lower(regexp_replace(Meter, '[^a-zA-Z]', '', 'g')) AS Meter_cleaned,
       CASE WHEN UsageQuantity <> 0 THEN PreTaxCost / UsageQuantity END AS Rate
FROM g
