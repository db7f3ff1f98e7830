-- over model_views
, unknown AS (SELECT * FROM B b WHERE NOT EXISTS (SELECT 1 FROM C c WHERE c.CapacityName = b.ResourceName)),
  latest_keys AS (SELECT DISTINCT capacityId, extracted_at FROM capacity_extract
                  WHERE CAST(timezone('UTC', extracted_at) AS DATE) =
                        (SELECT max(CAST(timezone('UTC', extracted_at) AS DATE)) FROM capacity_extract)),
  earlier AS (SELECT DISTINCT e.CapacityName FROM capacity_extract e
              WHERE NOT EXISTS (SELECT 1 FROM latest_keys k WHERE k.capacityId = e.capacityId
                                                             AND k.extracted_at = e.extracted_at)),
  per_name AS (SELECT ResourceName, sum(PreTaxCost) AS cost, count(DISTINCT UsageDate) AS days,
                      min(UsageDate) AS first_day, max(UsageDate) AS last_day FROM unknown GROUP BY ALL)
SELECT p.*, (SELECT min(c.CapacityName) FROM C c WHERE lower(c.CapacityName) = lower(p.ResourceName)) AS case_match,
       EXISTS (SELECT 1 FROM earlier e WHERE e.CapacityName = p.ResourceName) AS earlier_snapshot
FROM per_name p
