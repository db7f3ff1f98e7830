-- over model_views
, per_pull AS (
  SELECT SubscriptionId, day, pulled_at, sum(PreTaxCost) AS cost
  FROM (SELECT DISTINCT * FROM billing_days WHERE day IS NOT NULL) GROUP BY ALL),
  pulls AS (
  SELECT SubscriptionId, day AS UsageDate, count(*) AS pulls, min(pulled_at) AS first_pulled_at,
         max(pulled_at) AS last_pulled_at, arg_min(cost, pulled_at) AS first_cost, arg_max(cost, pulled_at) AS last_cost
  FROM per_pull GROUP BY ALL)
SELECT *, last_cost - first_cost AS change FROM pulls WHERE pulls > 1
