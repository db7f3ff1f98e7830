-- over model_views
, latest AS (SELECT SubscriptionId, UsageDate, max(pulled_at) AS latest FROM billing_lines GROUP BY ALL),
  chk AS (
  SELECT bd.*, l.latest, string_split(bd.ResourceId, '/')[9] AS rname,
         row_number() OVER (PARTITION BY bd.SubscriptionId, bd.ResourceType, bd.UsageDate, bd.ResourceId, bd.Meter,
                            bd.ResourceGuid, bd.MeterSubCategory, bd.Currency, bd.PreTaxCost, bd.UsageQuantity,
                            bd.pulled_at) AS copy_no
  FROM billing_days bd LEFT JOIN latest l ON l.SubscriptionId = bd.SubscriptionId AND l.UsageDate = bd.UsageDate),
  checked AS (
  SELECT *, CASE
      WHEN day IS NULL THEN 'bad_date'
      WHEN lower(ResourceType) <> 'example.analytics/capacities' THEN 'foreign_type'
      WHEN rname IS NULL THEN 'no_resource_name'
      WHEN NOT EXISTS (SELECT 1 FROM capacity_extract c WHERE c.CapacityName = rname) THEN 'unknown_capacity'
      WHEN UsageQuantity = 0 THEN 'zero_quantity'
      WHEN pulled_at < latest THEN 'superseded'
      WHEN copy_no > 1 THEN 'repeat' END AS reason
  FROM chk)
SELECT SubscriptionId, ResourceType, UsageDate, ResourceId, Meter, ResourceGuid, MeterSubCategory, Currency,
       PreTaxCost, UsageQuantity, pulled_at, reason
FROM checked WHERE reason IS NOT NULL
