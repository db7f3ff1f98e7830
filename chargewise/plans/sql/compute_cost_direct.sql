-- over model_views
, direct AS (
  SELECT u.*, c.CapacityName, ml.billing_meter_cleaned, r.rate_rounded
  FROM U u JOIN (SELECT DISTINCT capacityId, CapacityName, region FROM C) c ON c.capacityId = u.capacityId
  JOIN ML ml ON ml.operation_cleaned = u.OperationName_cleaned
  JOIN R r ON r.UsageDate = u."Date" AND r.ResourceName = c.CapacityName AND r.Meter_cleaned = ml.billing_meter_cleaned
  WHERE u.sum_CU IS NOT NULL)
SELECT d.CapacityName, d.WorkspaceName, d.billing_meter_cleaned, sp.billing_meter,
       sum(d.sum_CU / 3600 * d.rate_rounded) AS compute_cost
FROM direct d LEFT JOIN SP sp ON sp.billing_meter_cleaned = d.billing_meter_cleaned
GROUP BY ALL
