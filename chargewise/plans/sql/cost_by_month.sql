-- over model_views
, cm AS (SELECT CapacityName, CAST(year("Date") AS INTEGER) AS y, CAST(month("Date") AS INTEGER) AS m,
                sum(contribution) AS c FROM UP GROUP BY ALL),
  sm AS (SELECT CapacityName, CAST(year("Date") AS INTEGER) AS y, CAST(month("Date") AS INTEGER) AS m,
                sum(contribution) AS s FROM SPR GROUP BY ALL)
SELECT coalesce(cm.CapacityName, sm.CapacityName) AS CapacityName, coalesce(cm.y, sm.y) AS "Year",
       coalesce(cm.m, sm.m) AS "Month", coalesce(cm.c, 0) AS compute_cost, coalesce(sm.s, 0) AS storage_cost,
       coalesce(cm.c, 0) + coalesce(sm.s, 0) AS total_cost
FROM cm FULL JOIN sm ON sm.CapacityName = cm.CapacityName AND sm.y = cm.y AND sm.m = cm.m
