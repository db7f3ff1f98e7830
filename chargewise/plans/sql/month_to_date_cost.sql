-- over model_views
, daily AS (SELECT "Date", CapacityName, sum(contribution) AS c FROM UP GROUP BY ALL)
SELECT CapacityName, "Date", c AS daily_cost,
       sum(c) OVER (PARTITION BY CapacityName, year("Date"), month("Date") ORDER BY "Date"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd_cost
FROM daily
