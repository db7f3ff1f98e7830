-- over model_views
SELECT "Date", CapacityName, CAST(year("Date") AS INTEGER) AS "Year", CAST(month("Date") AS INTEGER) AS "Month",
       sum(contribution) AS compute_cost
FROM UP GROUP BY ALL
