-- over model_views
, cells AS (SELECT ResourceName, Meter_cleaned, UsageDate, rate,
                   lag(rate) OVER (PARTITION BY ResourceName, Meter_cleaned ORDER BY UsageDate) AS prev
            FROM R WHERE ResourceName IS NOT NULL AND Meter_cleaned IS NOT NULL)
SELECT ResourceName, Meter_cleaned, CAST(year(UsageDate) AS INTEGER) AS "Year", CAST(month(UsageDate) AS INTEGER) AS "Month",
       count(*) AS days, min(rate) AS min_rate, max(rate) AS max_rate, avg(rate) AS mean_rate,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> rate) AS rate_changes
FROM cells GROUP BY ALL
