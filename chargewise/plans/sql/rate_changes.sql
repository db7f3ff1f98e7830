-- over model_views
, p AS (SELECT ResourceName, Meter_cleaned, UsageDate, rate, lag(UsageDate) OVER w AS previous_date,
               lag(rate) OVER w AS previous_rate
        FROM R WHERE ResourceName IS NOT NULL AND Meter_cleaned IS NOT NULL
        WINDOW w AS (PARTITION BY ResourceName, Meter_cleaned ORDER BY UsageDate))
SELECT ResourceName, Meter_cleaned, UsageDate, previous_date, previous_rate, rate,
       CASE WHEN previous_rate <> 0 THEN rate / previous_rate - 1 END AS change
FROM p WHERE previous_date IS NOT NULL AND rate <> previous_rate
