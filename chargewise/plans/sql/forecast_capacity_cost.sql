-- over model_views
, daily AS (SELECT "Date", CapacityName, sum(contribution) AS c FROM UP GROUP BY ALL),
  fit AS (SELECT CapacityName, count(*) AS n, regr_slope(c, date_diff('day', DATE '2026-09-01', "Date")) AS b,
                 regr_intercept(c, date_diff('day', DATE '2026-09-01', "Date")) AS a, max("Date") AS last_day
          FROM daily GROUP BY ALL HAVING count(*) >= 14),
  ahead AS (SELECT f.*, CAST(f.last_day + to_days(CAST(k AS INTEGER)) AS DATE) AS d FROM fit f, range(1, 31) t(k))
SELECT CapacityName, d AS "Date", a + b * date_diff('day', DATE '2026-09-01', d) AS forecast, b AS slope,
       n AS history_days
FROM ahead
