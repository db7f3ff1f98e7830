-- over model_views
, billed AS (SELECT ResourceName, CAST(year(UsageDate) AS INTEGER) AS "Year", CAST(month(UsageDate) AS INTEGER) AS "Month",
                    sum(PreTaxCost) AS billed FROM B GROUP BY ALL),
  alloc AS (SELECT CapacityName, CAST(year("Date") AS INTEGER) AS "Year", CAST(month("Date") AS INTEGER) AS "Month",
                   sum(contribution) AS allocated
            FROM (SELECT "Date", CapacityName, contribution FROM UP
                  UNION ALL SELECT "Date", CapacityName, contribution FROM SPR) GROUP BY ALL)
SELECT b.ResourceName, b."Year", b."Month", b.billed, coalesce(a.allocated, 0) AS allocated,
       b.billed - coalesce(a.allocated, 0) AS unallocated,
       CASE WHEN b.billed <> 0 THEN coalesce(a.allocated, 0) / b.billed END AS coverage
FROM billed b LEFT JOIN alloc a ON a.CapacityName = b.ResourceName AND a."Year" = b."Year" AND a."Month" = b."Month"
