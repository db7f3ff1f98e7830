-- over model_views
, D AS (
  SELECT CapacityName, ws, y, m, sum(c) AS direct FROM (
    SELECT CapacityName, link_workspace AS ws, year("Date") AS y, month("Date") AS m, contribution AS c FROM UP
    UNION ALL SELECT CapacityName, link_workspace, year("Date"), month("Date"), contribution FROM SPR) GROUP BY ALL),
T AS (SELECT CapacityName, y, m, sum(direct) AS total FROM D GROUP BY ALL HAVING sum(direct) > 0),
bill AS (SELECT ResourceName, year(UsageDate) AS y, month(UsageDate) AS m, sum(PreTaxCost) AS billed FROM B GROUP BY ALL),
x AS (
  SELECT bill.*, D.ws, coalesce(D.direct, 0) AS direct, coalesce(billed * D.direct / T.total, billed) AS total
  FROM bill LEFT JOIN T ON T.CapacityName = bill.ResourceName AND T.y = bill.y AND T.m = bill.m
  LEFT JOIN D ON D.CapacityName = T.CapacityName AND D.y = T.y AND D.m = T.m)
SELECT ResourceName AS CapacityName, ws AS WorkspaceName, CAST(y AS INTEGER) AS "Year", CAST(m AS INTEGER) AS "Month",
       direct AS direct_cost, total - direct AS shared_cost, total AS total_cost FROM x
