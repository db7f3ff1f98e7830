-- over model_views
, per_item AS (SELECT CapacityName, CAST(year("Date") AS INTEGER) AS "Year", CAST(month("Date") AS INTEGER) AS "Month",
                      link_workspace AS WorkspaceName, ItemKind, ItemName, sum(sum_CU / 3600 * rate) AS item_cost
               FROM UP GROUP BY ALL),
  ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY CapacityName, "Year", "Month" ORDER BY item_cost DESC) AS INTEGER)
                    AS "rank" FROM per_item)
SELECT * FROM ranked WHERE "rank" <= 10
