-- over model_views
SELECT UsageDate, ResourceName, Meter_cleaned, list_sort(list_distinct(list(Currency))) AS currencies, count(*) AS lines
FROM B GROUP BY ALL HAVING count(DISTINCT Currency) > 1
