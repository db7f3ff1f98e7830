-- over model_views
SELECT DISTINCT billing_meter_cleaned, billing_meter FROM M
