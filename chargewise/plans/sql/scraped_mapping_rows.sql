-- over model_views
SELECT page_id, table_idx, CAST(row_idx AS INTEGER) AS row_idx, operation, billing_meter FROM scraped
