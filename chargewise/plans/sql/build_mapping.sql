-- over model_views
SELECT * FROM M
