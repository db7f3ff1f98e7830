-- over model_views
SELECT * FROM U
