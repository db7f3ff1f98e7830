-- over model_views
SELECT * FROM R
