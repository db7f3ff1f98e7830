-- over model_views
SELECT * FROM B
