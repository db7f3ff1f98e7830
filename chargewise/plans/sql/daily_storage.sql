-- over model_views
SELECT * FROM S
