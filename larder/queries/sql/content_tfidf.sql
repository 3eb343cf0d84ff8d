WITH $content_model
SELECT * FROM weights
