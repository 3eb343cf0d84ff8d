WITH $serving_model
SELECT * FROM features
