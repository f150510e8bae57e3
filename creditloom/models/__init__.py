"""Credit default models on Spark MLlib: training, persistence, scoring and explainability."""
