"""Machine learning and forecasting jobs. Spark prepares the features and MLlib fits the models."""
