"""Machine learning models for engagement data, using Spark for feature aggregation and MLlib for training."""
