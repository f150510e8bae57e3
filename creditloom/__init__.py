"""Credit-risk analytics on Apache Spark: features, default models and lending decisions."""

__version__ = "0.1.0"
