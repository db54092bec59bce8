"""peloton: Spark-native analytics for race results.

The package loads stage result sheets and rider sheets into keyed tables,
normalises their text fields, profiles and reconciles sources, derives
multi-season history features and trains a top-finish classifier.  Every
job is a lazy Spark DataFrame plan; only small, bounded metadata (level
lists, scaler statistics, model coefficients) ever reaches the driver.
"""

__all__ = ["schemas"]
