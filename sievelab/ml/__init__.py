"""Preprocessing steps and models exposed as `pyspark.ml` stages for use with `Pipeline` and `CrossValidator`."""
