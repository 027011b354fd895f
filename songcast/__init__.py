"""songcast: predict song downloads from catalogue, sales and listening data
with Spark DataFrames and pyspark.ml."""

__version__ = "0.11.0"
