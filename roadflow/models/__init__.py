"""Models that are trained on Spark, saved as files and applied using joins and column expressions."""
