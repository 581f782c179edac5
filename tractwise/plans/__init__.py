"""Spark jobs. Each takes ``(spark, input_dir)``, plus ``output_dir`` if it writes output, and returns a DataFrame."""
