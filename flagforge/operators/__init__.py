"""DataFrame-to-DataFrame operators; fitted steps are small pyspark.ml estimators."""
