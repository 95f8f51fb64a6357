"""Where data comes from and goes to: Parquet stages, landing files, JDBC, catalog tables."""
