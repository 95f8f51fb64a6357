"""The jobs: each public ``(spark, tables_dir) -> DataFrame`` function is one report or load."""
