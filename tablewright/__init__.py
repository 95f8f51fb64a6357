"""tablewright: turn raw HR extract files into clean, analysis-ready warehouse tables on Spark.

The package is organised the way a Spark job is built:

* ``sources``   -- reading tables, landing CSV lines, JDBC and catalog tables;
* ``functions`` -- column expressions (CSV field splitting, text folding, JSON members);
* ``operators`` -- reusable DataFrame-to-DataFrame steps (fill, dedup, profiles, merges);
* ``plans``     -- the jobs themselves, each a function of ``(spark, tables_dir)``;
* ``streaming`` -- Structured Streaming versions of the incremental jobs.

Every operator is lazy; only sinks and jobs that must publish something start Spark work.
"""

__version__ = "0.1.0"
