"""Complete jobs: each reads a folder of stored tables and returns its result DataFrame.

Every job function takes ``(spark, folder)``.  Where a result can be stated in plain SQL,
the module holding the job also holds that statement (DuckDB dialect, over views named
after the tables) as an independent check of the Spark plan.
"""
