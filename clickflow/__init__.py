"""clickflow: clickstream and ad-click analytics as Spark DataFrame jobs.

The package is split by role:

* ``sources``   -- readers for the raw tables, text logs, JSON lines and catalog tables.
* ``functions`` -- column expressions (splitting, strict number parsing, day bucketing) and
  SQL-callable functions.
* ``operators`` -- DataFrame -> DataFrame transformations: category rankings, page funnels,
  regional product reports, word counts and ad-click aggregates.
* ``plans``     -- complete jobs that read a folder of tables and return a result DataFrame.
* ``streaming`` -- Structured Streaming jobs: table replay, keyed state tables, running and
  windowed counts and the self-updating click-fraud blacklist.
"""

__version__ = "0.1.0"
