"""Live stream sources and per-batch reads of external tables.

These connect to systems outside Spark (a Kafka broker, a socket endpoint, a relational
database).  They are thin readers over Spark's own connectors; the jobs in this package take
the resulting streaming DataFrames exactly as they take a table replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "earliest") -> DataFrame:
    """Records of a Kafka topic as a stream: topic_partition, record_id, arrival_time, value.

    Offsets are tracked in the query's checkpoint, so a restart neither skips nor repeats
    records.  Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("record_id"),
                      F.col("timestamp").alias("arrival_time"),
                      F.col("value").cast("string").alias("value"))


def socket_lines_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP endpoint, stamped with their arrival time.

    The socket source keeps no offsets and cannot replay after a failure; use it for
    interactive work only.
    """
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", True).load())
    return raw.select(F.col("timestamp").alias("arrival_time"), "value")


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """A relational table read afresh; call it inside ``foreachBatch`` to see current rows.

    Spark plans the read lazily, so each micro-batch that uses the result queries the
    database again (for example the current blacklist).
    """
    return spark.read.jdbc(url, table, properties=properties or {})
