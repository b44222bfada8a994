"""External sources and sinks: JSON and JDBC reads, Kafka JSON and JDBC stream sinks.

None of these connectors run in the test environment (no broker, no
database driver); the functions state how the jobs connect in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines with a declared schema (no inference pass over the data)."""
    return spark.read.schema(schema).json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Parallel JDBC read: ``partitions`` range queries over ``partition_column``."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def json_value(df: DataFrame) -> DataFrame:
    """One ``value`` column holding each row as JSON text (NULL fields kept)."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def start_kafka_json_sink(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Stream rows to a Kafka topic as JSON values."""
    return (json_value(df).writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())


def jdbc_batch_writer(url: str, table: str, properties: dict | None = None):
    """foreachBatch function appending each micro-batch with its batch id.

    The batch id column lets the target skip or delete a batch that a
    restarted query replays.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.jdbc(url, table, mode="append",
                                                                 properties=properties or {})
    return write
