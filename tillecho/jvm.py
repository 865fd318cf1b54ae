"""Wrappers for JVM internals that have no public PySpark API. Check this module first when upgrading Spark."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    """Look up a class in Spark's JVM by its fully qualified name."""
    return getattr(spark._jvm, class_name)


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration the session uses to access file systems."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate in bytes. For a stored table, this is based on its file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def open_jdbc_connection(
    spark: SparkSession, url: str, options: Mapping[str, str]
) -> JavaObject:
    """Open a JDBC connection through Spark's connection factory, so that driver JARs added to Spark are found."""
    scala_options = spark._jvm.PythonUtils.toScalaMap(
        {**options, "url": url, "dbtable": "unused"}
    )
    jdbc_options = get_java_class(
        spark, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
    )(scala_options)
    dialect = get_java_class(spark, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)
    return dialect.createConnectionFactory(jdbc_options).apply(-1)
