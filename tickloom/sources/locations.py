"""Resolve command-line location strings to tables and topics."""

import os
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from tickloom.sources.databases import CatalogTable, JdbcTable
from tickloom.sources.tables import ParquetTable, Table
from tickloom.sources.topics import FolderTopic, KafkaTopic, Topic

_CREDENTIALS = {"user": "TICKLOOM_JDBC_USER", "password": "TICKLOOM_JDBC_PASSWORD"}


def open_table(spark: SparkSession, location: str, schema: str | None = None) -> Table:
    """Open a catalog table (``table:<name>``), JDBC table (``jdbc:<url>#<table>?<option>=<value>``) or Parquet folder.

    JDBC credentials are read from environment variables.
    """
    if location.startswith("table:"):
        return CatalogTable(spark, location.removeprefix("table:"))
    if not location.startswith("jdbc:"):
        return ParquetTable(spark, location, schema)
    url, _, table_spec = location.rpartition("#")
    table_name, _, query_string = table_spec.partition("?")
    if not url or not table_name:
        raise ValueError(
            "A database location has the form jdbc:<url>#<table>, with options after a question mark."
        )
    credentials = {
        option: os.environ[env_var]
        for option, env_var in _CREDENTIALS.items()
        if env_var in os.environ
    }
    return JdbcTable(
        spark, url, table_name, credentials | dict(parse_qsl(query_string))
    )


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a Kafka topic (``kafka://<servers>/<topic>?<option>=<value>``) or a folder-backed topic."""
    if not location.startswith("kafka://"):
        return FolderTopic(spark, location)
    parsed_url = urlsplit(location)
    return KafkaTopic(
        spark,
        parsed_url.netloc,
        parsed_url.path.strip("/"),
        dict(parse_qsl(parsed_url.query)),
    )
