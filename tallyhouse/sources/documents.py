"""A store backed by document database collections, configured through environment variables."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path
from urllib.parse import quote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.store import FolderStore, Store

URI_ENV_VAR = "TALLYHOUSE_STORE_URI"
DATABASE_ENV_VAR = "TALLYHOUSE_STORE_DATABASE"
USER_ENV_VAR = "TALLYHOUSE_STORE_USER"
PASSWORD_ENV_VAR = "TALLYHOUSE_STORE_PASSWORD"
PASSWORD_FILE_ENV_VAR = "TALLYHOUSE_STORE_PASSWORD_FILE"

_CONNECTOR = "mongodb"
_DATABASE_SCHEMES = ("mongodb://", "mongodb+srv://")


class DocumentStore(Store):
    """A store that accesses collections through the MongoDB Spark connector, version 10 or later.

    The connector partitions each collection across executors and pushes filters and projections
    down to the database. Its JAR must be on the session's classpath.
    """

    def __init__(self, spark: SparkSession, uri: str, database: str) -> None:
        super().__init__(spark)
        self._uri = uri
        self.database = database
        _redact_uri_in_plans(spark)

    def __repr__(self) -> str:
        return f"DocumentStore(database={self.database!r})"

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        reader = self.spark.read.format(_CONNECTOR).schema(schema)
        return reader.options(**self._options(name)).load()

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        return self.read(name, schema)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        df.write.format(_CONNECTOR).options(**self._options(name)).mode(
            "overwrite"
        ).save()
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.format(_CONNECTOR).options(**self._options(name)).mode("append").save()

    def address(self, name: str) -> str:
        hosts = urlsplit(self._uri).netloc.rpartition("@")[2]
        return f"{_CONNECTOR}://{hosts}/{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return not self.read(name, "_id string").isEmpty()

    def _options(self, collection: str) -> dict[str, str]:
        return {
            "connection.uri": self._uri,
            "database": self.database,
            "collection": collection,
        }


def store_from_environment(
    spark: SparkSession, environment: Mapping[str, str] | None = None
) -> Store:
    """Create a store from the ``TALLYHOUSE_STORE_*`` environment variables.

    A MongoDB URI gives a ``DocumentStore``. Any other URI is treated as a directory of collections
    in JSON Lines, the format document databases use for import and export.
    """
    environment = os.environ if environment is None else environment
    uri = _require_env_var(environment, URI_ENV_VAR)
    if not uri.startswith(_DATABASE_SCHEMES):
        return FolderStore(spark, uri, "json")
    if environment.get(USER_ENV_VAR):
        scheme, address = uri.split("://", 1)
        user = environment[USER_ENV_VAR]
        password = _read_password(environment)
        uri = f"{scheme}://{quote(user, safe='')}:{quote(password, safe='')}@{address}"
    return DocumentStore(spark, uri, _require_env_var(environment, DATABASE_ENV_VAR))


def _read_password(environment: Mapping[str, str]) -> str:
    if environment.get(PASSWORD_FILE_ENV_VAR):
        return (
            Path(environment[PASSWORD_FILE_ENV_VAR])
            .read_text(encoding="utf-8")
            .rstrip("\r\n")
        )
    return _require_env_var(environment, PASSWORD_ENV_VAR)


def _require_env_var(environment: Mapping[str, str], variable: str) -> str:
    if not environment.get(variable):
        raise ValueError(f"the environment variable {variable} must be set")
    return environment[variable]


def _redact_uri_in_plans(spark: SparkSession) -> None:
    """Redact the connection URI in Spark's plans and logs, since it may contain a password."""
    setting = "spark.sql.redaction.options.regex"
    uri_pattern = r"connection\.uri"
    redaction_regex = spark.conf.get(setting)
    if uri_pattern not in redaction_regex:
        spark.conf.set(setting, f"{redaction_regex}|{uri_pattern}")
