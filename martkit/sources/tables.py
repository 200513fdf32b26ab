"""Versioned Parquet tables in the Spark catalog with atomic writes.

Each write is staged in a hidden folder and committed by renaming it::

    <database>/<table>/version-00000002/batch-00000001/part-*.parquet

An append commits a batch to the latest version. A replace commits a new version and points the
catalog at it. A table can therefore be overwritten from its own rows, and a failed write leaves
the existing data readable. The two previous versions are retained for active readers; older ones
are deleted if this process wrote them. Versions from earlier runs are never deleted here: a
retention policy may remove all but the latest version once no reader uses them.

Like Spark's streaming checkpoints, this requires a file system with atomic folder renames and a
single writer per table at a time.
"""

import json
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from martkit.session import session_settings
from martkit.sources.folders import Folder, UniqueFolder
from martkit.sources.schemas import (
    TEXT,
    conform_to_schema,
    create_literal_df,
    schema_of,
)
from martkit.sources.scratch import make_unique_path

_VERSION_PREFIX = "version-"
_BATCH_PREFIX = "batch-"
_PENDING_PREFIX = "_pending-"
_RETAINED_OLD_VERSIONS = 2

# Partition column that routes each row to one of two tables. Spark would sort all rows by it and
# spill, unless the limit on concurrent file writers per task exceeds the number of tables.
_ROUTING_COLUMN = "for_first_table"
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Metadata table of view definitions: name, query, and source table schemas as JSON.
_VIEWS_TABLE = "vistas"
_VIEW_COLUMNS = {"nombre": TEXT, "consulta": TEXT, "tablas": TEXT}


class Database:
    """A catalog database whose tables are stored under one folder. It is created if missing.

    ``name`` defaults to the folder name. All state is persisted in the folder, so opening the same
    location in a session with an empty catalog recovers all data and views.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, str(location))
        self.name = name or re.sub(r"[^a-z0-9]", "_", self.folder.name.lower())
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION :uri",
            {"uri": self.folder.uri},
        )
        registered_uri = unquote(
            spark.catalog.getDatabase(f"`{self.name}`").locationUri
        )
        if Folder(spark, registered_uri).uri != self.folder.uri:
            raise ValueError(f"database {self.name} already exists at {registered_uri}")
        stored_views = (
            self._definitions().read().collect() if self.holds(_VIEWS_TABLE) else []
        )
        self._views = {
            view: (query, schemas_json) for view, query, schemas_json in stored_views
        }
        for definition in stored_views:
            self._register_view(*definition)

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Database":
        """Open an existing catalog database by name."""
        return cls(
            spark, unquote(spark.catalog.getDatabase(f"`{name}`").locationUri), name
        )

    @classmethod
    def open(cls, spark: SparkSession, location: str | None, prefix: str) -> "Database":
        """Open the database at ``location``, defaulting to a new database in the shared folder."""
        return cls(spark, location or make_unique_path(spark, prefix))

    def holds(self, name: str) -> bool:
        """Return whether a table exists, without creating it."""
        return (self.folder / name).last(f"{_VERSION_PREFIX}*") is not None

    def table(self, name: str, schema: StructType) -> "Table":
        """Return the named table, creating an empty one if it does not exist."""
        if name not in self._tables:
            self._tables[name] = Table(self, name, schema)
        return self._tables[name]

    def create_view(self, name: str, query: str, tables: Sequence["Table"]) -> str:
        """Create or replace a persistent view over ``tables`` and return its qualified name.

        In ``query``, ``{database}`` is a placeholder for the name the database is opened under.
        """
        definition = query, json.dumps(
            {table.name: table.schema.toDDL() for table in tables}
        )
        if self._views.get(name) != definition:
            self._register_view(name, *definition)
            rows = [
                (view, *view_def)
                for view, view_def in (self._views | {name: definition}).items()
            ]
            self._definitions().replace(
                create_literal_df(self.spark, rows, **_VIEW_COLUMNS)
            )
            self._views[name] = definition
        return f"`{self.name}`.{name}"

    def read_view(self, name: str) -> DataFrame:
        """Refresh and read a view, picking up writes from other sessions or processes."""
        if name in self._views:
            self._register_view(name, *self._views[name])
        self.spark.catalog.refreshTable(f"`{self.name}`.{name}")
        return self.spark.table(f"`{self.name}`.{name}")

    def _definitions(self) -> "Table":
        return self.table(_VIEWS_TABLE, schema_of(**_VIEW_COLUMNS))

    def _register_view(self, name: str, query: str, schemas_json: str) -> None:
        for table_name, schema_ddl in json.loads(schemas_json).items():
            self._tables[table_name] = Table(
                self, table_name, StructType.fromDDL(schema_ddl)
            )
        query = query.replace("{database}", self.name)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.name}`.{name} AS {query}")


class Table:
    """A versioned table with a declared schema in a ``Database``.

    Writes accept an optional ``tag`` of letters, digits and underscores, such as a micro-batch id.
    A write is skipped if its tag is already committed in the current version, which makes retries
    idempotent.
    """

    def __init__(self, database: Database, name: str, schema: StructType):
        self.database = database
        self.spark = database.spark
        self.name = name
        self.schema = schema
        self.qualified_name = f"`{database.name}`.`{name}`"
        self._folder = database.folder / name
        if not self._folder.last(f"{_VERSION_PREFIX}*"):
            if self._folder.last("*") or self.spark.catalog.tableExists(
                self.qualified_name
            ):
                raise ValueError(
                    f"{self.qualified_name} exists, but not as a versioned table"
                )
            _next_numbered_folder(self._folder, _VERSION_PREFIX).create_new()
        self._register()

    def is_loaded(self) -> bool:
        """Return whether a write has been committed since the table was created or truncated."""
        return self._last_batch() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes do not change the result."""
        version = self._version()
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        df = reader.parquet(version.uri)
        # limit(0) marks the relation as empty, which lets the optimizer eliminate joins with it.
        return df if version.last(f"{_BATCH_PREFIX}*") else df.limit(0)

    def append(self, df: DataFrame, *, tag: str | None = None) -> None:
        """Append rows to the table, resolving columns by name."""
        if not self._bears(tag):
            self._publish(
                df, _next_numbered_folder(self._version(), _BATCH_PREFIX, tag)
            )
            self.spark.catalog.refreshTable(self.qualified_name)

    def replace(self, df: DataFrame, *, tag: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if not self._bears(tag):
            self._publish_version(df, tag)

    def truncate(self) -> None:
        """Empty the table and keep its schema. The old rows remain in the previous version."""
        if self.is_loaded():
            _next_numbered_folder(self._folder, _VERSION_PREFIX).create_new()
            self._register()

    def expire(self, num_retained: int = 0) -> list[str]:
        """Delete old versions written by this process, except the latest ``num_retained``.

        Return the paths of expired versions that were skipped because an earlier run wrote them.
        """
        version_names = self._folder.names(f"{_VERSION_PREFIX}*")
        expired_versions = [
            self._folder / name for name in version_names[: -1 - num_retained]
        ]
        return [
            version.uri for version in expired_versions if not version.remove_if_own()
        ]

    def read_all_versions(self) -> DataFrame:
        """Return the rows of all versions still in storage."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(self._folder.uri)

    def compact(self, df: DataFrame | None = None) -> None:
        """Compact all batches into one, preserving the last batch's tag so a retry stays idempotent.

        Pass ``df`` to write a sorted or filtered copy of the table's rows instead.
        """
        if last_batch := self._last_batch():
            df = self.read() if df is None else df
            self._publish_version(df, last_batch.partition(".")[2] or None)

    def _publish_version(self, df: DataFrame, tag: str | None) -> None:
        version = _next_numbered_folder(self._folder, _VERSION_PREFIX)
        self._publish(
            df, version, inside=_next_numbered_folder(version, _BATCH_PREFIX, tag).name
        )
        self._register()
        self.expire(_RETAINED_OLD_VERSIONS)

    def _bears(self, tag: str | None) -> bool:
        return (
            tag is not None
            and self._version().last(f"{_BATCH_PREFIX}*.{tag}") is not None
        )

    def _version(self) -> Folder:
        return self._folder / self._folder.last(f"{_VERSION_PREFIX}*")

    def _last_batch(self) -> str | None:
        return self._version().last(f"{_BATCH_PREFIX}*")

    def _publish(self, df: DataFrame, target: Folder, inside: str = "") -> None:
        df = conform_to_schema(df, self.schema, self.name)
        staging_folder = UniqueFolder(self.spark, self._folder.uri, _PENDING_PREFIX)
        try:
            df.write.parquet(f"{staging_folder.uri}/{inside}", mode="append")
            staging_folder.rename(target)
        finally:
            staging_folder.remove_if_own()

    def _register(self) -> None:
        if self.spark.catalog.tableExists(self.qualified_name):
            statement = f"ALTER TABLE {self.qualified_name} SET LOCATION :uri"
        else:
            statement = (
                f"CREATE TABLE {self.qualified_name} ({self.schema.toDDL()}) USING parquet "
                "OPTIONS (recursiveFileLookup 'true') LOCATION :uri"
            )
        self.spark.sql(statement, {"uri": self._version().uri})


def split_and_append(
    df: DataFrame,
    condition: Column,
    first_table: Table,
    second_table: Table,
    *,
    tag: str | None = None,
) -> None:
    """Append rows matching ``condition`` to ``first_table`` and the rest to ``second_table``.

    ``df`` has the columns of both tables, which must have disjoint column names and be on the same
    file system. Each row is computed and written once. The files also contain the other table's
    columns as nulls, which neither table exposes. If the job fails between the two commits,
    retrying with the same ``tag`` completes the missing one.
    """
    tables_by_route = {True: first_table, False: second_table}
    uncommitted_tables = {
        route: table
        for route, table in tables_by_route.items()
        if not table._bears(tag)
    }
    if not uncommitted_tables:
        return
    df = conform_to_schema(
        df, StructType([*first_table.schema, *second_table.schema]), first_table.name
    )
    routed_cols = (
        when(col(_ROUTING_COLUMN) == route, col(name)).alias(name)
        for route, table in tables_by_route.items()
        for name in table.schema.names
    )
    df = df.withColumn(_ROUTING_COLUMN, condition.eqNullSafe(True)).select(
        *routed_cols, _ROUTING_COLUMN
    )
    staging_folder = UniqueFolder(
        first_table.spark, first_table._folder.uri, _PENDING_PREFIX
    )
    try:
        with session_settings(df.sparkSession, _CONCURRENT_WRITERS_CONF):
            df.write.parquet(
                staging_folder.uri, mode="append", partitionBy=_ROUTING_COLUMN
            )
        for route, table in uncommitted_tables.items():
            partition_folder = staging_folder / f"{_ROUTING_COLUMN}={route}".lower()
            partition_folder.create()
            partition_folder.rename(
                _next_numbered_folder(table._version(), _BATCH_PREFIX, tag)
            )
            table.spark.catalog.refreshTable(table.qualified_name)
    finally:
        staging_folder.remove_if_own()


def _next_numbered_folder(
    parent: Folder, prefix: str, tag: str | None = None
) -> Folder:
    """Return the next sequentially numbered folder in ``parent``, without creating it."""
    if tag is not None and not re.fullmatch(r"\w+", tag):
        raise ValueError(
            f"a tag holds only letters, digits and underscores, not {tag!r}"
        )
    last_name = parent.last(f"{prefix}*")
    next_number = (
        int(last_name.removeprefix(prefix).partition(".")[0]) + 1 if last_name else 1
    )
    return parent / (f"{prefix}{next_number:08d}" + ("" if tag is None else f".{tag}"))
