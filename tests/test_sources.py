"""Tests for versioned tables, scratch storage and input schema validation."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from martkit.operators.merge import add_to_totals, append_with_surrogate_keys
from martkit.session import run_concurrently
from martkit.sources.inputs import read_validated_table, read_table
from martkit.sources.schemas import BIGINT, TEXT, SchemaMismatchError, schema_of
from martkit.sources.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from martkit.sources.tables import Database
from tests.support import collect_rows

SCHEMA = schema_of(id=BIGINT, name=TEXT)


@pytest.fixture
def table(spark, location):
    return Database(spark, location).table("things", SCHEMA)


@pytest.fixture
def things(spark):
    return lambda first_id, last_id: spark.range(first_id, last_id + 1).withColumn(
        "name", lit("x")
    )


def ids(table):
    """Return the stored IDs, asserting that the catalog and the table's own reader agree."""
    catalog_rows = collect_rows(table.spark.table(table.qualified_name), "id")
    assert catalog_rows == collect_rows(table.read(), "id")
    return [row_id for (row_id,) in catalog_rows]


def test_new_table_is_empty_with_declared_schema(spark, table):
    assert ids(table) == []
    assert spark.table(table.qualified_name).schema == table.read().schema == SCHEMA


def test_append_resolves_columns_by_name(spark, table):
    table.append(spark.sql("SELECT 'first' AS name, 1 AS id"))
    assert collect_rows(table.read()) == [(1, "first")]


@pytest.mark.parametrize("columns", ["1 AS id", "1 AS id, 'x' AS name, 2 AS extra"])
def test_append_rejects_unknown_and_missing_columns(spark, table, columns):
    with pytest.raises(SchemaMismatchError):
        table.append(spark.sql(f"SELECT {columns}"))
    assert ids(table) == []


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_commits_no_rows(table, things, write):
    table.append(things(1, 2))
    failing_col = when(col("id") == 999, raise_error("disk full")).otherwise("x")
    with pytest.raises(Exception, match="disk full"):
        getattr(table, write)(things(3, 999).withColumn("name", failing_col))
    assert ids(table) == [1, 2]
    table.append(things(3, 3))
    assert ids(table) == [1, 2, 3]


def test_replacing_table_from_itself_preserves_reader_snapshot(table, things):
    table.append(things(1, 2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") * 10))
    assert ids(table) == [10, 20]
    assert collect_rows(snapshot_df, "id") == [(1,), (2,)]


def test_replace_prunes_old_versions_except_those_from_previous_runs(
    spark, location, things
):
    previous_version_dir = Path(location, "things", "version-00000001")
    things(1, 2).write.parquet(str(previous_version_dir / "batch-00000001"))
    table = Database(spark, location).table("things", SCHEMA)
    for row_id in range(50):
        table.replace(things(row_id, row_id).coalesce(1))
    assert ids(table) == [49] and len(list(previous_version_dir.parent.iterdir())) == 4
    table.truncate()
    assert [urlparse(path).path for path in table.expire()] == [
        str(previous_version_dir)
    ]
    assert collect_rows(table.read_all_versions(), "id") == [(1,), (2,)]


def test_tagged_append_is_idempotent_even_after_compaction(table, things):
    for batch_id in (1, 1, 11, 2):
        table.append(things(batch_id, batch_id), tag=f"batch_{batch_id}")
    table.compact()
    table.append(things(2, 2), tag="batch_2")
    assert ids(table) == [1, 2, 11]


def test_totals_are_added_once_per_tag(table, things):
    for tag in ("a", "b", "b"):
        add_to_totals(table, things(1, 3), ["name"], tag)
    assert ids(table) == [12]


def test_surrogate_keys_increment_across_appends_and_reset_after_truncate(
    table, things
):
    batch_df = things(1, 2).drop("id")
    for df in (batch_df, batch_df.limit(0), batch_df):
        assert append_with_surrogate_keys(table, df, "id", ["name"]) == df.count()
    assert ids(table) == [1, 2, 3, 4]
    table.truncate()
    assert ids(table) == []
    append_with_surrogate_keys(table, batch_df, "id", ["name"])
    assert ids(table) == [1, 2]


def test_table_is_recovered_without_catalog_entry(spark, tmp_path, things):
    location = str(tmp_path / "año 2006's mart")
    Database(spark, location).table("things", SCHEMA).replace(things(1, 2))
    assert ids(Database(spark, location, "unknown_so_far").table("things", SCHEMA)) == [
        1,
        2,
    ]


def test_database_name_cannot_be_reused_for_another_location(
    spark, table, location, tmp_path
):
    with pytest.raises(ValueError, match="already exists"):
        Database(spark, str(tmp_path), Database(spark, location).name)


def test_existing_unversioned_tables_and_files_are_rejected(spark, location, things):
    database = Database(spark, location)
    things(1, 2).write.saveAsTable(f"{database.name}.theirs")
    things(1, 2).write.parquet(f"{location}/files")
    for name in ("theirs", "files"):
        with pytest.raises(ValueError, match="not as a versioned table"):
            database.table(name, SCHEMA)
    assert spark.table(f"{database.name}.theirs").count() == 2


def test_scratch_files_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = run_concurrently(
            spark, materialize, [spark.range(1), spark.range(2)]
        )
        paths = [Path(urlparse(df.inputFiles()[0]).path) for df in scoped_dfs]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert outer_df.count() == 1


def test_iteration_checkpoint_deletes_previous_iteration(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.store(spark.range(3))
    path = Path(urlparse(first_df.inputFiles()[0]).path)
    assert checkpoint.store(first_df.where("id > 0")).count() == 2
    assert not path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared/martkit"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


@pytest.mark.parametrize(
    "columns",
    [["producto", "marca"], ["producto", "marca", "1 AS descripcion"], ["*", "1 AS x"]],
)
def test_input_with_schema_mismatch_is_rejected(spark, shop, tmp_path, columns):
    mismatched_df = read_table(spark, shop, "producto").selectExpr(*columns)
    mismatched_df.write.parquet(str(tmp_path / "producto.parquet"))
    with pytest.raises(SchemaMismatchError, match="producto"):
        read_validated_table(spark, tmp_path, "producto")
