"""Snapshot-based change data capture (CDC) for tables without a primary key.

Sale lines have no key or update timestamp, and duplicate lines are significant. Each full snapshot
is therefore compared as a multiset with the net state of the change log, and only the delta is
appended. Sums over the table can then be maintained incrementally from the changes alone, and the
table can be reconstructed as of any captured day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, xxhash64
from pyspark.sql.types import StructType

from martkit.operators.bags import compute_ledger_corrections, repeat_rows
from martkit.sources.inputs import Source, read_validated_table
from martkit.sources.schemas import (
    BIGINT,
    DATE,
    INPUT_SCHEMAS,
    PRIMARY_KEYS,
    SALE_KEY,
    validate_schema,
    create_literal_df,
    schema_of,
)
from martkit.sources.scratch import scratch_scope
from martkit.sources.tables import Database


class ChangeLog:
    """A log of signed row count deltas (``cambio``) per snapshot date (``corte``).

    The log is stored in the table ``<name>_cambios``. Rows with the same ``by`` values are compared
    using a single digest, so choose columns that the snapshots are clustered by. Comparison is
    null-safe, and strings must match exactly.
    """

    def __init__(
        self, database: Database, name: str, schema: StructType, by: Sequence[str]
    ):
        self._schema = schema
        self._columns = schema.names
        self._by = list(by)
        log_schema = StructType([*schema, *schema_of(corte=DATE, cambio=BIGINT)])
        self._log = database.table(f"{name}_cambios", log_schema)
        self._days = database.table(f"{name}_cortes", schema_of(corte=DATE))

    @classmethod
    def of_input(cls, database: Database, name: str) -> "ChangeLog":
        """Return an input table's log, compared by sale key if present, otherwise by primary key."""
        schema = INPUT_SCHEMAS[name]
        return cls(
            database,
            name,
            schema,
            SALE_KEY if set(SALE_KEY) < set(schema.names) else PRIMARY_KEYS[name],
        )

    def capture(self, snapshot: DataFrame, day: date) -> None:
        """Append the changes up to ``day``, given a full snapshot of the table on that day.

        Recapturing a day is a no-op, and an interrupted capture is completed. A new day earlier
        than the latest is rejected, because it would alter the reconstructed state of later days.
        """
        validate_schema(snapshot.schema, self._schema, "the snapshot")
        captured_days = self._days.read().unionByName(self._log.read().select("corte"))
        latest_day, is_captured = captured_days.agg(
            F.max("corte"), bool_or(col("corte") == day)
        ).first()
        tag = f"corte_{day:%Y%m%d}"
        if not is_captured:
            if latest_day and day < latest_day:
                raise ValueError(f"cannot capture {day} after {latest_day}")
            with scratch_scope():
                deltas = compute_ledger_corrections(
                    snapshot, self._log.read(), self._by, "cambio"
                )
                self._log.append(
                    deltas.withColumn("corte", lit(day))
                    .repartitionByRange(*self._by, xxhash64(*self._columns))
                    .sortWithinPartitions(*self._by),
                    tag=tag,
                )
        self._days.append(
            create_literal_df(self._days.spark, [(day,)], corte=DATE), tag=tag
        )

    def changes(
        self, *, after: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Return the changes logged between ``after`` (exclusive) and ``until`` (inclusive)."""
        log = self._log.read()
        log = log if after is None else log.where(col("corte") > after)
        return log if until is None else log.where(col("corte") <= until)

    def net_changes(
        self, *, after: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Sum ``changes`` per distinct row, dropping rows whose net change is zero."""
        grouped_changes = self.changes(after=after, until=until).groupBy(*self._columns)
        return grouped_changes.agg(F.sum("cambio").alias("cambio")).where(
            col("cambio") != 0
        )

    def rows(self, day: date | None = None) -> DataFrame:
        """Reconstruct the latest snapshot captured on or before ``day``, including duplicates."""
        return repeat_rows(self.net_changes(until=day), "cambio")


def capture_snapshot(
    spark: SparkSession,
    source: Source,
    location: str,
    day: date,
    *,
    table: str = "detadoc",
) -> DataFrame:
    """Log a table's changes since its last snapshot and return the changes for ``day``.

    ``cambio`` is the number of copies of a row inserted or, if negative, deleted. An update is a
    delete plus an insert. Only the sales or keys whose digests differ from the log's are shuffled.
    """
    log = ChangeLog.of_input(Database(spark, location), table)
    log.capture(read_validated_table(spark, source, table), day)
    return log.changes().where(col("corte") == day)
