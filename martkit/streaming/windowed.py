"""Streaming jobs that aggregate sale headers in event-time windows over the sale time.

Open windows are held in the state store. A window is written out and its state evicted once the
arrival-time watermark has advanced so far that no on-time header can fall into it. Every header
ends up in a window, in the late table, or in the overtaken (out-of-order) table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martkit.sources.schemas import BIGINT, SALE_KEY, TEXT, TIMESTAMP, schema_of
from martkit.sources.tables import Database, Table
from martkit.streaming.overtaken import carry_inputs, split_overtaken
from martkit.streaming.running import start_batches
from martkit.streaming.state import batch_number, event_time, last_batch, read_state

_STREAMING_CONF = {
    # Use the minimum watermark so that a future-dated sale cannot close a window.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Merge sessions locally before the shuffle to limit skew from high-volume customers.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class WindowedJob:
    """A windowed aggregation job: its ``name``, window ``schema`` and three output table names.

    The first field of the schema is the header column used as the grouping key.
    """

    name: str
    schema: StructType
    closed: str
    late: str
    overtaken: str

    def closed_windows(self, database: Database) -> Table:
        """Return the table of finalized windows; ``lote`` is the ID of the batch that closed each."""
        return database.table(
            self.closed, StructType([*self.schema, *schema_of(lote=BIGINT)])
        )

    def late_headers(self, database: Database) -> Table:
        """Return the deduplicated table of headers that exceeded the allowed lateness."""
        return database.table(self.late, self._header_schema)

    def overtaken_headers(self, database: Database) -> Table:
        """Return the table of headers whose file arrived after much newer ones, duplicates included."""
        return database.table(self.overtaken, self._header_schema)

    def start(
        self,
        headers: DataFrame,
        database: Database,
        aggregate: Callable[[DataFrame], DataFrame],
        late_days: int,
        every: str | None,
    ) -> StreamingQuery:
        """Start the stream, ignoring headers with a null grouping key or sale time.

        ``aggregate`` receives the deduplicated on-time sales, with their grouping key and the
        ``event_time`` column ``sold``, and returns the window columns in schema order.
        """
        if late_days < 0:
            raise ValueError("the allowed delay must not be negative")
        closed_table = self.closed_windows(database)
        late_table = self.late_headers(database)
        overtaken_table = self.overtaken_headers(database)
        group_key = self.schema.names[0]
        header_columns = self._header_schema.names
        event_times = event_time("fecha").alias("sold"), event_time("fechacarga").alias(
            "seen"
        )
        sales_df = headers.dropna(subset=[group_key, "fecha"]).select(
            *header_columns, *event_times
        )
        is_late = unix_micros("seen") - unix_micros("sold") > late_days * 86_400_000_000
        on_time_df = (
            sales_df.where(~is_late)
            .select(*SALE_KEY, group_key, "sold")
            .withWatermark("sold", "0 days")
        )
        windows_df = aggregate(on_time_df.distinct()).toDF(*self.schema.names)
        # Add a millisecond because Spark treats a row exactly on the watermark as late.
        watermark_delay = f"{late_days} days 1 millisecond"
        late_df = (
            sales_df.withWatermark("seen", watermark_delay).where(is_late).distinct()
        )

        def process_batch(batch_df: DataFrame, tag: str) -> None:
            batch_id = batch_number(tag)
            is_window = col("fechacarga").isNull()
            output_df, overtaken_df = split_overtaken(
                batch_df, database, self.name, batch_id
            )
            closed_df = output_df.where(is_window).select(*self.schema.names)
            closed_table.append(closed_df.withColumn("lote", lit(batch_id)), tag=tag)
            late_table.append(
                output_df.where(~is_window).select(*header_columns), tag=tag
            )
            if not overtaken_df.isEmpty():
                overtaken_table.append(overtaken_df, tag=tag)

        combined_df = windows_df.unionByName(
            late_df.select(*header_columns), allowMissingColumns=True
        )
        watermark_column = when(is_late, col("seen")).otherwise(col("sold"))
        stream_df = carry_inputs(
            combined_df, sales_df, header_columns, watermark_column
        )
        return start_batches(
            stream_df, process_batch, database, self.name, every, _STREAMING_CONF
        )

    def read(
        self, database: Database, operator_name: str, state_columns: Sequence[Column]
    ) -> DataFrame:
        """Return all windows as of the last completed batch; ``abierta`` marks those still in state.

        ``state_columns`` derives the window columns from the state rows of ``operator_name``.
        """
        batch_id = last_batch(database, self.name)
        stored_df = (
            self.closed_windows(database).read().where(col("lote") <= lit(batch_id))
        )
        closed_df = stored_df.select(*self.schema.names, lit(False).alias("abierta"))
        if batch_id is None:
            return closed_df
        state_df = read_state(database, self.name, batch_id, operator_name)
        return closed_df.union(state_df.select(*state_columns, lit(True)))

    @property
    def _header_schema(self) -> StructType:
        key_field = {self.schema.names[0]: TEXT}
        return schema_of(
            documento=TEXT,
            tipodoc=TEXT,
            **key_field,
            fecha=TIMESTAMP,
            fechacarga=TIMESTAMP,
        )
