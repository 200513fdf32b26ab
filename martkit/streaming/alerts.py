"""Streaming alerts for instalments that are still unpaid after their deadline.

An instalment is held in state from its announcement until it is paid or an event-time timeout fires
at its deadline. A payment with no matching state is either early or too late, and the two cases are
indistinguishable. It is buffered in state for a while and then moved to a table, which is checked
before any alert is raised. This limits the state to recent instalments without losing payments.

The overhead of a Python call far exceeds the cost of an event, so instalments share state keys.
They are grouped by sale number, ignoring its last two characters, with up to 64 instalments per
sale in each group. The groups are hashed into a fixed number of keys, so the number of calls per
micro-batch is bounded regardless of event volume or how sales are numbered.
"""

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    from_json,
    greatest,
    inline,
    left,
    length,
    lit,
    nullif,
    pmod,
    shiftright,
    struct,
    timestamp_millis,
    to_json,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from martkit.functions.dates import to_calendar_date
from martkit.operators.sale_lookup import WantedSales, sort_partitions_by_sale
from martkit.sources.schemas import (
    BIGINT,
    DATE,
    INSTALMENT_KEY,
    INT,
    PRICE,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from martkit.sources.tables import Database, Table
from martkit.streaming.overtaken import carry_inputs, split_overtaken
from martkit.streaming.running import checkpoint_of, start_batches
from martkit.streaming.state import batch_number, last_batch, read_state

ANNOUNCEMENT, PAYMENT = "anuncio", "pago"

_KEY_SCHEMA = schema_of(documento=TEXT, tipodoc=TEXT, nrocuota=INT)
_DETAILS_SCHEMA = schema_of(cliente=TEXT, importe=PRICE, fevence=DATE)

# An announcement or payment with event time ``momento``. Only announcements populate the details.
EVENT_SCHEMA = StructType(
    [*_KEY_SCHEMA, *schema_of(evento=TEXT, momento=TIMESTAMP), *_DETAILS_SCHEMA]
)
ALERT_SCHEMA = StructType(
    [*_KEY_SCHEMA, *_DETAILS_SCHEMA, *schema_of(fecha_limite=DATE)]
)

_JOB_NAME = "unpaid_alerts"

# Shared by the stateful function's input, state and output. An entry is either a deadline with its
# announcement's details as JSON, or a payment date with empty details.
_STATE_ENTRY_SCHEMA = StructType([*_KEY_SCHEMA, *schema_of(day=BIGINT, details=TEXT)])

# Event time is scaled to one second per day, counted from year 1. This keeps every date after
# Spark's initial watermark and within the pandas timestamp range.
_DAY_MS = 1000
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


def read_instalment_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Parquet files with ``EVENT_SCHEMA`` from a folder."""
    return spark.readStream.schema(EVENT_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )


def get_unpaid_alerts_table(database: Database) -> Table:
    """Return the table that ``alert_unpaid_instalments`` appends alerts to."""
    return database.table("alertas_de_impago", ALERT_SCHEMA)


def get_late_events_table(database: Database) -> Table:
    """Return the table of events that arrived behind the watermark, including duplicates."""
    return database.table("eventos_rebasados", EVENT_SCHEMA)


def alert_unpaid_instalments(
    events: DataFrame,
    database: Database,
    *,
    disorder_days: int = 0,
    wait_days: int = 120,
    state_keys: int = 1024,
    every: str | None = None,
) -> StreamingQuery:
    """Raise exactly one alert for each instalment whose deadline passes without a payment.

    The deadline ``fecha_limite`` is the later of the due date and the announcement date. It has
    passed once any event is dated after it. A payment on the deadline is on time; a later payment
    does not retract the alert. Announcements without a due date are ignored.

    Events may arrive out of order by up to ``disorder_days``, which delays alerts by the same
    amount. Older events are written to the table from ``get_late_events_table``. A late-arriving
    payment still suppresses an alert that has not been raised yet, but a late-arriving announcement
    is not tracked.

    Duplicate events count once, but an announcement must not be repeated after the micro-batch that
    resolved it. ``wait_days`` is how long an unmatched payment stays in state and does not affect
    the alerts. Requires pandas on the executors.

    ``state_keys`` does not affect the alerts either. All instalments for a key are held in memory
    together, so increase it for batches of billions of events. An existing checkpoint keeps the
    value it was created with.
    """
    if disorder_days < 0 or wait_days < 0:
        raise ValueError("numbers of days must not be negative")
    if state_keys < 1:
        raise ValueError("there must be at least one state key")
    alerts_table = get_unpaid_alerts_table(database)
    late_events_table = get_late_events_table(database)
    unmatched_payments_table = database.table(
        "pagos_sin_anuncio", StructType([*_KEY_SCHEMA, *schema_of(dia=DATE)])
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        entries_df, late_events_df = split_overtaken(
            batch_df, database, _JOB_NAME, batch_number(tag)
        )
        is_deadline = col("details").isNotNull()
        payments_df = entries_df.where(~is_deadline).drop("details")
        if not late_events_df.isEmpty():
            late_events_table.append(late_events_df, tag=tag)
            late_payments_df = late_events_df.where(col("evento") == PAYMENT)
            payments_df = payments_df.union(
                late_payments_df.select(*INSTALMENT_KEY, to_calendar_date("momento"))
            )
        unmatched_payments_table.append(sort_partitions_by_sale(payments_df), tag=tag)
        overdue_df = entries_df.where(is_deadline).withColumnRenamed(
            "dia", "fecha_limite"
        )
        sales_filter = WantedSales.of(overdue_df)
        first_payments_df = (
            sales_filter.among(unmatched_payments_table.read())
            .groupBy(*INSTALMENT_KEY)
            .agg(F.min("dia").alias("dia"))
        )
        new_alerts_df = (
            overdue_df.join(first_payments_df, INSTALMENT_KEY, "left")
            .where(col("dia").isNull() | (col("dia") > col("fecha_limite")))
            .join(sales_filter.among(alerts_table.read()), INSTALMENT_KEY, "left_anti")
            .select(*INSTALMENT_KEY, "details.*", "fecha_limite")
        )
        alerts_table.append(sort_partitions_by_sale(new_alerts_df), tag=tag)

    tracked_df = _track_instalments(
        events, disorder_days, wait_days, _state_key(database, state_keys)
    )
    event_time = timestamp_millis(_to_event_time_ms(to_calendar_date("momento")))
    stream_df = carry_inputs(tracked_df, events, EVENT_SCHEMA.names, event_time)
    return start_batches(stream_df, process_batch, database, _JOB_NAME, every)


def read_instalment_state(database: Database) -> DataFrame:
    """Return the instalments in the state store as of the last completed micro-batch.

    At least one micro-batch must have completed. ``dia`` is the deadline for rows with announcement
    ``details``, and otherwise the date of a payment that is still waiting for its announcement.
    """
    state_df = read_state(
        database, _JOB_NAME, last_batch(database, _JOB_NAME), "applyInPandasWithState"
    )
    return _decode_state_entries(state_df.select(inline("value.groupState.entries")))


def _state_key(database: Database, num_keys: int) -> Column:
    """Return the state key expression, recording ``num_keys`` if the checkpoint is new."""
    sale_prefix = left("documento", length("documento") - 2)
    group_hash = xxhash64("tipodoc", sale_prefix, shiftright("nrocuota", 6))
    checkpoint = checkpoint_of(database, _JOB_NAME)
    if not checkpoint.exists():
        (checkpoint / f"keys-{num_keys}").create()
    if not (key_count_marker := checkpoint.last("keys-*")):
        return group_hash
    bucket = pmod(group_hash, lit(int(key_count_marker.removeprefix("keys-"))))
    # Isolate null instalment numbers: one null would make pandas cast the key's whole column to float.
    return when(col("nrocuota").isNull(), group_hash).otherwise(bucket)


def _track_instalments(
    events: DataFrame, disorder_days: int, wait_days: int, key: Column
) -> DataFrame:
    """Emit a row, dated by ``dia``, for each missed deadline (with ``details``) or unmatched payment."""
    event_date = to_calendar_date("momento")
    event_type = col("evento")
    is_announcement = (event_type == ANNOUNCEMENT) & col("fevence").isNotNull()
    effective_date = when(is_announcement, greatest(event_date, "fevence")).otherwise(
        event_date
    )
    # The extra half-day delay puts the watermark past all earlier days but not the latest event's day.
    return (
        events.where(
            (is_announcement | (event_type == PAYMENT)) & event_date.isNotNull()
        )
        .select(
            *INSTALMENT_KEY,
            key.alias("neighbourhood"),
            timestamp_millis(_to_event_time_ms(event_date)).alias("now"),
            _to_event_time_ms(effective_date).alias("day"),
            when(is_announcement, to_json(struct(*_DETAILS_SCHEMA.names)))
            .otherwise("")
            .alias("details"),
        )
        .withWatermark("now", f"{disorder_days * _DAY_MS + _DAY_MS // 2} milliseconds")
        .groupBy("neighbourhood")
        .applyInPandasWithState(
            _make_state_update_fn(wait_days * _DAY_MS),
            _STATE_ENTRY_SCHEMA,
            schema_of(entries=ArrayType(_STATE_ENTRY_SCHEMA)),
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .transform(_decode_state_entries)
    )


def _decode_state_entries(entries: DataFrame) -> DataFrame:
    return entries.select(
        *INSTALMENT_KEY,
        date_from_unix_date((col("day") / _DAY_MS - _EPOCH_ORDINAL).cast("int")).alias(
            "dia"
        ),
        from_json(nullif("details", lit("")), _DETAILS_SCHEMA).alias("details"),
    )


def _to_event_time_ms(date_col: Column) -> Column:
    return (unix_date(date_col).cast("bigint") + _EPOCH_ORDINAL) * _DAY_MS


def _make_state_update_fn(wait_ms: int) -> Callable:
    """Build the per-key state update function. It has no dependency on the rest of this library."""
    columns = _STATE_ENTRY_SCHEMA.names

    def update_state(key: tuple, pdf_iter: Iterator, state: GroupState) -> Iterator:
        from pandas import DataFrame as Rows

        entries = list(state.get[0]) if state.exists else []
        for pdf in () if state.hasTimedOut else pdf_iter:
            entries += zip(*(pdf[name].tolist() for name in columns))
        deadlines, payments = {}, {}
        for document_id, document_type, instalment_number, day_ms, details in entries:
            earliest_events = deadlines if details else payments
            instalment_key = (document_id, document_type, instalment_number)
            event = (day_ms, details)
            if event < earliest_events.setdefault(instalment_key, event):
                earliest_events[instalment_key] = event

        output_rows = []
        pending_entries = {}
        watermark_ms = state.getCurrentWatermarkMs()
        for instalment_key, (day_ms, details) in (payments | deadlines).items():
            entry = (*instalment_key, day_ms, details)
            expiry_ms = day_ms if details else day_ms + wait_ms
            if details and instalment_key in payments:
                output_rows += [entry] if payments[instalment_key][0] > day_ms else []
            elif expiry_ms < watermark_ms:
                output_rows.append(entry)
            else:
                pending_entries[entry] = expiry_ms
        if pending_entries:
            state.update((list(pending_entries),))
            state.setTimeoutTimestamp(min(pending_entries.values()))
        else:
            state.remove()
        if output_rows:
            yield Rows(output_rows, columns=columns)

    return update_state
