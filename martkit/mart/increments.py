"""Incremental jobs that load the data received before a ``cutoff``, then merge the remainder.

They demonstrate how a later batch affects stored data. To process one batch, call ``Mart.load``,
``Mart.upsert``, ``merge_arrived_sales``, ``append_arrived_lines`` or ``merge_instalments``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from martkit.functions.bits import bitmap_bit_mask, bitmap_word_index
from martkit.functions.dates import to_calendar_date, days_between, start_of_day
from martkit.functions.text import tidy_code
from martkit.mart.dimensions import CUSTOMER, DIMENSIONS, ORGANIZATION, TIME, Dimension
from martkit.mart.facts import (
    FACT_SCHEMA,
    build_keyed_facts,
    with_natural_keys,
    with_surrogate_keys,
)
from martkit.mart.store import Mart
from martkit.operators.merge import next_surrogate_key
from martkit.operators.sale_lookup import (
    WantedSales,
    cluster_by_sale,
    should_use_lookup,
    sort_partitions_by_sale,
    lookup_batch_sales,
)
from martkit.plans.common import (
    filter_dated_headers,
    deduplicate_headers,
    aggregate_line_totals,
)
from martkit.sizing import bounded_tasks
from martkit.sources import schemas
from martkit.sources.inputs import Source, read_table, read_tables
from martkit.sources.schemas import (
    BIGINT,
    DATE,
    INSTALMENT_KEY,
    INT,
    LINE_KEY,
    SALE_KEY,
    TEXT,
    TOTAL,
)
from martkit.sources.scratch import materialize, scratch_scope
from martkit.sources.tables import Database, Table

# The arrival timestamp column of each table.
_ARRIVAL_COLUMNS = {
    "documento": "fechacarga",
    "detadoc_llegadas": "fechacarga",
    "cliente": "fechacarga",
    "cronograma": "fepago",
}

# A block holds up to 64 lines of one sale, so its line numbers fit in one bitmap word.
_BLOCK_KEYS = [*SALE_KEY, "block"]

_CUSTOMER_TABLES = ("cliente", "zona", "multitabla")
_INSTALMENT_DIMENSIONS = (CUSTOMER, ORGANIZATION, TIME)

# Daily totals, the lowest and highest contributing run, and the ID of the last batch included.
DAILY_SALES_SCHEMA = schemas.schema_of(
    idfecha=DATE,
    documentos=BIGINT,
    lineas=BIGINT,
    venta=TOTAL,
    primera_carga=INT,
    ultima_carga=INT,
    entrega=BIGINT,
)
_COUNTED_SALES_SCHEMA = schemas.schema_of(
    documento=TEXT,
    tipodoc=TEXT,
    idfecha=DATE,
    lineas=BIGINT,
    venta=TOTAL,
    carga=INT,
    entrega=BIGINT,
)
_LINE_FACTS_SCHEMA = StructType(
    [*FACT_SCHEMA, *schemas.schema_of(nrolinea=INT, carga=INT)]
)
_INSTALMENT_FACTS_SCHEMA = schemas.schema_of(
    documento=TEXT,
    tipodoc=TEXT,
    nrocuota=INT,
    **{dimension.key: BIGINT for dimension in _INSTALMENT_DIMENSIONS},
    keytiempopago=BIGINT,
    fevence=DATE,
    importe=schemas.PRICE,
    atraso=INT,
    primera_carga=INT,
    ultima_carga=INT,
    revision=INT,
)

CURRENT_COLLECTIONS_VIEW = "cobranzas_vigentes"

_LATEST_REVISIONS_SQL = """
    SELECT * EXCEPT (revision)
    FROM `{database}`.factcobranzas AS fact ANTI JOIN `{database}`.factcobranzas AS later
    ON later.revision > 0 AND later.revision > coalesce(fact.revision, 0)
       AND later.documento = fact.documento AND later.tipodoc = fact.tipodoc
       AND later.nrocuota = fact.nrocuota
"""


def merge_new_customers(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    cutoff: date = date(2008, 1, 1),
) -> DataFrame:
    """Merge a later batch into the customer dimension, inserting new customers and ignoring updates.

    ``carga`` indicates whether the first or the second load inserted a member.
    """
    initial_source = _source_as_of(spark, source, cutoff, *_CUSTOMER_TABLES)
    return _load_in_two_batches(Mart(spark, location), CUSTOMER, initial_source, source)


def merge_new_dates(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    cutoff: date = date(2009, 1, 1),
) -> DataFrame:
    """Add the dates of new and late-arriving sales and payments to the time dimension.

    Existing surrogate keys are preserved. ``carga`` indicates whether the first or the second load
    inserted a date.
    """
    initial_source = _source_as_of(spark, source, cutoff, "documento", "cronograma")
    return _load_in_two_batches(Mart(spark, location), TIME, initial_source, source)


def upsert_customers(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    cutoff: date = date(2008, 1, 1),
) -> DataFrame:
    """Upsert the customer dimension (SCD Type 1): overwrite changed members and insert new ones.

    ``accion`` indicates whether the second load ``inserted``, ``updated`` or ``kept`` a member.
    """
    mart = Mart(spark, location)
    initial_source = _source_as_of(spark, source, cutoff, *_CUSTOMER_TABLES)
    mart.upsert(CUSTOMER, CUSTOMER.candidates(spark, initial_source))
    member_struct = struct(*CUSTOMER.schema.names)
    previous_members = (
        mart.table(CUSTOMER).read().select(CUSTOMER.key, member_struct.alias("before"))
    )
    mart.upsert(CUSTOMER, CUSTOMER.candidates(spark, source))
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == member_struct, "kept")
        .otherwise("updated")
    )
    joined = mart.table(CUSTOMER).read().join(previous_members, CUSTOMER.key, "left")
    return joined.select(*CUSTOMER.schema.names, action.alias("accion"))


def refresh_daily_sales(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    cutoff: date = date(2009, 1, 1),
) -> DataFrame:
    """Update a stored daily sales summary with later headers, correcting past days as needed.

    ``accion`` indicates whether the second run ``inserted``, ``updated`` or ``kept`` a day.
    """
    summary = Database.open(spark, location, "mart").table(
        "ventas_diarias", DAILY_SALES_SCHEMA
    )
    _validate_arrival_times(read_table(spark, source, "documento"))
    _merge_new_sales(
        summary, _source_as_of(spark, source, cutoff, "documento", "detadoc"), 1
    )
    _merge_new_sales(summary, source, 2)
    return summary.read().select(
        "idfecha", "documentos", "lineas", "venta", _merge_action(2)
    )


def merge_arrived_sales(summary: Table, source: Source, *, run: int = 1) -> None:
    """Merge unprocessed sales into a daily summary, tagging them with ``run``.

    Sales are deduplicated by key, so headers may arrive out of order or more than once. A sale is
    counted as soon as it has a dated header and a priced line, using only the lines available at
    that point: without line numbers, new lines are indistinguishable from counted ones. Use
    ``append_arrived_lines`` to track individual lines. Raises ``ValueError`` if a header has no
    arrival time.
    """
    _validate_arrival_times(read_table(summary.spark, source, "documento"))
    _merge_new_sales(summary, source, run)


def _validate_arrival_times(headers: DataFrame) -> None:
    if not headers.where(col("fechacarga").isNull()).isEmpty():
        raise ValueError("every header needs its arrival time, fechacarga")


def _merge_new_sales(summary: Table, source: Source, run: int) -> None:
    """Record the new sales under a batch ID, then merge all pending batches into the summary.

    If the job fails between the two writes, the next call completes the merge.
    """
    headers, lines = read_tables(summary.spark, source, "documento", "detadoc")
    counted_table = summary.database.table(
        f"{summary.name}_documentos", _COUNTED_SALES_SCHEMA
    )
    with scratch_scope():
        sales = filter_dated_headers(headers).select(
            *SALE_KEY, to_calendar_date("fecha").alias("idfecha")
        )
        already_counted = lookup_batch_sales(sales, counted_table)
        uncounted = materialize(
            sales.join(already_counted, SALE_KEY, "left_anti").distinct()
        )
        new_sales = materialize(
            aggregate_line_totals(WantedSales.of(uncounted).among(lines)).join(
                uncounted, SALE_KEY
            )
        )
        if not new_sales.isEmpty():
            audit_columns = {
                "carga": lit(run),
                "entrega": lit(next_surrogate_key(counted_table, "entrega")),
            }
            counted_table.append(
                sort_partitions_by_sale(new_sales.withColumns(audit_columns))
            )

    pending_sales = counted_table.read().where(
        col("entrega") >= next_surrogate_key(summary, "entrega")
    )
    if pending_sales.isEmpty():
        return
    increments = pending_sales.select(
        "idfecha", lit(1), "lineas", "venta", "carga", "carga", "entrega"
    )
    summary.replace(
        summary.read()
        .union(increments)
        .groupBy("idfecha")
        .agg(
            *(F.sum(name).alias(name) for name in ("documentos", "lineas", "venta")),
            F.min("primera_carga").alias("primera_carga"),
            *(F.max(name).alias(name) for name in ("ultima_carga", "entrega")),
        )
    )


def load_fact_sales_incremental(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    cutoff_years: Sequence[int] = (2009, 2010),
) -> DataFrame:
    """Append late-arriving headers and lines to the sales fact table without a full rebuild.

    Runs one load for the data received before each of ``cutoff_years``, then one for the full
    source. Returns the facts with their natural keys; ``carga`` is the load that inserted each row.
    """
    mart = Mart(spark, location)
    mart.load_all(source)
    snapshots = [
        _source_as_of(spark, source, date(year, 1, 1), "documento", "detadoc_llegadas")
        for year in sorted(cutoff_years)
    ]
    for run, snapshot in enumerate([*snapshots, source], start=1):
        append_arrived_lines(mart, snapshot, run=run)
    facts = with_natural_keys(line_fact_table(mart).read(), mart, DIMENSIONS)
    natural_keys = [dimension.natural_key for dimension in DIMENSIONS]
    return facts.select(*LINE_KEY, *natural_keys, "cantidad", "monto", "carga")


def line_fact_table(mart: Mart) -> Table:
    """Return the sales fact table with line numbers that ``append_arrived_lines`` appends to."""
    return mart.database.table("factventas_lineas", _LINE_FACTS_SCHEMA)


def append_arrived_lines(mart: Mart, source: Source, *, run: int = 1) -> None:
    """Append a fact for each numbered line that has a header and is not stored yet.

    The earliest version of each line is kept. Dimension lookups run only for the new lines and
    their headers. The single write is atomic, so the call is safe to retry after any failure.

    A batch may replay the full history. It is compared with the stored facts by line number only,
    and the lines of sales with missing facts are then shuffled once.
    """
    headers, incoming_lines = read_tables(
        mart.spark, source, "documento", "detadoc_llegadas"
    )
    table = line_fact_table(mart)
    earliest_version = min_by(struct("producto", "cantidad", "precunit"), "fechacarga")
    with scratch_scope(), bounded_tasks(incoming_lines, headers):
        incomplete_blocks = materialize(_find_incomplete_blocks(incoming_lines, table))
        sale_filter = WantedSales.of(incomplete_blocks)
        block_keys = incomplete_blocks.select(*_BLOCK_KEYS).hint("merge")
        sales = materialize(
            sale_filter.near(headers).drop("fechacarga").join(block_keys, SALE_KEY)
        )
        if sales.isEmpty():
            return
        new_lines = (
            _with_block(sale_filter.near(incoming_lines))
            .join(incomplete_blocks.hint("shuffle_hash"), _BLOCK_KEYS)
            .where(
                zeroifnull(bitmap_bit_mask("nrolinea").bitwiseAND(col("stored"))) == 0
            )
            .groupBy(*_BLOCK_KEYS, "nrolinea")
            .agg(earliest_version.alias("first"))
            .select(*_BLOCK_KEYS, "nrolinea", "first.*")
        )
        facts = build_keyed_facts(
            mart, sales, new_lines.hint("merge"), "nrolinea", parts=["block"]
        )
        table.append(
            sort_partitions_by_sale(facts.drop("block").withColumn("carga", lit(run)))
        )


def _with_block(lines: DataFrame) -> DataFrame:
    return lines.withColumn("block", zeroifnull(bitmap_word_index("nrolinea")))


def _find_incomplete_blocks(incoming_lines: DataFrame, table: Table) -> DataFrame:
    """Return the blocks with lines missing from the fact table, and their ``stored`` line bitmaps."""
    facts = table.read()
    facts = (
        lookup_batch_sales(incoming_lines, table)
        if should_use_lookup(incoming_lines, facts)
        else facts
    )
    stored_bitmaps = (
        _with_block(facts)
        .groupBy(*_BLOCK_KEYS)
        .agg(bit_or(bitmap_bit_mask("nrolinea")).alias("stored"))
    )
    # A line with a null number could be any line in its block, so set all bits.
    incoming_bitmap = bit_or(coalesce(bitmap_bit_mask("nrolinea"), lit(-1)))
    return (
        _with_block(incoming_lines)
        .groupBy(*_BLOCK_KEYS)
        .agg(incoming_bitmap.alias("arrived"))
        .join(stored_bitmaps, _BLOCK_KEYS, "left")
        .where(col("arrived").bitwiseAND(bitwise_not(zeroifnull("stored"))) != 0)
        .drop("arrived")
    )


def load_fact_collections(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    cutoff: date = date(2009, 1, 1),
) -> DataFrame:
    """Load the instalment facts: insert new instalments and record payments on existing ones.

    Returns the facts with their natural keys. ``atraso`` counts the days from due date to payment,
    and ``accion`` indicates whether the second load ``inserted``, ``updated`` or ``kept`` a fact.
    """
    mart = Mart(spark, location)
    mart.load_all(source, _INSTALMENT_DIMENSIONS)
    payment_as_of_cutoff = when(col("fepago") < start_of_day(cutoff), col("fepago"))
    schedule = read_table(spark, source, "cronograma").withColumn(
        "fepago", payment_as_of_cutoff
    )
    initial_source = {
        **_source_as_of(spark, source, cutoff, "documento"),
        "cronograma": schedule,
    }
    merge_instalments(mart, initial_source, run=1)
    merge_instalments(mart, source, run=2)
    facts = with_natural_keys(
        read_current_instalments(mart), mart, _INSTALMENT_DIMENSIONS
    )
    return facts.join(_read_payment_dates(mart), "keytiempopago", "left").select(
        *INSTALMENT_KEY,
        *(dimension.natural_key for dimension in _INSTALMENT_DIMENSIONS),
        *("idfechapago", "fevence", "importe", "atraso"),
        _merge_action(2),
    )


def instalment_fact_table(mart: Mart) -> Table:
    """Return the target table of ``merge_instalments``. A fact's highest ``revision`` is current."""
    table = mart.database.table("factcobranzas", _INSTALMENT_FACTS_SCHEMA)
    mart.database.create_view(CURRENT_COLLECTIONS_VIEW, _LATEST_REVISIONS_SQL, [table])
    return table


def read_current_instalments(mart: Mart) -> DataFrame:
    """Return the latest revision of each instalment from the ``CURRENT_COLLECTIONS_VIEW`` view."""
    return instalment_fact_table(mart).database.read_view(CURRENT_COLLECTIONS_VIEW)


def compact_instalments(mart: Mart) -> None:
    """Rewrite the instalment facts without superseded revisions. Run this periodically."""
    current_facts = read_current_instalments(mart).withColumn("revision", lit(0))
    instalment_fact_table(mart).compact(cluster_by_sale(current_facts))


def merge_instalments(mart: Mart, source: Source, *, run: int = 1) -> None:
    """Insert the new instalments that have a header, and record payments on existing ones.

    A payment is never cleared, so replaying a stale batch is safe. There is at most one write, and
    it is append-only: a payment on an existing fact is stored as a new revision.
    """
    headers, schedule = read_tables(mart.spark, source, "documento", "cronograma")
    table = instalment_fact_table(mart)
    columns = table.schema.names
    current_run = lit(run)
    latest_revision = max_by(struct(*columns), zeroifnull("revision"))
    is_new = col("before").isNull()
    payment_date_key = col("keytiempopago")
    is_newly_paid = payment_date_key.isNotNull() & ~payment_date_key.eqNullSafe(
        col("before.keytiempopago")
    )
    with scratch_scope():
        existing_facts = (
            lookup_batch_sales(schedule, table)
            .groupBy(*INSTALMENT_KEY)
            .agg(latest_revision.alias("before"))
        )
        new_or_changed = materialize(
            schedule.withColumn("idfechapago", to_calendar_date("fepago"))
            .select(*INSTALMENT_KEY, "fevence", "importe", "idfechapago")
            .join(_read_payment_dates(mart), "idfechapago", "left")
            .dropDuplicates(INSTALMENT_KEY)
            .join(existing_facts, INSTALMENT_KEY, "left")
            .where(is_new | is_newly_paid)
        )
        sales = deduplicate_headers(
            WantedSales.of(new_or_changed.where(is_new)).among(headers),
            tidy_code("cliente").alias("idcliente"),
            col("personal").alias("idpersonal"),
            to_calendar_date("fecha").alias("idfecha"),
        )
        common_columns = {
            "atraso": days_between("fevence", "idfechapago"),
            "ultima_carga": current_run,
        }
        inserts = (
            new_or_changed.where(is_new)
            .join(with_surrogate_keys(sales, mart, _INSTALMENT_DIMENSIONS), SALE_KEY)
            .withColumns(
                {**common_columns, "primera_carga": current_run, "revision": lit(0)}
            )
            .select(*columns)
        )
        updates = (
            new_or_changed.where(~is_new)
            .select("before.*", "idfechapago", payment_date_key.alias("payment"))
            .withColumns({**common_columns, "keytiempopago": col("payment")})
            .withColumn("revision", zeroifnull("revision") + 1)
            .select(*columns)
        )
        changes = materialize(inserts.unionByName(updates))
        if not changes.isEmpty():
            table.append(cluster_by_sale(changes))


def _read_payment_dates(mart: Mart) -> DataFrame:
    dates = mart.table(TIME).read().select(TIME.key, TIME.natural_key)
    return dates.toDF("keytiempopago", "idfechapago")


def _merge_action(run: int) -> Column:
    return (
        when(col("primera_carga") == run, "inserted")
        .when(col("ultima_carga") == run, "updated")
        .otherwise("kept")
        .alias("accion")
    )


def _source_as_of(
    spark: SparkSession, source: Source, cutoff: date, *names: str
) -> Source:
    """Return a snapshot of the named tables as of the start of the ``cutoff`` date."""
    tables = {name: read_table(spark, source, name) for name in names}
    for name in tables.keys() & _ARRIVAL_COLUMNS.keys():
        tables[name] = tables[name].where(
            col(_ARRIVAL_COLUMNS[name]) < start_of_day(cutoff)
        )
    return tables


def _load_in_two_batches(
    mart: Mart, dimension: Dimension, initial_source: Source, full_source: Source
) -> DataFrame:
    initial_report = mart.load(
        dimension, dimension.candidates(mart.spark, initial_source)
    )
    mart.load(dimension, dimension.candidates(mart.spark, full_source))
    load_number = when(col(dimension.key) <= initial_report.total, 1).otherwise(2)
    return mart.table(dimension).read().withColumn("carga", load_number)
