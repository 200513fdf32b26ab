"""Populate a pharmacy database: truncate, write in dependency order and validate foreign keys."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from martkit.operators.foreign_keys import compute_id_stats
from martkit.operators.grouping import prepare_for_skew_join, union_all
from martkit.pharmacy.generator import PharmacyGenerator
from martkit.pharmacy.relational import IfFilled, fill_relational
from martkit.pharmacy.schemas import (
    TABLE_DELETE_ORDER,
    CORE_SCHEMAS,
    GENERATED_SCHEMAS,
    SCHEMAS,
    infer_foreign_keys,
    id_column,
)
from martkit.session import run_concurrently, side_by_side
from martkit.sources.inputs import Source, read_table
from martkit.sources.jdbc import JdbcDatabase
from martkit.sources.schemas import BIGINT, BOOLEAN, INT, TEXT, create_literal_df
from martkit.sources.scratch import scratch_scope
from martkit.sources.tables import Database, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sizes:
    """Row counts to generate. ``max_`` fields cap tables whose size depends on their parents."""

    organizations: int
    staff: int
    patients: int
    medicines: int
    purchase_orders: int
    order_lines: int
    max_receipts: int
    max_receipt_lines: int
    max_lots: int
    stock_attempts: int
    prescriptions: int
    prescription_lines: int
    sales: int

    @classmethod
    def for_staff(cls, staff_count: int, order_count: int | None = None) -> "Sizes":
        """Scale sizes by staff count: 5,000 staff give 1 million patients and 5.9 million rows.

        Supply chain tables scale with ``order_count``, which defaults to ten per staff member.
        """
        orders = 10 * staff_count if order_count is None else order_count
        return cls(
            organizations=100,
            staff=staff_count,
            patients=200 * staff_count,
            medicines=2 * staff_count,
            purchase_orders=orders,
            order_lines=4 * orders,
            max_receipts=9 * orders // 10,
            max_receipt_lines=36 * orders // 10,
            max_lots=2 * orders,
            stock_attempts=10 * orders,
            prescriptions=200 * staff_count,
            prescription_lines=600 * staff_count,
            sales=200 * staff_count,
        )

    @classmethod
    def by_staff_in(cls, spark: SparkSession, source: Source) -> "Sizes":
        """Return sizes scaled to the number of hospital staff in ``source``."""
        return cls.for_staff(read_table(spark, source, "personal_hospital").count())

    @classmethod
    def by_orders_in(cls, spark: SparkSession, source: Source) -> "Sizes":
        """Return sizes for the supply chain only, scaled to the purchase orders in ``source``."""
        return cls.for_staff(0, read_table(spark, source, "ordenes_compra").count())


def open_pharmacy(spark: SparkSession, location: str | None = None) -> Database:
    """Open the pharmacy database at ``location``, or a new one in the shared folder if omitted."""
    return Database.open(spark, location, "farmacia")


def store(database: Database, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a pharmacy table with ``rows`` and return the data read back from storage."""
    table = database.table(name, SCHEMAS[name])
    table.replace(rows)
    return table.read()


def truncate_tables(
    database: Database, table_names: Sequence[str] = tuple(SCHEMAS)
) -> list[Table]:
    """Truncate the named tables that exist, child tables first to avoid orphaned rows."""
    tables = [
        table for table in _get_existing_tables(database) if table.name in table_names
    ]
    for table in tables:
        table.truncate()
    return tables


def vacuum_tables(tables: Sequence[Table]) -> None:
    """Delete superseded table versions, and warn about those that only their owner may delete."""
    for table in tables:
        if retained_versions := table.expire():
            log.warning(
                "%s keeps versions from earlier runs: %s",
                table.name,
                ", ".join(retained_versions),
            )


def reset_pharmacy(spark: SparkSession, location: str) -> DataFrame:
    """Truncate every pharmacy table at ``location``, including forecasts, child tables first.

    Schemas are preserved and ids restart at 1. Missing tables are skipped with a warning. Returns
    one row per table (``tabla``) with its truncation order (``orden``), whether it exists
    (``existe``), its previous row count (``antes``) and the number of rows still readable from its
    files (``despues``). That number is zero unless an earlier run wrote the files: those versions
    are no longer part of the table, but they are logged in a warning rather than deleted.
    """
    database = open_pharmacy(spark, location)
    tables = _get_existing_tables(database)
    counts_before = run_concurrently(spark, lambda table: table.read().count(), tables)
    vacuum_tables(truncate_tables(database))
    counts_after = run_concurrently(
        spark, lambda table: table.read_all_versions().count(), tables
    )
    counts = {
        table.name: pair for table, *pair in zip(tables, counts_before, counts_after)
    }
    rows = []
    for position, name in enumerate(TABLE_DELETE_ORDER, start=1):
        if name not in counts:
            log.warning("there is no table %s to empty", name)
        rows.append((position, name, name in counts, *counts.get(name, (None, None))))
    return create_literal_df(
        spark, rows, orden=INT, tabla=TEXT, existe=BOOLEAN, antes=BIGINT, despues=BIGINT
    )


def _get_existing_tables(database: Database) -> list[Table]:
    return [
        database.table(name, SCHEMAS[name])
        for name in TABLE_DELETE_ORDER
        if database.holds(name)
    ]


def fill_pharmacy(
    database: Database,
    generator: PharmacyGenerator,
    sizes: Sizes,
    *,
    with_trade: bool = False,
) -> DataFrame:
    """Truncate the database, generate its twelve tables and return the ``check_pharmacy`` report.

    Child tables sample from their stored parents, so no table is computed twice. Independent tables
    are written concurrently. ``with_trade`` adds sales, sale lines and inventory movements.
    """
    generator = replace(generator, numbered_parents=True)
    write = partial(store, database)
    run_parallel = partial(side_by_side, database.spark)
    truncated_tables = truncate_tables(database)
    organizations, staff, patients, medicines = run_parallel(
        lambda: write("organizaciones", generator.organizations(sizes.organizations)),
        lambda: write("personal", generator.staff(sizes.staff)),
        lambda: write("pacientes", generator.patients(sizes.patients)),
        lambda: write("medicamentos", generator.medicines(sizes.medicines)),
    )

    def write_supply_chain_tables() -> None:
        orders = write(
            "ordenes_compra", generator.purchase_orders(staff, sizes.purchase_orders)
        )
        order_lines, receipts = run_parallel(
            lambda: write(
                "detalle_ordenes_compra",
                generator.order_lines(orders, medicines, sizes.order_lines),
            ),
            lambda: write(
                "recepciones", generator.receipts(orders, staff, sizes.max_receipts)
            ),
        )
        receipt_lines = write(
            "detalle_recepciones",
            generator.receipt_lines(receipts, order_lines, sizes.max_receipt_lines),
        )
        lots = write("lotes", generator.lots(receipt_lines, sizes.max_lots))
        stock = write(
            "stock", generator.stock(lots, organizations, sizes.stock_attempts)
        )
        if with_trade:
            write(
                "movimientos_inventario",
                generator.inventory_movements(stock, lots, staff),
            )

    def write_dispensing_tables() -> None:
        prescriptions = write(
            "recetas", generator.prescriptions(patients, staff, sizes.prescriptions)
        )
        prescription_lines = generator.prescription_lines(
            prescriptions, medicines, sizes.prescription_lines
        )
        write("detalle_recetas", prescription_lines)
        if with_trade:
            sales, sale_lines = generator.sales(patients, staff, medicines, sizes.sales)
            write("ventas", sales)
            write("detalle_ventas", sale_lines)

    with scratch_scope():
        run_parallel(write_supply_chain_tables, write_dispensing_tables)
    vacuum_tables(truncated_tables)
    return check_pharmacy(
        database, tuple(GENERATED_SCHEMAS if with_trade else CORE_SCHEMAS)
    )


def check_pharmacy(
    database: Database, table_names: Sequence[str] = tuple(CORE_SCHEMAS)
) -> DataFrame:
    """Report the row count, maximum id and number of orphaned rows for each stored table.

    When a parent table's ids are contiguous, a range check replaces the join.
    """
    required_tables = {
        *table_names,
        *(foreign_key.parent for foreign_key in infer_foreign_keys(table_names)),
    }
    tables = {
        name: database.table(name, SCHEMAS[name]).read() for name in required_tables
    }
    id_stats = run_concurrently(
        database.spark,
        lambda name: compute_id_stats(tables[name], id_column(name)),
        tables,
    )
    stats_by_table = dict(zip(tables, id_stats))

    def build_table_report(name: str) -> DataFrame:
        df, is_orphan = tables[name], lit(False)
        for foreign_key in infer_foreign_keys([name]):
            (column,), parent_stats = (
                foreign_key.columns,
                stats_by_table[foreign_key.parent],
            )
            if parent_stats.has_gaps:
                parent_keys = tables[foreign_key.parent].select(
                    column, lit(True).alias(foreign_key.parent)
                )
                df = df.join(
                    prepare_for_skew_join(parent_keys.distinct()), column, "left"
                )
                is_orphan |= col(column).isNotNull() & col(foreign_key.parent).isNull()
            else:
                is_orphan |= ~col(column).between(parent_stats.low, parent_stats.high)
        return df.where(is_orphan).select(
            lit(name).alias("tabla"),
            lit(stats_by_table[name].rows).cast("bigint").alias("filas"),
            lit(stats_by_table[name].high).cast("bigint").alias("id_maximo"),
            count("*").alias("huerfanas"),
        )

    return union_all(map(build_table_report, table_names))


def copy_to_database(
    database: Database,
    target: JdbcDatabase,
    table_names: Sequence[str] = tuple(CORE_SCHEMAS),
    *,
    if_filled: IfFilled = "refuse",
) -> None:
    """Copy stored tables into a relational database using ``fill_relational``."""
    tables = {
        name: database.table(name, GENERATED_SCHEMAS[name]).read()
        for name in table_names
    }
    fill_relational(target, tables, if_filled=if_filled)
