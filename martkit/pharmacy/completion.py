"""Populate pharmacy tables one at a time from the parent tables stored at the same location.

Parent tables may hold synthetic or real data. Their ids can have gaps, and they are never modified.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martkit.operators.grouping import union_all
from martkit.pharmacy.dataset import Sizes, open_pharmacy, store
from martkit.pharmacy.generator import DEFAULT_AS_OF, DEFAULT_SEED, PharmacyGenerator
from martkit.pharmacy.schemas import SCHEMAS, infer_foreign_keys, id_column
from martkit.pharmacy.vocabulary import AVAILABLE
from martkit.sources.schemas import BIGINT, BOOLEAN
from martkit.sources.scratch import scratch_scope
from martkit.sources.tables import Database


class _TableSpec(NamedTuple):
    """A table's generator function, its parent tables and the ``Sizes`` field that applies."""

    generate: Callable[..., DataFrame]
    parents: tuple[str, ...]
    size: str


def _generate_priced_order_lines(
    generate: PharmacyGenerator, orders: DataFrame, medicines: DataFrame, n: int
) -> DataFrame:
    return generate.order_lines(
        orders, medicines.dropna(subset="costo_unitario_ultima_compra"), n
    )


_generator_cls = PharmacyGenerator

# Listed in dependency order: parent tables before child tables.
_TABLE_SPECS = {
    "organizaciones": _TableSpec(_generator_cls.organizations, (), "organizations"),
    "personal": _TableSpec(_generator_cls.staff, (), "staff"),
    "pacientes": _TableSpec(_generator_cls.patients, (), "patients"),
    "medicamentos": _TableSpec(_generator_cls.medicines, (), "medicines"),
    "ordenes_compra": _TableSpec(
        _generator_cls.purchase_orders, ("personal",), "purchase_orders"
    ),
    "detalle_ordenes_compra": _TableSpec(
        _generate_priced_order_lines, ("ordenes_compra", "medicamentos"), "order_lines"
    ),
    "recepciones": _TableSpec(
        _generator_cls.receipts, ("ordenes_compra", "personal"), "max_receipts"
    ),
    "detalle_recepciones": _TableSpec(
        _generator_cls.receipt_lines,
        ("recepciones", "detalle_ordenes_compra"),
        "max_receipt_lines",
    ),
    "lotes": _TableSpec(_generator_cls.lots, ("detalle_recepciones",), "max_lots"),
    "stock": _TableSpec(
        _generator_cls.stock, ("lotes", "organizaciones"), "stock_attempts"
    ),
    "recetas": _TableSpec(
        _generator_cls.prescriptions, ("pacientes", "personal"), "prescriptions"
    ),
    "detalle_recetas": _TableSpec(
        _generator_cls.prescription_lines,
        ("recetas", "medicamentos"),
        "prescription_lines",
    ),
}


def fill_table(
    spark: SparkSession,
    location: str,
    table: str,
    size: int,
    *,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate one pharmacy table from the parent tables at ``location`` and write it there.

    ``size`` is the row count. For receipts, receipt lines and lots it is an upper bound, and for
    stock it is the number of sampling attempts. The result is empty if a parent table is missing
    or has no eligible rows.
    """
    if table not in _TABLE_SPECS:
        raise ValueError(f"table must be one of {list(_TABLE_SPECS)}, not {table!r}")
    database = open_pharmacy(spark, location)
    spec = _TABLE_SPECS[table]
    parent_dfs = [_read_stored_table(database, name) for name in spec.parents]
    with scratch_scope():
        df = spec.generate(PharmacyGenerator(spark, seed, as_of), *parent_dfs, size)
        return store(database, table, df)


def complete_pharmacy(
    spark: SparkSession,
    location: str,
    *,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate the missing pharmacy tables, sized in proportion to the stored staff and orders.

    Tables that are already loaded are skipped, so an interrupted job can resume. Returns one row
    per generated row: its table (``tabla``), ``id``, foreign keys (``padre`` and ``otro_padre``)
    and, for lots, whether it is available (``disponible``).
    """
    database = open_pharmacy(spark, location)
    missing_tables = [
        name
        for name in _TABLE_SPECS
        if not database.table(name, SCHEMAS[name]).is_loaded()
    ]
    order_count = (
        None
        if "ordenes_compra" in missing_tables
        else _read_stored_table(database, "ordenes_compra").count()
    )
    sizes = Sizes.for_staff(
        _read_stored_table(database, "personal").count(), order_count
    )
    for name in missing_tables:
        size = getattr(sizes, _TABLE_SPECS[name].size)
        fill_table(spark, location, name, size, seed=seed, as_of=as_of)
    return union_all(
        _read_with_parent_ids(database, name) for name in _TABLE_SPECS
    ).where(col("tabla").isin(missing_tables))


def _read_stored_table(database: Database, name: str) -> DataFrame:
    return database.table(name, SCHEMAS[name]).read()


def _read_with_parent_ids(database: Database, name: str) -> DataFrame:
    """Read a table's ids and up to two foreign keys: sampled parents first, then inherited ones."""
    referenced_tables = [
        foreign_key.parent for foreign_key in infer_foreign_keys([name])
    ]
    parents = dict.fromkeys([*_TABLE_SPECS[name].parents, *referenced_tables])
    first_parent_id, second_parent_id, *_ = (
        *(col(id_column(parent)) for parent in parents),
        lit(None),
        lit(None),
    )
    is_available = col("estado") == AVAILABLE if name == "lotes" else lit(None)
    return _read_stored_table(database, name).select(
        lit(name).alias("tabla"),
        col(id_column(name)).alias("id"),
        first_parent_id.cast(BIGINT).alias("padre"),
        second_parent_id.cast(BIGINT).alias("otro_padre"),
        is_available.cast(BOOLEAN).alias("disponible"),
    )
