"""Jobs that generate and write synthetic pharmacy tables, scaled to the source hospital.

Each job overwrites its tables in the database at ``location``. If no location is given, it creates
a new database in the shared folder. For a given ``seed`` and ``as_of`` date, the output is
deterministic on any cluster.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martkit.pharmacy.dataset import Sizes, fill_pharmacy, open_pharmacy, store
from martkit.pharmacy.generator import DEFAULT_AS_OF, DEFAULT_SEED, PharmacyGenerator
from martkit.sources.inputs import Source, read_table, read_tables

_STAFF_PER_ORGANIZATION = 50


def populate_pharmacy(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    sizes: Sizes | None = None,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
    with_trade: bool = False,
) -> DataFrame:
    """Reset and populate all twelve pharmacy tables.

    Returns the row count, maximum id and orphan count of each table. The source is read only when
    ``sizes`` is omitted, to derive the sizes from its staff count.
    """
    return fill_pharmacy(
        open_pharmacy(spark, location),
        PharmacyGenerator(spark, seed, as_of),
        sizes or Sizes.by_staff_in(spark, source),
        with_trade=with_trade,
    )


def populate_organizations(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the hospital units that hold stock: one per 50 staff, with a minimum of 100."""
    sizes = Sizes.by_staff_in(spark, source)
    num_rows = max(sizes.organizations, sizes.staff // _STAFF_PER_ORGANIZATION)
    df = PharmacyGenerator(spark, seed).organizations(num_rows)
    return store(open_pharmacy(spark, location), "organizaciones", df)


def populate_patients(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate 200 patients per staff member, with names, birth dates and insurance types."""
    df = PharmacyGenerator(spark, seed, as_of).patients(
        Sizes.by_staff_in(spark, source).patients
    )
    return store(open_pharmacy(spark, location), "pacientes", df)


def populate_staff(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate as many staff as the source has, with roles, shifts and doctors' specialties."""
    df = PharmacyGenerator(spark, seed).staff(Sizes.by_staff_in(spark, source).staff)
    return store(open_pharmacy(spark, location), "personal", df)


def populate_medicines(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate two medicines per staff member, with a cost and a marked-up price."""
    df = PharmacyGenerator(spark, seed).medicines(
        Sizes.by_staff_in(spark, source).medicines
    )
    return store(open_pharmacy(spark, location), "medicamentos", df)


def populate_purchase_orders(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate ten purchase orders per staff member, placed by buyers from the source."""
    staff = read_table(spark, source, "personal_hospital")
    num_rows = Sizes.by_staff_in(spark, source).purchase_orders
    df = PharmacyGenerator(spark, seed, as_of).purchase_orders(staff, num_rows)
    return store(open_pharmacy(spark, location), "ordenes_compra", df)


def populate_receipts(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate a goods receipt per received order in the source, capped at 90% of all orders."""
    orders, staff = read_tables(spark, source, "ordenes_compra", "personal_hospital")
    max_receipts = Sizes.by_orders_in(spark, source).max_receipts
    df = PharmacyGenerator(spark, seed, as_of).receipts(orders, staff, max_receipts)
    return store(open_pharmacy(spark, location), "recepciones", df)


def populate_order_lines_by_demand(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate four lines per purchase order, following the source's medicine distribution.

    Catalog medicines with a non-null cost are sampled, weighted by their order line count. Uniform
    sampling would hide the real table's hot keys from a load test.
    """
    orders, lines, medicines = read_tables(
        spark, source, "ordenes_compra", "detalle_ordenes_compra", "medicamentos"
    )
    demand = lines.groupBy("medicamento_id").agg(count("*").alias("pedidos"))
    catalog = medicines.dropna(subset="costo_unitario_ultima_compra").join(
        demand, "medicamento_id"
    )
    num_rows = Sizes.by_orders_in(spark, source).order_lines
    df = PharmacyGenerator(spark, seed).order_lines(
        orders, catalog, num_rows, weight="pedidos"
    )
    return store(open_pharmacy(spark, location), "detalle_ordenes_compra", df)


def populate_exact_stock(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate exactly as many stock rows as the source has, unique by lot and hospital unit.

    Pairs are sampled from the source's available lots with a known quantity and the units in its
    stock table. If there are fewer pairs than rows required, all pairs are used.
    """
    lots, stock = read_tables(spark, source, "lotes", "stock")
    lots = lots.where(col("cantidad_inicial") >= 0)
    organizations = stock.select("organizacion_id").dropna().distinct()
    df = PharmacyGenerator(spark, seed).stock(
        lots, organizations, stock.count(), exact=True
    )
    return store(open_pharmacy(spark, location), "stock", df)
