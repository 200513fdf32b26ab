"""Insert-only jobs that load new dimension members from the full source.

Each job takes the mart's ``location`` and creates any missing tables there. Without a location, it
builds a new mart in the shared folder. ``runs`` repeats the load: the default second run shows that
the load is idempotent, and scheduled loads can pass 1. Code lookups match exactly unless
``loose_codes`` is set, which ignores case and trailing spaces.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from martkit.mart.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    EFFICIENCY,
    ORGANIZATION,
    PRODUCT,
    SATISFACTION,
    TIME,
    Dimension,
    with_normalized_lookups,
    build_time_dimension,
    time_dimension_from_view,
)
from martkit.mart.staging import stage_tables
from martkit.mart.store import LoadRejectedError, Mart
from martkit.operators.constraints import violates_any
from martkit.operators.grouping import union_all
from martkit.sources.inputs import Source
from martkit.sources.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    SALES_SCHEMAS,
    TEXT,
    create_literal_df,
)
from martkit.sources.tables import Database

log = logging.getLogger(__name__)

SOURCE_DATES_VIEW = "fechas_origen"

_DATES_VIEW_SQL = """
    SELECT year(idfecha) AS anual,
           concat(year(idfecha), if(month(idfecha) <= 6, '-S1', '-S2')) AS semestre,
           concat(year(idfecha), '-T', quarter(idfecha)) AS trimestre,
           date_format(CAST(idfecha AS TIMESTAMP_NTZ), 'MMMM') AS mes,
           date_format(CAST(idfecha AS TIMESTAMP_NTZ), 'EEEE') AS diasemana,
           idfecha
    FROM (
        SELECT CAST(fecha AS DATE) AS idfecha FROM `{database}`.documento
        UNION
        SELECT CAST(fepago AS DATE) FROM `{database}`.cronograma
    )
    WHERE idfecha IS NOT NULL
"""


def load_mart(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    runs: int = 2,
    loose_codes: bool = False,
) -> DataFrame:
    """Create the mart, load all six dimensions, and report row counts per run and dimension."""
    mart = Mart(spark, location).create()
    dimensions = [
        with_normalized_lookups(dim) if loose_codes else dim for dim in DIMENSIONS
    ]
    rows = [
        (run, report.dimension, report.inserted, report.total)
        for run in range(1, runs + 1)
        for report in mart.load_all(source, dimensions)
    ]
    return create_literal_df(
        spark, rows, corrida=INT, dimension=TEXT, insertadas=BIGINT, total=BIGINT
    )


def load_mart_from_source_database(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    source_location: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Load the mart using case-insensitive lookups, reading dates from a persistent view.

    The inputs are first staged in the database at ``source_location``, which also stores the view.
    Returns the customers, products, sellers and dates, each with its natural key (``miembro``),
    surrogate key (``clave``) and label (``etiqueta``): the lookup descriptions, or a date's quarter.
    """
    source_db = Database.open(spark, source_location, "ventas")
    tables = stage_tables(source_db, source, SALES_SCHEMAS.keys() - {"detadoc"})
    time_dimension = time_dimension_from_view(create_dates_view(spark, source_db.name))
    dimensions = [
        time_dimension if dim is TIME else with_normalized_lookups(dim)
        for dim in DIMENSIONS
    ]
    mart = Mart(spark, location).create()
    for _ in range(runs):
        mart.load_all({table.name: table.read() for table in tables}, dimensions)
    return union_all(
        mart.table(dimension)
        .read()
        .select(
            lit(dimension.name).alias("dimension"),
            col(dimension.natural_key).cast(TEXT).alias("miembro"),
            concat_ws("|", *label_columns).alias("etiqueta"),
            col(dimension.key).alias("clave"),
        )
        for dimension, *label_columns in (
            (CUSTOMER, "zona", "ciudad", "tipocliente"),
            (PRODUCT, "marca", "linea", "proveedor"),
            (ORGANIZATION, "sucursal"),
            (TIME, "trimestre"),
        )
    )


def create_dates_view(spark: SparkSession, database: str) -> str:
    """Create a catalog view of sale and payment dates with calendar attributes; return its name."""
    source_db = Database.named(spark, database)
    table_names = [
        name for name in ("documento", "cronograma") if source_db.holds(name)
    ]
    tables = [source_db.table(name, SALES_SCHEMAS[name]) for name in table_names]
    return source_db.create_view(SOURCE_DATES_VIEW, _DATES_VIEW_SQL, tables)


def load_mart_after_stop(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    stop_after: Sequence[str] = (EFFICIENCY.name, ORGANIZATION.name, PRODUCT.name),
) -> DataFrame:
    """Simulate an interrupted load, then resume it using only the mart's location.

    ``antes`` is each dimension's row count before the restart, and ``insertadas`` is the number of
    rows inserted after it.
    """
    dimensions_by_name = {dimension.name: dimension for dimension in DIMENSIONS}
    interrupted_mart = Mart(spark, location).create()
    interrupted_mart.load_all(source, [dimensions_by_name[name] for name in stop_after])

    resumed_mart = Mart(spark, interrupted_mart.database.folder.uri)
    counts_before = {
        name: resumed_mart.table(dimensions_by_name[name]).read().count()
        for name in dimensions_by_name
    }
    rows = [
        (
            report.dimension,
            counts_before[report.dimension],
            report.inserted,
            report.total,
        )
        for report in resumed_mart.load_all(source)
    ]
    return create_literal_df(
        spark, rows, dimension=TEXT, antes=BIGINT, insertadas=BIGINT, total=BIGINT
    )


def load_dim_customer(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    runs: int = 2,
    loose_codes: bool = False,
) -> DataFrame:
    """Load and return the customer dimension: name, type, category, zone and city.

    Customer codes are compared ignoring case and trailing spaces. The latest valid version of each
    new customer is inserted, with ties broken by the smallest code.
    """
    dimension = with_normalized_lookups(CUSTOMER) if loose_codes else CUSTOMER
    return _load_dimension(spark, source, dimension, location, runs)


def load_dim_product(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    runs: int = 2,
    loose_codes: bool = False,
) -> DataFrame:
    """Load and return the product dimension, with each brand's product line and supplier."""
    dimension = with_normalized_lookups(PRODUCT) if loose_codes else PRODUCT
    return _load_dimension(spark, source, dimension, location, runs)


def load_dim_organization(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    runs: int = 2,
    loose_codes: bool = False,
) -> DataFrame:
    """Load and return the organization dimension: sellers and their stores."""
    dimension = with_normalized_lookups(ORGANIZATION) if loose_codes else ORGANIZATION
    return _load_dimension(spark, source, dimension, location, runs)


def load_dim_time(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    runs: int = 2,
    language: str = "en",
) -> DataFrame:
    """Load and return the time dimension: every date with a sale or a payment.

    Also registers the source dates and their attributes as the temporary view ``fechas_origen``.
    """
    dimension = build_time_dimension(language)
    source_dates = dimension.members(dimension.candidates(spark, source))
    source_dates.createOrReplaceTempView(SOURCE_DATES_VIEW)
    return _load_dimension(spark, source, dimension, location, runs)


def load_dim_efficiency(
    spark: SparkSession, source: Source, *, location: str | None = None, runs: int = 2
) -> DataFrame:
    """Load and return the efficiency dimension: each observed delivery delay with its grade."""
    return _load_dimension(spark, source, EFFICIENCY, location, runs)


def load_dim_satisfaction(
    spark: SparkSession, source: Source, *, location: str | None = None, runs: int = 2
) -> DataFrame:
    """Load and return the satisfaction dimension: each observed score with its promoter class."""
    return _load_dimension(spark, source, SATISFACTION, location, runs)


def load_dim_product_strict(
    spark: SparkSession, source: Source, *, location: str | None = None
) -> DataFrame:
    """Run three all-or-nothing product loads: all products, only the valid ones, then all again.

    Each attempt reports the number of new products, how many of them are invalid, whether the batch
    was accepted, and the stored total. The last attempt counts the products that still need fixing.
    """
    mart = Mart(spark, location)
    candidates = PRODUCT.candidates(spark, source)
    batches = [candidates, candidates.where(~violates_any(PRODUCT.rules)), candidates]
    rows = []
    for attempt, batch in enumerate(batches, start=1):
        try:
            report = mart.load_strictly(PRODUCT, batch)
            rows.append((attempt, report.inserted, 0, True, report.total))
        except LoadRejectedError as error:
            log.warning("%s", error)
            total = mart.table(PRODUCT).read().count()
            rows.append((attempt, error.new, error.invalid, False, total))
    return create_literal_df(
        spark,
        rows,
        intento=INT,
        nuevas=BIGINT,
        invalidas=BIGINT,
        aceptada=BOOLEAN,
        total=BIGINT,
    )


def _load_dimension(
    spark: SparkSession,
    source: Source,
    dimension: Dimension,
    location: str | None,
    runs: int,
) -> DataFrame:
    mart = Mart(spark, location)
    for _ in range(runs):
        mart.load(dimension, dimension.candidates(spark, source))
    return mart.table(dimension).read()
