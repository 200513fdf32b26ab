"""The sales fact table: one row per sale line, with foreign keys to the six dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count

from martkit.functions.dates import to_calendar_date
from martkit.functions.grades import delivery_delay
from martkit.functions.money import line_amount, sum_or_zero
from martkit.functions.text import tidy_code
from martkit.mart.dimensions import DIMENSIONS, PRODUCT, Dimension
from martkit.mart.store import Mart
from martkit.operators.ordered import number_rows
from martkit.plans.common import deduplicate_headers
from martkit.sizing import broadcast_if_small
from martkit.sources.inputs import Source, read_table, read_tables
from martkit.sources.schemas import AMOUNT, BIGINT, QUANTITY, SALE_KEY, TEXT, schema_of
from martkit.sources.tables import Table

FACT_SCHEMA = schema_of(
    documento=TEXT,
    tipodoc=TEXT,
    **{dimension.key: BIGINT for dimension in DIMENSIONS},
    cantidad=QUANTITY,
    monto=AMOUNT,
)


def fact_table(mart: Mart) -> Table:
    """Return the mart's sales fact table."""
    return mart.database.table("factventas", FACT_SCHEMA)


def load_facts(mart: Mart, source: Source) -> None:
    """Rebuild the fact table from the lines that have a header, using the stored dimensions.

    Unmatched dimension lookups produce a null key instead of dropping the line. Lines have no key
    to distinguish new rows from stored ones, so a full overwrite keeps reruns idempotent.
    """
    headers, lines = read_tables(mart.spark, source, "documento", "detadoc")
    fact_table(mart).replace(build_keyed_facts(mart, headers, lines))


def build_keyed_facts(
    mart: Mart,
    headers: DataFrame,
    lines: DataFrame,
    *extra_columns: str,
    parts: Sequence[str] = (),
) -> DataFrame:
    """Return the lines that have a header, with their six surrogate keys and any ``extra_columns``.

    If a sale's lines are split by additional columns, list them in ``parts`` to extend the join
    key, and pass the sale's header once per part.
    """
    sales = deduplicate_headers(
        headers,
        *parts,
        tidy_code("cliente").alias("idcliente"),
        col("personal").alias("idpersonal"),
        to_calendar_date("fecha").alias("idfecha"),
        delivery_delay().alias("idplazo"),
        col("satisfaccion").alias("idvalor"),
    )
    # Five of the keys are header-level, so look them up once per sale rather than once per line.
    sales = with_surrogate_keys(
        sales, mart, [dim for dim in DIMENSIONS if dim is not PRODUCT]
    )
    product = col("producto").alias("idproducto")
    amount = line_amount().alias("monto")
    join_keys = [*SALE_KEY, *parts]
    facts = lines.select(*join_keys, *extra_columns, product, "cantidad", amount).join(
        sales, join_keys
    )
    return with_surrogate_keys(facts, mart, [PRODUCT])


def with_surrogate_keys(
    df: DataFrame, mart: Mart, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Replace natural keys with the stored dimensions' surrogate keys, or null if unmatched."""
    for dimension in dimensions:
        df = _swap_key(df, mart, dimension, dimension.natural_key, dimension.key)
    return df


def with_natural_keys(
    df: DataFrame, mart: Mart, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Replace surrogate keys with natural keys, reversing ``with_surrogate_keys``."""
    for dimension in dimensions:
        df = _swap_key(df, mart, dimension, dimension.key, dimension.natural_key)
    return df


def load_star(spark: SparkSession, source: Source, location: str | None = None) -> Mart:
    """Load the six dimensions, then the fact table, and return the mart."""
    mart = Mart(spark, location)
    mart.load_all(source)
    load_facts(mart, source)
    return mart


def open_star(spark: SparkSession, source: Source, location: str | None = None) -> Mart:
    """Return the mart at ``location``, loading it first only if its fact table is not loaded."""
    mart = Mart(spark, location)
    if fact_table(mart).is_loaded():
        return mart
    return load_star(spark, source, mart.database.folder.uri)


def load_fact_sales(
    spark: SparkSession, source: Source, *, location: str | None = None
) -> DataFrame:
    """Load the six dimensions and the fact table; return the facts with their natural keys."""
    mart = load_star(spark, source, location)
    facts = with_natural_keys(fact_table(mart).read(), mart, DIMENSIONS)
    natural_keys = [dimension.natural_key for dimension in DIMENSIONS]
    return facts.select(*SALE_KEY, *natural_keys, "cantidad", "monto")


def sales_by_attributes(mart: Mart, attributes: Sequence[str]) -> DataFrame:
    """Aggregate a stored mart's facts into ``lineas`` and ``venta`` by any dimension attributes.

    Only the dimensions containing those attributes are joined. Unmatched facts are grouped under
    null, so the totals always reconcile with the fact table.
    """
    facts = fact_table(mart).read()
    for dimension in DIMENSIONS:
        selected_columns = [
            name for name in dimension.schema.names[1:] if name in attributes
        ]
        if selected_columns:
            members = (
                mart.table(dimension).read().select(dimension.key, *selected_columns)
            )
            facts = facts.join(members, dimension.key, "left")
    return facts.groupBy(*attributes).agg(
        count("*").alias("lineas"), sum_or_zero("monto").alias("venta")
    )


def sales_from_mart(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    by: Sequence[str] = ("anual", "ciudad", "linea"),
) -> DataFrame:
    """Aggregate a stored mart's sales by the given dimension attributes.

    An existing mart is not modified. ``source`` is used only to build the mart if it is missing.
    """
    return sales_by_attributes(open_star(spark, source, location), by)


def number_sale_documents(
    spark: SparkSession, source: Source, *, start: int = 1
) -> DataFrame:
    """Assign each sale a gap-free key, ordered by sale time (nulls last), type and number."""
    sales = deduplicate_headers(read_table(spark, source, "documento"), "fecha")
    order_by = [asc_nulls_last("fecha"), "tipodoc", "documento"]
    return number_rows(sales, "keydocumento", order_by, start).rows


def _swap_key(
    df: DataFrame, mart: Mart, dimension: Dimension, from_key: str, to_key: str
) -> DataFrame:
    """Replace ``from_key`` with ``to_key`` using the stored dimension, or null if unmatched."""
    key_mapping = mart.table(dimension).read().select(from_key, to_key)
    return df.join(
        broadcast_if_small(key_mapping, key_mapping.count()), from_key, "left"
    ).drop(from_key)
