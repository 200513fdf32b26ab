"""Schemas, source queries and validation rules for the six dimensions.

Rows go through three stages. *Source rows* are input rows joined to their lookup tables.
*Candidates* are the source rows whose lookups all matched. *Members* are the candidates that pass
the dimension's validation rules, deduplicated by natural key.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when, year
from pyspark.sql.types import StructType

from martkit.functions.dates import (
    to_calendar_date,
    month_name,
    quarter_label,
    semester_label,
    weekday_name,
)
from martkit.functions.grades import (
    delivery_delay,
    delivery_grade,
    promoter_class,
    rating_category,
)
from martkit.functions.text import tidy_code
from martkit.operators.constraints import (
    Rule,
    violates_any,
    in_range,
    max_length,
    not_null,
)
from martkit.operators.grouping import (
    first_per_key,
    descending_time_key,
    deduplicate_strict,
    prepare_for_skew_join,
)
from martkit.plans.common import get_code_list
from martkit.sources.inputs import Source, read_table, read_tables
from martkit.sources.schemas import (
    BIGINT,
    CITIES,
    CUSTOMER_TYPES,
    DATE,
    INT,
    PRODUCT_LINES,
    SALE_KEY,
    SMALLINT,
    STORES,
    SUPPLIERS,
    TEXT,
    schema_of,
)
from martkit.sources.tables import Database

MAX_NAME_LENGTH = 50
MAX_STORED_SCORE = 255


@dataclass(frozen=True)
class Dimension:
    """The definition of a dimension table.

    ``schema`` starts with the surrogate key and ends with the natural key. ``source_rows`` returns
    the natural key, the columns validated by ``value_rules``, ``origen`` (the input row identifier)
    and ``falta`` (the first failed lookup, if any). ``one_per_key`` deduplicates valid candidates
    into members; it may use ``origen`` only if ``origin_breaks_ties`` is set.
    """

    name: str
    schema: StructType
    value_rules: tuple[Rule, ...]
    source_rows: Callable[[SparkSession, Source], DataFrame]
    one_per_key: Callable[[DataFrame], DataFrame]
    origin_breaks_ties: bool = False

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def natural_key(self) -> str:
        return self.schema.names[-1]

    @property
    def rules(self) -> tuple[Rule, ...]:
        """The rules enforced on load: ``value_rules`` plus a not-null check on the natural key."""
        rules = (not_null(self.natural_key), *self.value_rules)
        return tuple({rule.label: rule for rule in rules}.values())

    def candidates(self, spark: SparkSession, source: Source) -> DataFrame:
        """Return the source rows whose lookups all matched, including duplicates."""
        return (
            self.source_rows(spark, source).where(col("falta").isNull()).drop("falta")
        )

    def condensed(self, candidates: DataFrame) -> DataFrame:
        """Pre-aggregate candidates without changing the resulting members or rejects.

        ``filas`` holds the row count of each group. This reduces a billion headers to their
        distinct values plus the invalid sales that need correcting.
        """
        keep_origin = violates_any(self.rules) | lit(self.origin_breaks_ties)
        rows = candidates.withColumn("origen", when(keep_origin, col("origen")))
        return rows.groupBy(*rows.columns).agg(count("*").alias("filas"))

    def members(self, candidates: DataFrame) -> DataFrame:
        """Return one valid row per natural key, with every column except the surrogate key."""
        valid_rows = candidates.where(~violates_any(self.rules))
        return self.one_per_key(valid_rows).select(*self.schema.names[1:])


def _name_rules(*columns: str) -> tuple[Rule, ...]:
    return tuple(
        rule
        for name in columns
        for rule in (not_null(name), max_length(name, MAX_NAME_LENGTH))
    )


def _select_source_rows(
    rows: DataFrame, origin: Column, *columns: Column | str
) -> DataFrame:
    return rows.select(
        origin.alias("origen"), lit(None).cast(TEXT).alias("falta"), *columns
    )


def _look_up(rows: DataFrame, table: DataFrame, link: str) -> DataFrame:
    """Left join ``table`` on its first column, then drop the join key.

    Unmatched rows get ``link`` in ``falta``, unless an earlier lookup already failed.
    """
    join_key = table.columns[0]
    return (
        rows.join(table.withColumn("_found", lit(True)), join_key, "left")
        .withColumn("falta", coalesce("falta", when(col("_found").isNull(), link)))
        .drop("_found", join_key)
    )


def _look_up_normalized(rows: DataFrame, table: DataFrame, link: str) -> DataFrame:
    """Run ``_look_up`` ignoring case and trailing spaces, using the smallest matching code."""
    join_key = table.columns[0]
    normalized = table.withColumns(
        {"_written": col(join_key), join_key: tidy_code(join_key)}
    )
    deduplicated = first_per_key(normalized, join_key, ["_written"]).drop("_written")
    return _look_up(
        rows.withColumn(join_key, tidy_code(join_key)),
        prepare_for_skew_join(deduplicated),
        link,
    )


def _sale_identifier() -> Column:
    return concat_ws("/", *SALE_KEY)


def _customer_rows(
    spark: SparkSession, source: Source, look_up: Callable = _look_up
) -> DataFrame:
    customers, zones, codes = read_tables(
        spark, source, "cliente", "zona", "multitabla"
    )
    zone_names = zones.select(
        col("zona").alias("idzona"), col("descripcion").alias("zona"), "idciudad"
    )
    return (
        _select_source_rows(
            customers,
            col("cliente"),
            tidy_code("cliente").alias("idcliente"),
            col("nombre").alias("cliente"),
            rating_category("calificacion").alias("categoria"),
            col("zona").alias("idzona"),
            col("tipocliente").alias("idtipo"),
            "fechacarga",
        )
        .transform(look_up, zone_names, "zona")
        .transform(
            look_up, get_code_list(codes, CITIES, "idciudad", "ciudad"), "ciudad"
        )
        .transform(
            look_up,
            get_code_list(codes, CUSTOMER_TYPES, "idtipo", "tipocliente"),
            "tipocliente",
        )
    )


CUSTOMER = Dimension(
    name="dimcliente",
    schema=schema_of(
        keycliente=BIGINT,
        cliente=TEXT,
        tipocliente=TEXT,
        categoria=TEXT,
        zona=TEXT,
        ciudad=TEXT,
        idcliente=TEXT,
    ),
    value_rules=_name_rules("cliente", "tipocliente", "zona", "ciudad"),
    source_rows=_customer_rows,
    one_per_key=lambda rows: first_per_key(
        rows, "idcliente", [descending_time_key("fechacarga"), "origen"]
    ),
    origin_breaks_ties=True,
)

# A streaming load cannot wait for a customer's latest version, so it keeps the first valid one.
CUSTOMER_AS_FIRST_SEEN = replace(
    CUSTOMER,
    one_per_key=lambda rows: first_per_key(rows, "idcliente", ["fechacarga", "origen"]),
)


def _product_rows(
    spark: SparkSession, source: Source, look_up: Callable = _look_up
) -> DataFrame:
    products, brands, codes = read_tables(
        spark, source, "producto", "marca", "multitabla"
    )
    brand_names = brands.select(
        col("marca").alias("idmarca"),
        col("descripcion").alias("marca"),
        col("linea").alias("idlinea"),
        col("proveedor").alias("idproveedor"),
    )
    return (
        _select_source_rows(
            products,
            col("producto"),
            col("producto").alias("idproducto"),
            col("descripcion").alias("producto"),
            col("marca").alias("idmarca"),
        )
        .transform(look_up, brand_names, "marca")
        .transform(
            look_up, get_code_list(codes, PRODUCT_LINES, "idlinea", "linea"), "linea"
        )
        .transform(
            look_up,
            get_code_list(codes, SUPPLIERS, "idproveedor", "proveedor"),
            "proveedor",
        )
    )


PRODUCT = Dimension(
    name="dimproducto",
    schema=schema_of(
        keyproducto=BIGINT,
        marca=TEXT,
        linea=TEXT,
        proveedor=TEXT,
        producto=TEXT,
        idproducto=TEXT,
    ),
    value_rules=_name_rules("producto", "marca", "linea", "proveedor"),
    source_rows=_product_rows,
    one_per_key=lambda rows: deduplicate_strict(rows, "idproducto"),
)


def _seller_rows(
    spark: SparkSession, source: Source, look_up: Callable = _look_up
) -> DataFrame:
    sellers, codes = read_tables(spark, source, "personal", "multitabla")
    return _select_source_rows(
        sellers,
        col("personal"),
        col("personal").alias("idpersonal"),
        col("nombre").alias("sectorista"),
        "idtienda",
    ).transform(look_up, get_code_list(codes, STORES, "idtienda", "sucursal"), "tienda")


ORGANIZATION = Dimension(
    name="dimorganizacion",
    schema=schema_of(
        keyorganizacion=BIGINT, sectorista=TEXT, sucursal=TEXT, idpersonal=TEXT
    ),
    value_rules=_name_rules("sectorista", "sucursal"),
    source_rows=_seller_rows,
    one_per_key=lambda rows: deduplicate_strict(rows, "idpersonal"),
)


def _sale_date_rows(spark: SparkSession, source: Source) -> DataFrame:
    headers = read_table(spark, source, "documento")
    return _select_source_rows(
        headers, _sale_identifier(), to_calendar_date("fecha").alias("idfecha")
    )


def _sale_and_payment_date_rows(spark: SparkSession, source: Source) -> DataFrame:
    paid_installments = read_table(spark, source, "cronograma").where(
        col("fepago").isNotNull()
    )
    payment_dates = paid_installments.select(
        to_calendar_date("fepago").alias("idfecha")
    )
    return _sale_date_rows(spark, source).unionByName(
        payment_dates, allowMissingColumns=True
    )


def build_time_dimension(language: str = "en", *, payments: bool = True) -> Dimension:
    """Build the time dimension from sale and, optionally, payment dates. It may have gaps."""

    def add_date_attributes(rows: DataFrame) -> DataFrame:
        attributes = {
            "anual": year("idfecha"),
            "semestre": semester_label("idfecha"),
            "trimestre": quarter_label("idfecha"),
            "mes": month_name("idfecha", language),
            "diasemana": weekday_name("idfecha", language),
        }
        return rows.select("idfecha").distinct().withColumns(attributes)

    return Dimension(
        name="dimtiempo",
        schema=schema_of(
            keytiempo=BIGINT,
            anual=INT,
            semestre=TEXT,
            trimestre=TEXT,
            mes=TEXT,
            diasemana=TEXT,
            idfecha=DATE,
        ),
        value_rules=(not_null("idfecha"),),
        source_rows=_sale_and_payment_date_rows if payments else _sale_date_rows,
        one_per_key=add_date_attributes,
    )


TIME = build_time_dimension()


def time_dimension_from_view(view: str) -> Dimension:
    """Build the time dimension from a stored view of date attributes, rejecting undated sales."""

    def read_source_rows(spark: SparkSession, source: Source) -> DataFrame:
        undated_sales = _sale_date_rows(spark, source).where(col("idfecha").isNull())
        catalog_entry = spark.catalog.getTable(view)
        dates = Database.named(spark, catalog_entry.namespace[0]).read_view(
            catalog_entry.name
        )
        return dates.unionByName(undated_sales, allowMissingColumns=True)

    return replace(TIME, source_rows=read_source_rows, one_per_key=lambda rows: rows)


def _delay_rows(spark: SparkSession, source: Source) -> DataFrame:
    headers = read_table(spark, source, "documento")
    return _select_source_rows(
        headers, _sale_identifier(), delivery_delay().alias("idplazo")
    )


def _grade_delays(rows: DataFrame) -> DataFrame:
    attributes = {"plazo": col("idplazo"), "tipoplazo": delivery_grade("idplazo")}
    return rows.select("idplazo").distinct().withColumns(attributes)


EFFICIENCY = Dimension(
    name="dimeficiencia",
    schema=schema_of(keyeficiencia=BIGINT, tipoplazo=TEXT, plazo=INT, idplazo=INT),
    value_rules=(not_null("idplazo"),),
    source_rows=_delay_rows,
    one_per_key=_grade_delays,
)


def _score_rows(spark: SparkSession, source: Source) -> DataFrame:
    headers = read_table(spark, source, "documento")
    score = col("satisfaccion")
    # Unanswered surveys are common and need no correction, so count them without a sale identifier.
    return _select_source_rows(
        headers, when(score.isNotNull(), _sale_identifier()), score.alias("idvalor")
    )


def _classify_scores(rows: DataFrame) -> DataFrame:
    attributes = {"valor": col("idvalor"), "nps": promoter_class("idvalor")}
    return rows.select("idvalor").distinct().withColumns(attributes)


SATISFACTION = Dimension(
    name="dimsatisfaccion",
    schema=schema_of(
        keysatisfaccion=BIGINT, nps=TEXT, valor=SMALLINT, idvalor=SMALLINT
    ),
    value_rules=(not_null("idvalor"), in_range("idvalor", 0, MAX_STORED_SCORE)),
    source_rows=_score_rows,
    one_per_key=_classify_scores,
)

DIMENSIONS = (CUSTOMER, PRODUCT, ORGANIZATION, TIME, EFFICIENCY, SATISFACTION)


def with_normalized_lookups(dimension: Dimension) -> Dimension:
    """Return the dimension with lookups that match codes as a case-insensitive database would."""
    if dimension.name not in (CUSTOMER.name, PRODUCT.name, ORGANIZATION.name):
        return dimension
    return replace(
        dimension,
        source_rows=partial(dimension.source_rows, look_up=_look_up_normalized),
    )
