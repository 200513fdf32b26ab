"""Customer reports. The customer table is versioned, with a new row for every change."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    year,
    zeroifnull,
)

from martkit.functions.dates import to_calendar_date, days_between, start_of_day
from martkit.functions.grades import rating_category
from martkit.functions.text import comparable_text, tidy_code
from martkit.operators.components import connected_components
from martkit.operators.edit_distance import fuzzy_join, fuzzy_self_join
from martkit.operators.grouping import prepare_for_skew_join
from martkit.operators.intervals import Period, overlap_join
from martkit.operators.ordered import OrderedGroups, count_before, max_before, min_after
from martkit.plans.common import (
    deduplicate_headers,
    get_latest_customers,
    has_credit_balance,
    aggregate_sale_totals,
)
from martkit.sources.inputs import Source, read_table, read_tables
from martkit.sources.schemas import SALE_KEY
from martkit.sources.scratch import materialize


def distinct_credit_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest record of each credit customer with a balance due and any purchases."""
    customers, headers = read_tables(spark, source, "cliente", "documento")
    purchases = (
        deduplicate_headers(headers, "cliente", "fecha")
        .groupBy("cliente")
        .agg(count("*").alias("documentos"), F.max("fecha").alias("ultima_compra"))
    )
    latest = get_latest_customers(
        customers, "nombre", "saldo", "calificacion", "credito"
    )
    return latest.where(has_credit_balance()).drop("credito").join(purchases, "cliente")


def customer_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the SCD Type 2 history of customer category and zone, which the dimension overwrites.

    Consecutive versions with the same category and zone are merged into one period, valid from
    ``desde`` until the next period's start, ``hasta``. Codes are compared ignoring case and
    trailing spaces. Ties on the load timestamp are broken by the smallest raw code.
    """
    state = struct(rating_category("calificacion").alias("categoria"), "zona")
    versions = (
        read_table(spark, source, "cliente")
        .groupBy(
            tidy_code("cliente").alias("idcliente"), col("fechacarga").alias("desde")
        )
        .agg(min_by(state, "cliente").alias("state"))
    )
    return (
        OrderedGroups.of(versions, ["idcliente"], ["desde"])
        .with_running(previous=max_before(struct("desde", "state")))
        .where(~col("state").eqNullSafe(col("previous.state")))
        .with_running(earlier_periods=count_before(), hasta=min_after("desde"))
        .rows.select(
            "idcliente",
            (col("earlier_periods") + 1).cast("int").alias("periodo"),
            "state.*",
            "desde",
            "hasta",
        )
    )


def customer_states_during_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """List every zone and category that a customer had between a sale and its delivery.

    Returns one row per delivered sale and overlapping ``customer_history`` period, with the overlap
    in days as ``dias``. The day of a change counts toward both periods. A sale with multiple rows
    may have been shipped to an outdated address.
    """
    headers = read_table(spark, source, "documento").where(
        col("fechaentrega").isNotNull()
    )
    customer_id = tidy_code("cliente").alias("idcliente")
    sales = deduplicate_headers(headers, customer_id, "fecha", "fechaentrega")
    sales = sales.withColumns(
        {name: to_calendar_date(name) for name in ("fecha", "fechaentrega")}
    )
    history = materialize(customer_history(spark, source))
    delivery_period = Period("fecha", "fechaentrega")
    validity_period = Period("desde", "hasta")
    overlap_days = (
        days_between(greatest("fecha", "desde"), least("fechaentrega", "hasta")) + 1
    )
    return overlap_join(
        sales, delivery_period, history, validity_period, ["idcliente"]
    ).select(
        *SALE_KEY,
        "idcliente",
        "periodo",
        "categoria",
        "zona",
        overlap_days.alias("dias")
    )


def sales_by_category_at_sale_time(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate yearly sales by the customer's city and category as of each sale.

    Excludes sales that precede the customer's first version or match a version without a city.
    The as-of join is implemented by unioning sales and versions into one timeline per customer, so
    the cost scales with the sum of their row counts rather than the product.
    """
    headers, lines, customers, zones = read_tables(
        spark, source, "documento", "detadoc", "cliente", "zona"
    )
    category = rating_category("calificacion").alias("categoria")
    versions = (
        customers.join(zones, "zona", "left")
        .select(
            "cliente",
            col("fechacarga").alias("fecha"),
            struct("fechacarga", "idciudad", category).alias("version"),
        )
        .distinct()
    )
    sales = aggregate_sale_totals(
        headers.where(col("cliente").isNotNull()), lines, "cliente", "fecha"
    )
    # Version rows have a null `sale` and sort first, so they apply to sales at the same timestamp.
    timeline = versions.unionByName(
        sales.select("cliente", "fecha", F.hash(*SALE_KEY).alias("sale"), "venta"),
        allowMissingColumns=True,
    )
    return (
        OrderedGroups.of(timeline, ["cliente"], ["fecha", "sale"])
        .with_running(in_force=max_before("version"))
        .rows.where(col("sale").isNotNull() & col("in_force.idciudad").isNotNull())
        .groupBy(
            year("fecha").alias("anual"), "in_force.idciudad", "in_force.categoria"
        )
        .agg(count_distinct("cliente").alias("clientes"), F.sum("venta").alias("venta"))
    )


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customer codes that are transitively connected by a shared tax id or name.

    ``grupo`` is the smallest code in the connected component and ``miembros`` is its size. Codes
    that share a value are linked to the smallest of them rather than pairwise, so a value shared
    by n codes produces only n edges.
    """
    customers = read_table(spark, source, "cliente").withColumn(
        "idcliente", tidy_code("cliente")
    )
    match_values = array(comparable_text("ruc"), comparable_text("nombre"))
    match_keys = customers.select(
        "idcliente", posexplode(match_values).alias("kind", "value")
    ).where(col("value").isNotNull())
    shared_keys = (
        match_keys.groupBy("kind", "value")
        .agg(F.min("idcliente").alias("first"), F.max("idcliente").alias("last"))
        .where(col("first") != col("last"))
    )
    edges = match_keys.join(prepare_for_skew_join(shared_keys), ["kind", "value"])
    components = connected_components(edges, "idcliente", "first").toDF(
        "idcliente", "grupo"
    )
    duplicate_counts = components.groupBy("grupo").agg(count("*").alias("others"))
    return (
        customers.select("idcliente")
        .distinct()
        .join(components, "idcliente", "left")
        .withColumn("grupo", coalesce("grupo", "idcliente"))
        .join(prepare_for_skew_join(duplicate_counts), "grupo", "left")
        .select("idcliente", "grupo", (zeroifnull("others") + 1).alias("miembros"))
    )


def match_misspelt_customers(
    spark: SparkSession, source: Source, *, max_distance: int = 2
) -> DataFrame:
    """Find pairs of customers whose names are within ``max_distance`` edits of each other.

    ``distancia`` is the minimum Levenshtein distance between any two of their names, ignoring case
    and leading or trailing spaces. ``mismo_ruc`` indicates whether they ever shared a tax id.
    ``idcliente`` is the smaller code of the pair. Each distinct name is matched only once,
    regardless of how many customers share it.
    """
    customers = read_table(spark, source, "cliente")

    def get_customer_values(column: str) -> DataFrame:
        normalized = customers.select(tidy_code("cliente"), comparable_text(column))
        return normalized.toDF("code", column).dropna().distinct()

    def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
        return prepare_for_skew_join(
            df.groupBy(column).count().where("count > 1").select(column)
        )

    names = materialize(get_customer_values("nombre"))
    tax_ids = get_customer_values("ruc")
    exact_matches = find_duplicate_values(names, "nombre").select(
        "nombre", "nombre", lit(0)
    )
    pair_key = ["idcliente", "otro_idcliente"]
    pairs = (
        fuzzy_self_join(names, "nombre", max_distance)
        .union(exact_matches)
        .join(names.toDF("code", "one"), "one")
        .join(names.toDF("other_code", "other"), "other")
        .where(col("code") != col("other_code"))
        .groupBy(least("code", "other_code"), greatest("code", "other_code"))
        .agg(F.min("distance"))
        .toDF(*pair_key, "distancia")
    )
    tax_ids = tax_ids.join(find_duplicate_values(tax_ids, "ruc"), "ruc").select(
        "code", "ruc"
    )
    other_tax_ids = tax_ids.select(
        col("code").alias(pair_key[1]), "ruc", lit(True).alias("both")
    )
    return (
        pairs.join(tax_ids.toDF(pair_key[0], "ruc"), pair_key[0], "left")
        .join(other_tax_ids, [pair_key[1], "ruc"], "left")
        .groupBy(*pair_key, "distancia")
        .agg((count("both") > 0).alias("mismo_ruc"))
    )


def match_new_customers(
    spark: SparkSession,
    source: Source,
    *,
    since: date = date(2009, 1, 1),
    max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each new customer to the existing customer with the most similar name.

    A customer is new if their first version was loaded on or after ``since``. Names are compared as
    in ``match_misspelt_customers``. ``idcliente_conocido`` is the existing customer with the lowest
    ``distancia``, with ties broken by the smallest code; both are null if there is no match within
    ``max_distance``. Each existing name is reduced to its smallest code, which avoids a
    many-to-many join between customers with the same name.
    """
    versions = (
        read_table(spark, source, "cliente")
        .select(
            tidy_code("cliente").alias("idcliente"),
            comparable_text("nombre").alias("name"),
            (col("fechacarga") >= start_of_day(since)).alias("is_new"),
        )
        .dropna(subset="idcliente")
    )
    customers = materialize(
        versions.groupBy("idcliente").agg(bool_and("is_new").alias("is_new"))
    )
    names = materialize(
        versions.drop("is_new").dropna().distinct().join(customers, "idcliente")
    )
    new_names = names.where("is_new")
    existing_names = (
        names.where("NOT is_new").groupBy("name").agg(F.min("idcliente").alias("code"))
    )
    name_matches = (
        fuzzy_join(new_names, existing_names, "name", max_distance)
        .join(prepare_for_skew_join(existing_names).toDF("other", "code"), "other")
        .groupBy(col("one").alias("name"))
        .agg(F.min(struct("distance", "code")).alias("match"))
    )
    best_matches = (
        new_names.join(prepare_for_skew_join(name_matches), "name")
        .groupBy("idcliente")
        .agg(F.min("match"))
    )
    return (
        customers.where("is_new")
        .join(best_matches.toDF("idcliente", "match"), "idcliente", "left")
        .select(
            "idcliente",
            col("match.code").alias("idcliente_conocido"),
            col("match.distance").alias("distancia"),
        )
    )
