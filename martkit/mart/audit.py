"""Data quality audits for the mart: rejected rows, failed lookups and integrity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    when,
)

from martkit.functions.money import sum_or_zero
from martkit.mart.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    ORGANIZATION,
    PRODUCT,
    Dimension,
)
from martkit.mart.facts import fact_table, open_star
from martkit.mart.store import Mart
from martkit.operators.constraints import (
    violates_any,
    count_duplicates,
    count_violations,
)
from martkit.operators.grouping import union_all
from martkit.sources.inputs import Source


def check_mart_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count the source rows that would violate each mart constraint, before loading.

    Only customers can violate ``unique``: the other natural keys are unique in their source or
    deduplicated by construction.
    """
    violation_counts = [
        _with_dimension_name(
            dim, count_violations(dim.candidates(spark, source), dim.value_rules)
        )
        for dim in DIMENSIONS
    ]
    duplicate_counts = count_duplicates(
        CUSTOMER.candidates(spark, source), CUSTOMER.natural_key
    )
    return union_all(
        [*violation_counts, _with_dimension_name(CUSTOMER, duplicate_counts)]
    )


def members_lost_in_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """List the customers, products and sellers that loads skip, with the first failed lookup."""
    source_rows = union_all(
        _with_dimension_name(
            dimension, dimension.source_rows(spark, source).select("origen", "falta")
        )
        for dimension in (CUSTOMER, PRODUCT, ORGANIZATION)
    )
    return (
        source_rows.where(col("falta").isNotNull())
        .groupBy("dimension", col("origen").alias("codigo"), "falta")
        .agg(count("*").alias("filas"))
    )


def rejected_dimension_rows(
    spark: SparkSession, source: Source, *, location: str | None = None
) -> DataFrame:
    """Load the dimensions and list the rejected source rows that need correcting.

    ``origen`` is the row's code, or a sale's number and type; it is null for unanswered surveys,
    which are only counted. ``reglas`` lists each violated rule as ``column:rule``.
    """
    mart = Mart(spark, location)
    mart.load_all(source)
    rejects = union_all(
        _with_dimension_name(dimension, mart.rejects(dimension).read())
        for dimension in DIMENSIONS
    )
    return rejects.groupBy("dimension", "origen", "reglas").agg(
        F.sum("filas").alias("filas")
    )


def reconcile_mart(
    spark: SparkSession, source: Source, *, location: str | None = None
) -> DataFrame:
    """Validate a stored mart's keys and report the unmatched sales for each dimension.

    An existing mart is not modified. If none exists, one is built from ``source``.
    """
    return check_stored_mart(open_star(spark, source, location))


def check_stored_mart(mart: Mart) -> DataFrame:
    """Check, per dimension, the integrity constraints that Parquet cannot enforce.

    ``miembros`` is the member count. ``claves_repetidas`` counts duplicate or null surrogate keys,
    ``ids_repetidos`` duplicate or null natural keys, and ``invalidos`` members that violate a
    rule. ``hechos_huerfanos`` counts orphaned facts, whose foreign key is not in the dimension.
    All four are 0 in a valid mart. ``hechos_sin_miembro`` and ``venta_sin_miembro`` are the count
    and sales amount of facts with a null foreign key, which reports by this dimension omit.
    """
    dimension_tables = [(dim, mart.table(dim).read()) for dim in DIMENSIONS]
    member_checks = union_all(
        _with_dimension_name(dim, _check_members(dim, df))
        for dim, df in dimension_tables
    )
    dimension_keys = union_all(
        _with_dimension_name(dim, df.select(col(dim.key).alias("key")))
        for dim, df in dimension_tables
    )
    fact_checks = _check_facts(fact_table(mart).read(), dimension_keys)
    all_checks = member_checks.unionByName(fact_checks, allowMissingColumns=True)
    metrics = [
        sum_or_zero(name).alias(name)
        for name in all_checks.columns
        if name != "dimension"
    ]
    return all_checks.groupBy("dimension").agg(*metrics)


def _check_members(dimension: Dimension, members: DataFrame) -> DataFrame:
    row_count = count("*")
    return members.agg(
        row_count.alias("miembros"),
        (row_count - count_distinct(dimension.key)).alias("claves_repetidas"),
        (row_count - count_distinct(dimension.natural_key)).alias("ids_repetidos"),
        count_if(violates_any(dimension.rules)).alias("invalidos"),
    )


def _check_facts(facts: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Aggregate facts by each of the six foreign keys in one scan, and keep the unmatched keys."""
    foreign_key = col("key")
    return (
        facts.select(posexplode(array(*(dim.key for dim in DIMENSIONS))), "monto")
        .groupBy("pos", col("col").alias("key"))
        .agg(count("*").alias("facts"), F.sum("monto").alias("amount"))
        .withColumn("dimension", lit([dim.name for dim in DIMENSIONS])[col("pos")])
        # Avoid an anti join: Spark would push it below the aggregation, onto six rows per fact.
        .join(
            dimension_keys.withColumn("stored", lit(True)), ["dimension", "key"], "left"
        )
        .where(col("stored").isNull())
        .select(
            "dimension",
            when(foreign_key.isNotNull(), col("facts")).alias("hechos_huerfanos"),
            when(foreign_key.isNull(), col("facts")).alias("hechos_sin_miembro"),
            when(foreign_key.isNull(), col("amount")).alias("venta_sin_miembro"),
        )
    )


def _with_dimension_name(dimension: Dimension, df: DataFrame) -> DataFrame:
    return df.select(lit(dimension.name).alias("dimension"), "*")
