"""A summary table for exact distinct buyer counts over any brands, cities and quarters.

Distinct counts are not additive, but sets can be unioned. Buyers get sequential IDs, ordered by
city, and each (brand, city, quarter) cell stores its buyers as a sparse bitmap: one row per
non-zero 64-bit word. A cell with three buyers therefore takes at most three rows, one with millions
is spread across tasks, and a union is a plain ``bit_or`` with partial aggregation before the
shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    explode,
    lit,
    substring_index,
    when,
    zeroifnull,
)

from martkit.functions.bits import bitmap_bit_mask, bitmap_word_index
from martkit.functions.dates import start_of_day, quarter_label
from martkit.functions.money import sum_or_zero
from martkit.operators.merge import next_surrogate_key
from martkit.operators.ordered import number_rows
from martkit.operators.sale_lookup import (
    WantedSales,
    should_use_lookup,
    sort_partitions_by_sale,
    lookup_batch_sales,
)
from martkit.plans.common import (
    join_product_brand,
    filter_dated_headers,
    deduplicate_headers,
    get_latest_customers,
)
from martkit.sizing import bounded_tasks, broadcast_if_small
from martkit.sources.inputs import Source, read_table, read_tables
from martkit.sources.schemas import BIGINT, SALE_KEY, TEXT, schema_of
from martkit.sources.scratch import materialize, scratch_scope
from martkit.sources.tables import Database

CELL_KEYS = ["marca", "idciudad", "trimestre"]

_INPUT_TABLES = ("documento", "detadoc", "producto", "cliente", "zona")
_CELL_COLUMNS = dict.fromkeys(CELL_KEYS, TEXT)
_SALE_COLUMNS = dict.fromkeys(SALE_KEY, TEXT)

# Expanding all rollup levels makes a task hold several rows per stored bitmap word.
_WORDS_PER_TASK = 200_000


class BuyersCube:
    """Manages the bitmap summary table, the buyer ID mapping and the record of counted sales."""

    def __init__(self, database: Database):
        self._spark = database.spark
        self.summary = database.table(
            "cubo_compradores",
            schema_of(**_CELL_COLUMNS, palabra=BIGINT, bits=BIGINT, lineas=BIGINT),
        )
        self._buyers = database.table(
            "cubo_clientes", schema_of(numero=BIGINT, cliente=TEXT)
        )
        self._counted = database.table(
            "cubo_ventas", schema_of(**_SALE_COLUMNS, carga=BIGINT)
        )
        self._pending = database.table(
            "cubo_pendiente",
            schema_of(
                **_SALE_COLUMNS,
                **_CELL_COLUMNS,
                numero=BIGINT,
                lineas=BIGINT,
                carga=BIGINT,
            ),
        )

    def add(self, source: Source) -> None:
        """Incrementally load the sales not yet counted, without rewriting the summary.

        A sale is counted once it has a dated header, a customer with a city and a line with a
        brand, using its lines and city as of that load. Sales are deduplicated by key, so batches
        may overlap or be replayed. An interrupted load is completed by the next one.
        """
        self._apply_pending()
        headers, lines, products, customers, zones = read_tables(
            self._spark, source, *_INPUT_TABLES
        )
        customer_zones = get_latest_customers(customers, "zona").join(zones, "zona")
        customer_cities = customer_zones.select("cliente", "idciudad").dropna()
        quarter = quarter_label("fecha").alias("trimestre")
        sales = deduplicate_headers(filter_dated_headers(headers), "cliente", quarter)
        with scratch_scope(), bounded_tasks(lines):
            counted_sales = self._counted.read()
            if should_use_lookup(headers, counted_sales):
                counted_sales = lookup_batch_sales(headers, self._counted)
            sales = materialize(
                sales.join(counted_sales, SALE_KEY, "left_anti").join(
                    customer_cities, "cliente"
                )
            )
            batch_buyers = sales.select("cliente", "idciudad").distinct()
            self._number(batch_buyers.join(self._buyers.read(), "cliente", "left_anti"))
            product_brands = broadcast_if_small(
                products.select("producto", "marca"), products.count()
            )
            sales_with_buyer_id = sales.join(self._buyers.read(), "cliente").drop(
                "cliente"
            )
            self._pending.replace(
                join_product_brand(WantedSales.of(sales).near(lines), product_brands)
                .select(*SALE_KEY, "marca", lit(1).cast("bigint").alias("lineas"))
                .join(sales_with_buyer_id.hint("shuffle_hash"), SALE_KEY)
                .withColumn("carga", lit(next_surrogate_key(self._counted, "carga")))
            )
            self._apply_pending()

    def compact(self) -> None:
        """Merge the bitmap words that separate loads appended for the same cell."""
        self.summary.compact(
            _union_bitmaps(self.summary.read(), CELL_KEYS).sortWithinPartitions(
                *CELL_KEYS
            )
        )

    def buyers(
        self,
        *,
        brands: Sequence[str] | None = None,
        cities: Sequence[str] | None = None,
        quarters: Sequence[str] | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Count distinct buyers (``clientes``) and lines (``lineas``) matching the filters.

        A filter of ``None`` matches everything. Quarters are labels like ``2006-T1``. Returns a
        single row, or one row per group if ``by`` names any of the ``CELL_KEYS`` columns.
        """
        bitmaps = self.summary.read()
        for column, values in zip(CELL_KEYS, (brands, cities, quarters)):
            bitmaps = (
                bitmaps
                if values is None
                else bitmaps.where(col(column).isin(list(values)))
            )
        return _counts(_union_bitmaps(bitmaps, by), by)

    def all_levels(self) -> DataFrame:
        """Count buyers and lines at every rollup level of ``marca``, ``idciudad`` and ``periodo``.

        A null brand or city means all of them; ``periodo`` is a quarter, a year or ``TOTAL``.
        Levels are expanded one column at a time, so each step starts from pre-aggregated bitmaps.
        Only words with the same index are merged, so one shuffle serves all steps. A word whose
        buyers are all in one city needs no cross-city union: its count for that city is reused in
        the all-cities total.
        """
        periods = array(
            "trimestre", substring_index("trimestre", "-T", 1), lit("TOTAL")
        )
        city = col("idciudad")
        word_window = Window.partitionBy("palabra")
        is_multi_city = col("shared")
        group_keys = [*CELL_KEYS, "shared"]

        def explode_city_levels(include_total: Column) -> Column:
            return explode(
                when(include_total, array(city, lit(None))).otherwise(array(city))
            )

        bitmaps = self.summary.read()
        num_partitions = max(
            bitmaps.count() // _WORDS_PER_TASK,
            self._spark.sparkContext.defaultParallelism,
        )
        bitmaps = (
            bitmaps.repartition(num_partitions, "palabra")
            .withColumn(
                "shared", F.min(city).over(word_window) != F.max(city).over(word_window)
            )
            .withColumn("idciudad", explode_city_levels(is_multi_city))
        )
        for column, levels in ("marca", array("marca", lit(None))), (
            "trimestre",
            periods,
        ):
            bitmaps = _union_bitmaps(
                bitmaps.withColumn(column, explode(levels)), group_keys
            )
        return (
            _counts(bitmaps, group_keys)
            .withColumn("idciudad", explode_city_levels(~is_multi_city))
            .groupBy("marca", "idciudad", col("trimestre").alias("periodo"))
            .agg(*(sum_or_zero(name).alias(name) for name in ("clientes", "lineas")))
        )

    def retention(self, by: Sequence[str] = ()) -> DataFrame:
        """Segment each quarter's ``clientes`` by purchase history, overall or ``by`` brand or city.

        Within each group, ``nuevos`` never bought before, ``retenidos`` bought in the previous
        quarter, and ``recuperados`` bought only before that. The segments are bitmap differences
        and intersections computed per word, so a window partition has at most one row per quarter.
        """
        year, quarter = (
            substring_index("trimestre", "-T", side).cast("int") for side in (1, -1)
        )
        quarter_window = Window.partitionBy(*by, "palabra").orderBy(4 * year + quarter)
        prev_quarter_bits, all_prior_bits = (
            zeroifnull(
                bit_or("bits").over(quarter_window.rangeBetween(frame_start, -1))
            )
            for frame_start in (-1, Window.unboundedPreceding)
        )
        bits = col("bits")
        returning = col("bits").bitwiseAND(col("ever"))
        retained = bits.bitwiseAND(col("last"))
        segments = {
            "clientes": bits,
            "nuevos": bits.bitwiseXOR(returning),
            "retenidos": retained,
            "recuperados": returning.bitwiseXOR(retained),
        }
        return (
            _union_bitmaps(self.summary.read(), [*by, "trimestre"])
            .withColumns({"last": prev_quarter_bits, "ever": all_prior_bits})
            .groupBy(*by, "trimestre")
            .agg(
                *(
                    F.sum(bit_count(bitmap)).alias(name)
                    for name, bitmap in segments.items()
                )
            )
        )

    def _number(self, new_buyers: DataFrame) -> None:
        """Assign sequential IDs to new buyers, ordered by city to keep each city's bitmap dense."""
        start = next_surrogate_key(self._buyers, "numero")
        numbered = number_rows(new_buyers, "numero", ["idciudad", "cliente"], start)
        if numbered.size:
            self._buyers.append(numbered.rows.drop("idciudad"))

    def _apply_pending(self) -> None:
        """Append staged sales to the summary and counted-sales tables; both writes are idempotent."""
        pending = self._pending.read()
        if first_row := pending.first():
            tag = f"carga_{first_row['carga']}"
            bitmaps = pending.withColumns(
                {
                    "palabra": bitmap_word_index("numero"),
                    "bits": bitmap_bit_mask("numero"),
                }
            )
            self.summary.append(
                _union_bitmaps(bitmaps, CELL_KEYS).sortWithinPartitions(*CELL_KEYS),
                tag=tag,
            )
            self._counted.append(
                sort_partitions_by_sale(pending.select(*SALE_KEY, "carga").distinct()),
                tag=tag,
            )
        self._pending.truncate()
        self._pending.expire()


def load_buyers_cube(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    cutoff: date = date(2009, 1, 1),
) -> DataFrame:
    """Load the cube and count distinct buyers for every combination of brand, city and period.

    Headers ingested before ``cutoff`` are loaded first, and the rest are merged in incrementally.
    Returns ``BuyersCube.all_levels``, which reads only the stored summary.
    """
    cube = BuyersCube(Database.open(spark, location, "mart"))
    tables = {name: read_table(spark, source, name) for name in _INPUT_TABLES}
    is_before_cutoff = (col("fechacarga") < start_of_day(cutoff)).eqNullSafe(True)
    for batch_filter in is_before_cutoff, ~is_before_cutoff:
        cube.add({**tables, "documento": tables["documento"].where(batch_filter)})
    cube.compact()
    return cube.all_levels()


def buyer_retention(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    by: Sequence[str] = ("marca",),
) -> DataFrame:
    """Return exact quarterly counts of new, retained and reactivated buyers, by brand by default.

    Loads any sales missing from the stored summary, then returns ``BuyersCube.retention``.
    """
    cube = BuyersCube(Database.open(spark, location, "mart"))
    cube.add(source)
    return cube.retention(by)


def count_buyers(
    spark: SparkSession,
    location: str,
    *,
    brands: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
    quarters: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count distinct buyers for the given brands, cities and quarters from a stored summary."""
    cube = BuyersCube(Database(spark, location))
    return cube.buyers(brands=brands, cities=cities, quarters=quarters, by=by)


def _union_bitmaps(bitmaps: DataFrame, by: Sequence[str]) -> DataFrame:
    aggregations = bit_or("bits").alias("bits"), F.sum("lineas").alias("lineas")
    return bitmaps.groupBy(*by, "palabra").agg(*aggregations)


def _counts(merged_bitmaps: DataFrame, by: Sequence[str]) -> DataFrame:
    buyer_count = sum_or_zero(bit_count("bits"))
    line_count = sum_or_zero("lineas")
    return merged_bitmaps.groupBy(*by).agg(
        buyer_count.alias("clientes"), line_count.alias("lineas")
    )
