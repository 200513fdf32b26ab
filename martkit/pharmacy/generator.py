"""Build a DataFrame plan for each synthetic pharmacy table. This module does not write tables.

Every value is derived from the seed and the row id on the executors, and parent rows are sampled
with a join, so no table has to fit in a single process.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    floor,
    format_string,
    get,
    lit,
    posexplode,
    sort_array,
    when,
    zeroifnull,
)

from martkit.functions.dates import add_years
from martkit.functions.draws import SeededRandom
from martkit.functions.money import to_cents
from martkit.functions.text import first_word
from martkit.operators.alias import AliasTable
from martkit.operators.ordered import top_n_rows, number_rows
from martkit.operators.sampling import (
    Pool,
    sample_distinct_pairs,
    sample_and_deduplicate_pairs,
    numbered_range,
)
from martkit.pharmacy import vocabulary as words
from martkit.pharmacy.names import company_name, delivery_note, person_name
from martkit.pharmacy.schemas import SCHEMAS, id_column
from martkit.plans.common import filter_received_orders

DEFAULT_SEED = 42
DEFAULT_AS_OF = date(2025, 1, 1)


@dataclass(frozen=True)
class PharmacyGenerator:
    """Generates synthetic tables from a seed, with dates relative to ``as_of``.

    Ids start at 1. Values are sampled independently and uniformly unless the vocabulary defines
    weights. A table with no eligible parent rows is empty. Set ``numbered_parents`` only when all
    parents are complete generated tables; it skips checking and sorting their ids.
    """

    spark: SparkSession
    seed: int = DEFAULT_SEED
    as_of: date = DEFAULT_AS_OF
    numbered_parents: bool = False

    def organizations(self, n: int) -> DataFrame:
        """Generate hospital units that hold stock, each with a site and an area."""
        table = self._table("organizaciones")
        return table.fill(
            table.ids(n),
            nombre=concat(lit("Hospital "), company_name(table.draws)),
            sede=table.draws.choice("site", words.SITES),
            area=table.draws.choice("area", words.AREAS),
        )

    def patients(self, n: int) -> DataFrame:
        """Generate patients aged 0 to 90, with names that match their gender."""
        table = self._table("pacientes")
        gender = table.draws.weighted_choice("gender", words.PATIENT_GENDERS)
        min_birth_date = self._years_on(-91) + timedelta(days=1)
        return table.fill(
            table.ids(n),
            nombre=person_name(table.draws, gender),
            fecha_nacimiento=table.draws.day("birth", min_birth_date, self.as_of),
            genero=gender,
            tipo_seguro=table.draws.choice("insurance", words.INSURANCE_TYPES),
        )

    def staff(self, n: int) -> DataFrame:
        """Generate hospital staff. Only doctors can have a specialty, with 80% probability."""
        table = self._table("personal")
        rng = table.draws
        role = rng.choice("role", words.ROLES)
        gender = rng.choice("gender", words.GENDERS)
        is_specialist = (role == words.DOCTOR) & rng.chance("specialist", 0.8)
        return table.fill(
            table.ids(n),
            nombre_completo=person_name(rng, gender),
            cargo=role,
            turno=rng.choice("shift", words.SHIFTS),
            genero=gender,
            especialidad=when(
                is_specialist, rng.choice("specialty", words.SPECIALTIES)
            ),
            estado=rng.weighted_choice("state", words.STAFF_STATES),
        )

    def medicines(self, n: int) -> DataFrame:
        """Generate a catalog of medicines, each priced at 1.2 to 2.5 times its cost."""
        table = self._table("medicamentos")
        rng = table.draws
        generic_name = rng.choice("generic", words.GENERIC_NAMES)
        manufacturer = first_word(company_name(rng))
        cost = rng.decimal("cost", "0.50", "100.00", places=2)
        return table.fill(
            table.ids(n),
            nombre_generico=format_string(
                "%s %dmg", generic_name, rng.integer("dose", 100, 1000)
            ),
            nombre_comercial=format_string(
                "%s %d", manufacturer, rng.integer("series", 100, 500)
            ),
            tipo=rng.choice("type", words.MEDICINE_TYPES),
            unidad_manejo=rng.choice("unit", words.UNITS),
            prioridad=rng.choice("priority", words.PRIORITIES),
            costo_unitario_ultima_compra=cost,
            precio_unitario_venta=to_cents(
                cost * rng.decimal("markup", "1.2", "2.5", places=6)
            ),
        )

    def purchase_orders(self, staff: DataFrame, n: int) -> DataFrame:
        """Generate two years of orders placed by pharmacists and administrators, active or not."""
        table = self._table("ordenes_compra")
        rng = table.draws
        buyer_pool = _build_staff_pool(staff, words.PHARMACIST, words.ADMINISTRATOR)
        issue_date = rng.day("issued", self._years_on(-2), self.as_of)
        return table.fill(
            table.with_parents(table.ids(n), buyer_pool),
            fecha_emision=issue_date,
            fecha_entrega_esperada=date_add(
                issue_date, rng.integer("lead", 1, 15).cast("int")
            ),
            costo_total_estimado=rng.decimal("estimate", "1000", "50000", places=2),
            estado=rng.choice("state", words.ORDER_STATES),
        )

    def order_lines(
        self,
        orders: DataFrame,
        medicines: DataFrame,
        n: int,
        *,
        weight: str | None = None,
    ) -> DataFrame:
        """Generate order lines priced within 10% of the medicine's last purchase cost.

        Subtotals use the unrounded cost. If ``weight`` is set, medicines are sampled in proportion
        to the positive values of that column.
        """
        table = self._table("detalle_ordenes_compra")
        catalog = self._catalog(medicines, weight, "costo_unitario_ultima_compra")
        quantity = table.draws.integer("quantity", 10, 500).cast("int")
        cost_factor = table.draws.decimal("factor", "0.9", "1.1", places=6)
        cost = col("costo_unitario_ultima_compra") * cost_factor
        return table.fill(
            table.with_parents(table.ids(n), self._pool(orders, "orden_id"), catalog),
            cantidad_solicitada=quantity,
            costo_unitario_compra=to_cents(cost),
            subtotal=to_cents(quantity * cost),
        )

    def receipts(self, orders: DataFrame, staff: DataFrame, max_rows: int) -> DataFrame:
        """Generate one receipt per received order, lowest order id first.

        Each receipt is assigned to a pharmacist and dated within the past year.
        """
        table = self._table("recepciones")
        rng = table.draws
        df = top_n_rows(
            filter_received_orders(orders).select("orden_id"),
            table.id,
            ["orden_id"],
            max_rows,
        )
        series = rng.integer("series", 1000, 9999)
        number = _random_six_digits(rng, "number")
        return table.fill(
            table.with_parents(df, _build_staff_pool(staff, words.PHARMACIST)),
            fecha_recepcion=self._time_last_year(rng, "received"),
            guia_remision_proveedor=format_string("GR-%d-%d", series, number),
            observaciones=when(rng.chance("has note", 0.3), delivery_note(rng)),
        )

    def receipt_lines(
        self, receipts: DataFrame, order_lines: DataFrame, max_rows: int
    ) -> DataFrame:
        """Generate receipt lines for 80% to 100% of an ordered quantity, expiring within two years.

        The row count equals the number of positive-quantity lines in the receipts' orders, capped
        at ``max_rows``. Sampling is with replacement, so an order line may repeat or be absent.
        """
        table = self._table("detalle_recepciones")
        ordered_quantity = col("cantidad_solicitada")
        eligible_lines = (
            order_lines.where(ordered_quantity > 0)
            .join(receipts, "orden_id")
            .select(
                "recepcion_id", "detalle_orden_id", "medicamento_id", ordered_quantity
            )
        )
        pool = Pool.numbered(eligible_lines, "detalle_orden_id")
        min_quantity = floor(ordered_quantity * Decimal("0.8"))
        return table.fill(
            table.with_parents(table.ids(min(max_rows, pool.size)), pool),
            cantidad_recibida=table.draws.integer(
                "quantity", min_quantity, ordered_quantity
            ),
            codigo_lote=concat(
                lit("LOTE-"), _random_six_digits(table.draws, "code").cast("string")
            ),
            fecha_vencimiento=table.draws.day("expiry", self.as_of, self._years_on(2)),
        )

    def lots(self, receipt_lines: DataFrame, max_rows: int) -> DataFrame:
        """Generate one lot per receipt line, lowest id first. Status is independent of expiry."""
        table = self._table("lotes")
        line_id = col("detalle_recepcion_id")
        if self.numbered_parents:
            df = receipt_lines.where(line_id <= max_rows).withColumn(table.id, line_id)
        else:
            df = top_n_rows(receipt_lines, table.id, [line_id], max_rows)
        return table.fill(
            df,
            fecha_ingreso=self._time_last_year(table.draws, "entered"),
            cantidad_inicial=col("cantidad_recibida"),
            estado=table.draws.weighted_choice("state", words.LOT_STATES),
        )

    def stock(
        self,
        lots: DataFrame,
        organizations: DataFrame,
        attempts: int,
        *,
        exact: bool = False,
    ) -> DataFrame:
        """Generate unique (available lot, organization) pairs holding up to the lot's quantity.

        Duplicate pairs are dropped, not resampled. With ``exact``, pairs are sampled without
        replacement, up to the number of possible pairs, and need no sort or deduplication.
        """
        table = self._table("stock")
        available_lots = lots.where(col("estado") == words.AVAILABLE)
        lot_pool = Pool.numbered(
            available_lots.select("lote_id", "cantidad_inicial"), "lote_id"
        )
        org_pool = self._pool(organizations, "organizacion_id")
        if exact:
            n = min(attempts, lot_pool.size * org_pool.size)
            pairs_df = sample_distinct_pairs(
                lot_pool, org_pool, table.id, n, table.draws
            )
        else:
            attempts_df = numbered_range(self.spark, "attempt", attempts)
            rng = SeededRandom(self.seed, "stock", "attempt")
            pairs_df = sample_and_deduplicate_pairs(
                attempts_df, rng, lot_pool, org_pool, table.id
            )
        on_hand = table.draws.integer("quantity", 0, col("cantidad_inicial"))
        return table.fill(pairs_df, cantidad_actual=on_hand)

    def prescriptions(self, patients: DataFrame, staff: DataFrame, n: int) -> DataFrame:
        """Generate prescriptions for the past year, written by doctors, active or not."""
        table = self._table("recetas")
        parent_pools = self._pool(patients, "paciente_id"), _build_staff_pool(
            staff, words.DOCTOR
        )
        return table.fill(
            table.with_parents(table.ids(n), *parent_pools),
            fecha_emision=table.draws.day("issued", self._years_on(-1), self.as_of),
            diagnostico=table.draws.choice("diagnosis", words.DIAGNOSES),
            estado=table.draws.choice("state", words.PRESCRIPTION_STATES),
        )

    def prescription_lines(
        self,
        prescriptions: DataFrame,
        medicines: DataFrame,
        n: int,
        *,
        weight: str | None = None,
    ) -> DataFrame:
        """Generate lines with a medicine, quantity and dosage. See ``order_lines`` for ``weight``."""
        table = self._table("detalle_recetas")
        parent_pools = self._pool(prescriptions, "receta_id"), self._catalog(
            medicines, weight
        )
        return table.fill(
            table.with_parents(table.ids(n), *parent_pools),
            cantidad=table.draws.integer("quantity", 1, 30),
            indicaciones=table.draws.choice("dosage", words.DOSAGES),
        )

    def sales(
        self, patients: DataFrame, staff: DataFrame, medicines: DataFrame, n: int
    ) -> tuple[DataFrame, DataFrame]:
        """Generate counter sales by pharmacists, and twice as many lines at catalog sale prices.

        Each sale gets one line, and the remaining lines are assigned to random sales. A sale's
        total is the sum of its line subtotals.
        """
        sales_table = self._table("ventas")
        lines_table = self._table("detalle_ventas")
        parent_pools = self._pool(patients, "paciente_id"), _build_staff_pool(
            staff, words.PHARMACIST
        )
        catalog = self._pool(medicines, "medicamento_id", "precio_unitario_venta")
        line_count = 2 * n if all(pool.size for pool in parent_pools) else 0
        line_id = col(lines_table.id)
        price = col("precio_unitario_venta")
        quantity = lines_table.draws.integer("quantity", 1, 30).cast("int")
        lines = lines_table.fill(
            lines_table.with_parents(lines_table.ids(line_count), catalog),
            venta_id=when(line_id <= n, line_id).otherwise(
                lines_table.draws.integer("sale", 1, max(n, 1))
            ),
            cantidad=quantity,
            precio_unitario=price,
            subtotal=to_cents(quantity * price),
        )
        totals = lines.groupBy(sales_table.id).agg(
            to_cents(F.sum("subtotal")).alias("total")
        )
        sales = sales_table.fill(
            sales_table.with_parents(totals, *parent_pools),
            fecha_venta=self._time_last_year(sales_table.draws, "sold"),
            forma_pago=sales_table.draws.weighted_choice(
                "payment", words.PAYMENT_METHODS
            ),
        )
        return sales, lines

    def inventory_movements(
        self, stock: DataFrame, lots: DataFrame, staff: DataFrame, max_issues: int = 3
    ) -> DataFrame:
        """Generate an inventory ledger for the past year that reconciles with the current stock.

        Each stock row gets one intake, no larger than its lot, followed by up to ``max_issues``
        issues that reduce the balance (``saldo``) to the quantity on hand. Ids are chronological.
        """
        if max_issues < 1:
            raise ValueError("a ledger needs at least one issue per stock row")
        table = self._table("movimientos_inventario")
        rng = SeededRandom(self.seed, table.name, "stock_id")
        on_hand = col("cantidad_actual")
        intake = rng.integer("intake", on_hand, col("cantidad_inicial"))
        interim_balances = [
            rng.integer(f"balance {step}", on_hand, intake)
            for step in range(1, max_issues)
        ]
        timestamps = [
            self._time_last_year(rng, f"time {step}") for step in range(max_issues + 1)
        ]
        step = col("step")
        movements = (
            stock.join(lots.select("lote_id", "cantidad_inicial"), "lote_id")
            .withColumn(
                "balances",
                sort_array(array(intake, *interim_balances, on_hand), asc=False),
            )
            .withColumn("times", sort_array(array(*timestamps)))
            .select("*", posexplode("balances").alias("step", "saldo"))
            .withColumn("fecha_movimiento", col("times")[step])
            .withColumn("change", col("saldo") - zeroifnull(get("balances", step - 1)))
            .where(col("change") != 0)
            .select(
                "lote_id",
                "organizacion_id",
                "fecha_movimiento",
                step,
                "change",
                "saldo",
            )
        )
        sort_keys = ["fecha_movimiento", "lote_id", "organizacion_id", step]
        numbered_df = number_rows(movements, table.id, sort_keys).rows
        return table.fill(
            table.with_parents(numbered_df, _build_staff_pool(staff, words.PHARMACIST)),
            tipo=when(col("change") > 0, words.INTAKE).otherwise(words.ISSUE),
            cantidad=F.abs("change"),
        )

    def _table(self, name: str) -> "_TablePlan":
        return _TablePlan(
            self.spark, name, SeededRandom(self.seed, name, id_column(name))
        )

    def _pool(self, parents: DataFrame, key: str, *extra_cols: str) -> Pool:
        projected_df = parents.select(key, *extra_cols)
        return (
            Pool.counted(projected_df, key)
            if self.numbered_parents
            else Pool.of(projected_df, key)
        )

    def _catalog(
        self, medicines: DataFrame, weight: str | None, *extra_cols: str
    ) -> Pool | AliasTable:
        if weight is None:
            return self._pool(medicines, "medicamento_id", *extra_cols)
        columns = dict.fromkeys(["medicamento_id", *extra_cols, weight])
        return AliasTable.of(medicines.select(*columns), "medicamento_id", weight)

    def _years_on(self, years: int) -> date:
        return add_years(self.as_of, years)

    def _time_last_year(self, rng: SeededRandom, stream_name: str) -> Column:
        return rng.time(stream_name, self._years_on(-1), self.as_of)


@dataclass(frozen=True)
class _TablePlan:
    """Steps shared by all tables: generate ids, sample parent rows and apply the table schema."""

    spark: SparkSession
    name: str
    draws: SeededRandom

    @property
    def id(self) -> str:
        return id_column(self.name)

    def ids(self, n: int) -> DataFrame:
        return numbered_range(self.spark, self.id, n)

    def with_parents(self, df: DataFrame, *pools: Pool) -> DataFrame:
        for pool in pools:
            df = pool.draw_for(df, self.draws)
        return df

    def fill(self, df: DataFrame, **columns: Column) -> DataFrame:
        """Add or replace ``columns`` in ``df`` and conform the result to the table schema."""
        return df.withColumns(columns).to(SCHEMAS[self.name])


def _build_staff_pool(staff: DataFrame, *roles: str) -> Pool:
    eligible_staff = staff.where(col("cargo").isin(*roles))
    return Pool.numbered(eligible_staff.select("personal_id"), "personal_id")


def _random_six_digits(rng: SeededRandom, stream_name: str) -> Column:
    return rng.integer(stream_name, 100_000, 999_999)
