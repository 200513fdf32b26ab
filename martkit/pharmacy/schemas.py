"""Pharmacy table schemas. The first column of each generated table is its primary key."""

from collections.abc import Iterable

from martkit.operators.foreign_keys import ForeignKey
from martkit.sources.schemas import (
    BIGINT,
    MONEY,
    DATE,
    DOUBLE,
    INT,
    INVENTORY_SCHEMAS,
    PURCHASING_SCHEMAS,
    TEXT,
    TIMESTAMP,
    schema_of,
)

CORE_SCHEMAS = {
    "organizaciones": schema_of(
        organizacion_id=BIGINT, nombre=TEXT, sede=TEXT, area=TEXT
    ),
    "personal": PURCHASING_SCHEMAS["personal_hospital"],
    "pacientes": schema_of(
        paciente_id=BIGINT,
        nombre=TEXT,
        fecha_nacimiento=DATE,
        genero=TEXT,
        tipo_seguro=TEXT,
    ),
    "medicamentos": INVENTORY_SCHEMAS["medicamentos"],
    "ordenes_compra": PURCHASING_SCHEMAS["ordenes_compra"],
    "detalle_ordenes_compra": PURCHASING_SCHEMAS["detalle_ordenes_compra"],
    "recepciones": schema_of(
        recepcion_id=BIGINT,
        orden_id=BIGINT,
        personal_id=BIGINT,
        fecha_recepcion=TIMESTAMP,
        guia_remision_proveedor=TEXT,
        observaciones=TEXT,
    ),
    "detalle_recepciones": schema_of(
        detalle_recepcion_id=BIGINT,
        recepcion_id=BIGINT,
        detalle_orden_id=BIGINT,
        medicamento_id=BIGINT,
        cantidad_recibida=INT,
        codigo_lote=TEXT,
        fecha_vencimiento=DATE,
    ),
    "lotes": schema_of(
        lote_id=BIGINT,
        medicamento_id=BIGINT,
        detalle_recepcion_id=BIGINT,
        codigo_lote=TEXT,
        fecha_vencimiento=DATE,
        fecha_ingreso=TIMESTAMP,
        cantidad_inicial=INT,
        estado=TEXT,
    ),
    "stock": INVENTORY_SCHEMAS["stock"],
    "recetas": schema_of(
        receta_id=BIGINT,
        paciente_id=BIGINT,
        personal_id=BIGINT,
        fecha_emision=DATE,
        diagnostico=TEXT,
        estado=TEXT,
    ),
    "detalle_recetas": schema_of(
        detalle_receta_id=BIGINT,
        receta_id=BIGINT,
        medicamento_id=BIGINT,
        cantidad=INT,
        indicaciones=TEXT,
    ),
}

# Optional tables for counter sales and the stock ledger, generated only on request.
TRADE_SCHEMAS = {
    "ventas": schema_of(
        venta_id=BIGINT,
        paciente_id=BIGINT,
        personal_id=BIGINT,
        fecha_venta=TIMESTAMP,
        forma_pago=TEXT,
        total=MONEY,
    ),
    "detalle_ventas": schema_of(
        detalle_venta_id=BIGINT,
        venta_id=BIGINT,
        medicamento_id=BIGINT,
        cantidad=INT,
        precio_unitario=MONEY,
        subtotal=MONEY,
    ),
    "movimientos_inventario": schema_of(
        movimiento_id=BIGINT,
        lote_id=BIGINT,
        organizacion_id=BIGINT,
        personal_id=BIGINT,
        fecha_movimiento=TIMESTAMP,
        tipo=TEXT,
        cantidad=INT,
        saldo=INT,
    ),
}

GENERATED_SCHEMAS = CORE_SCHEMAS | TRADE_SCHEMAS

# Forecasts are model output, with one row per medicine and month and no surrogate key.
FORECASTS = "pronosticos_demanda"

SCHEMAS = GENERATED_SCHEMAS | {
    FORECASTS: schema_of(
        medicamento_id=BIGINT, mes=DATE, demanda=BIGINT, pronostico=DOUBLE
    )
}

# Tables are truncated in this order: child tables before the parent tables they reference.
TABLE_DELETE_ORDER = """
    movimientos_inventario detalle_ventas ventas detalle_recetas recetas stock lotes
    detalle_recepciones recepciones detalle_ordenes_compra ordenes_compra pronosticos_demanda
    medicamentos personal pacientes organizaciones
""".split()


def id_column(table: str) -> str:
    """Return the name of the table's id column."""
    return SCHEMAS[table].names[0]


def infer_foreign_keys(tables: Iterable[str]) -> list[ForeignKey]:
    """Infer foreign keys by matching column names against other tables' primary keys."""
    table_by_id_column = {id_column(table): table for table in GENERATED_SCHEMAS}
    return [
        ForeignKey(table, (column,), table_by_id_column[column])
        for table in tables
        for column in SCHEMAS[table].names
        if table_by_id_column.get(column, table) != table
    ]
