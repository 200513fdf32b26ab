"""Input table schemas and schema validation helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
QUANTITY = DecimalType(9, 2)
PRICE = DecimalType(19, 4)
AMOUNT = DecimalType(29, 6)
TOTAL = DecimalType(38, 6)
MONEY = DecimalType(12, 2)


class SchemaMismatchError(ValueError):
    """Raised when columns or types do not match the table's declared schema."""


def schema_of(**columns: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], **columns: DataType
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers."""
    records = [struct(*map(lit, row)).cast(schema_of(**columns)) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*records)))


SALES_SCHEMAS = {
    "documento": schema_of(
        documento=TEXT,
        tipodoc=TEXT,
        cliente=TEXT,
        fecha=TIMESTAMP,
        fechaprogramada=TIMESTAMP,
        fechaentrega=TIMESTAMP,
        satisfaccion=SMALLINT,
        personal=TEXT,
        fechacarga=TIMESTAMP,
    ),
    "detadoc": schema_of(
        documento=TEXT, tipodoc=TEXT, producto=TEXT, cantidad=QUANTITY, precunit=PRICE
    ),
    "cronograma": schema_of(
        documento=TEXT,
        tipodoc=TEXT,
        nrocuota=INT,
        importe=PRICE,
        fevence=DATE,
        fepago=TIMESTAMP,
    ),
    "cliente": schema_of(
        cliente=TEXT,
        nombre=TEXT,
        ruc=TEXT,
        saldo=PRICE,
        credito=BOOLEAN,
        calificacion=TEXT,
        tipocliente=TEXT,
        zona=TEXT,
        fechacarga=TIMESTAMP,
    ),
    "producto": schema_of(producto=TEXT, descripcion=TEXT, marca=TEXT),
    "personal": schema_of(personal=TEXT, nombre=TEXT, idtienda=TEXT),
    "marca": schema_of(marca=TEXT, descripcion=TEXT, linea=TEXT, proveedor=TEXT),
    "zona": schema_of(zona=TEXT, descripcion=TEXT, idciudad=TEXT),
    "multitabla": schema_of(tipo=TEXT, valor=TEXT, descripcion=TEXT),
}

PURCHASING_SCHEMAS = {
    "personal_hospital": schema_of(
        personal_id=BIGINT,
        nombre_completo=TEXT,
        cargo=TEXT,
        turno=TEXT,
        genero=TEXT,
        especialidad=TEXT,
        estado=TEXT,
    ),
    "ordenes_compra": schema_of(
        orden_id=BIGINT,
        personal_id=BIGINT,
        fecha_emision=DATE,
        fecha_entrega_esperada=DATE,
        costo_total_estimado=MONEY,
        estado=TEXT,
    ),
    "detalle_ordenes_compra": schema_of(
        detalle_orden_id=BIGINT,
        orden_id=BIGINT,
        medicamento_id=BIGINT,
        cantidad_solicitada=INT,
        costo_unitario_compra=MONEY,
        subtotal=MONEY,
    ),
}

INVENTORY_SCHEMAS = {
    "medicamentos": schema_of(
        medicamento_id=BIGINT,
        nombre_generico=TEXT,
        nombre_comercial=TEXT,
        tipo=TEXT,
        unidad_manejo=TEXT,
        prioridad=TEXT,
        costo_unitario_ultima_compra=MONEY,
        precio_unitario_venta=MONEY,
    ),
    "lotes": schema_of(
        lote_id=BIGINT,
        medicamento_id=BIGINT,
        codigo_lote=TEXT,
        fecha_vencimiento=DATE,
        fecha_ingreso=TIMESTAMP,
        cantidad_inicial=INT,
        estado=TEXT,
    ),
    "stock": schema_of(
        stock_id=BIGINT, lote_id=BIGINT, organizacion_id=BIGINT, cantidad_actual=INT
    ),
}

# Sale lines with a line number and an ingestion timestamp, for incremental loads.
ARRIVAL_SCHEMAS = {
    "detadoc_llegadas": schema_of(
        documento=TEXT,
        tipodoc=TEXT,
        nrolinea=INT,
        producto=TEXT,
        cantidad=QUANTITY,
        precunit=PRICE,
        fechacarga=TIMESTAMP,
    )
}

INPUT_SCHEMAS = SALES_SCHEMAS | ARRIVAL_SCHEMAS | PURCHASING_SCHEMAS | INVENTORY_SCHEMAS

# Key columns of a sale, a numbered sale line and an instalment.
SALE_KEY = ["documento", "tipodoc"]
LINE_KEY = [*SALE_KEY, "nrolinea"]
INSTALMENT_KEY = [*SALE_KEY, "nrocuota"]

# Primary keys are never null, and rows with the same key are exact duplicates. detadoc has no key.
PRIMARY_KEYS = {
    name: schema.names[:1]
    for name, schema in INPUT_SCHEMAS.items()
    if name != "detadoc"
} | {
    "documento": SALE_KEY,
    "detadoc_llegadas": [*LINE_KEY, "fechacarga"],
    "cronograma": INSTALMENT_KEY,
    "cliente": ["cliente", "fechacarga"],
    "multitabla": ["tipo", "valor"],
}

# Code types in the shared lookup table, multitabla.
CUSTOMER_TYPES = "01"
CITIES = "CIUDAD"
STORES = "TIENDA"
PRODUCT_LINES = "LINEA"
SUPPLIERS = "PROVEEDOR"

# Purchase order statuses that indicate goods have been received.
PARTLY_RECEIVED = "Parcialmente Recibida"
FULLY_RECEIVED = "Completamente Recibida"


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Reorder and cast columns to match the schema, resolving them by name.

    Unknown or missing columns raise ``SchemaMismatchError``. Casts follow INSERT semantics: numeric
    types may widen or narrow and fail on overflow, but strings are never cast to numbers.
    """
    if sorted(df.columns) != sorted(schema.names):
        unknown = [name for name in df.columns if name not in schema.names]
        missing = [name for name in schema.names if name not in df.columns]
        raise SchemaMismatchError(
            f"{table_name}: unknown columns {unknown}, missing columns {missing}"
        )
    return df.to(schema)


def validate_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise unless both schemas have the same column names and types, in any order."""
    actual_fields = {field.simpleString() for field in actual}
    expected_fields = {field.simpleString() for field in expected}
    if actual_fields != expected_fields:
        raise SchemaMismatchError(
            f"{table_name}: expected {sorted(expected_fields - actual_fields)}, found {sorted(actual_fields - expected_fields)}"
        )
