"""A small synthetic dataset with a few rows per table, covering the jobs' edge cases."""

TEXT_50_CHARS = "ñ" * 49 + "😀"
TEXT_51_CHARS = TEXT_50_CHARS + " "


def make_header(
    doc_number,
    doc_type,
    customer,
    sold_at,
    promised_at,
    delivered_at,
    score,
    seller="01",
    arrived=None,
):
    return (
        doc_number,
        doc_type,
        customer,
        sold_at,
        promised_at,
        delivered_at,
        score,
        seller,
        arrived or sold_at,
    )


def make_customer(code, name, arrived="2005-01-01", **overrides):
    defaults = {"tipocliente": "E", "zona": "Z1"}
    return (
        {"cliente": code, "nombre": name, "fechacarga": arrived} | defaults | overrides
    )


HEADERS = [
    make_header("001", "F", "CL10", "2006-01-02 10:00", "2006-01-05", "2006-01-04", 6),
    # Same document number as the invoice above; sold at the last instant of the quarter.
    make_header(
        "001",
        "B",
        "CL11",
        "2006-03-31 23:59:59.999999",
        "2006-04-03",
        "2006-04-03 18:00",
        7,
    ),
    # Sold at the first instant of the next quarter; delivered two minutes late, across midnight.
    make_header(
        "002", "F", "CL10", "2006-04-01", "2006-04-03 23:59", "2006-04-04 00:01", 8
    ),
    make_header("003", "F", "CL10", "2009-06-15", "2009-06-16", "2009-06-18", 9),
    make_header("003", "F", "CL10", "2009-06-15", "2009-06-16", "2009-06-18", 9),
    make_header("004", "F", "CL12", "2006-02-07", "2006-02-08", "2006-02-11", 10, "03"),
    make_header("005", "F", "CL12", "2006-02-08", "2006-02-09", "2006-02-14", 0, "04"),
    # Arrives three years late.
    make_header(
        "006",
        "F",
        "CL11",
        "2006-01-02",
        "2006-01-03",
        "2006-01-09",
        9,
        "02",
        "2009-01-01",
    ),
    make_header("007", "F", None, None, None, "2007-01-01", None, None, "2007-01-01"),
    make_header(
        "008",
        "N",
        "cl10 ",
        "1900-01-01",
        "2007-01-02",
        "1900-01-01",
        999,
        "99",
        "2007-01-01",
    ),
    # A sale without lines, timestamped in a DST gap of the test session's time zone.
    make_header("009", "F", "CL99", "2006-11-05 00:30", "2006-11-05", None, -1),
    make_header("010", "F", "CL13", "2009-12-31 23:59", None, None, 255),
]

LINES = [
    ("001", "F", "PR01", 10, 2000),
    ("001", "B", "PR01", 10, 5000),
    ("002", "F", "PR01", 10, 10000),
    ("003", "F", "PR02", 3, "12.5"),
    ("003", "F", "PR02", 3, "12.5"),
    ("003", "F", "PR02", None, 1),
    ("004", "F", "PR01", 6, 5000),
    ("005", "F", "PR01", 3, 10000),
    ("006", "F", "PR02", 1, 99),
    ("007", "F", "pr01 ", "0.01", "0.0001"),
    ("008", "N", "PR03", -2, 5),
    ("010", "F", None, 1, None),
    ("404", "F", "PR99", 1, 1),
]

LINE_ARRIVALS = [
    ("001", "F", 1, "PR01", 10, 2000, "2006-01-02"),
    ("001", "F", 1, "PR01", 10, 2000, "2006-01-02"),
    # A line resent with a different quantity, and one arriving four years after its header.
    ("001", "F", 1, "PR01", 99, 2000, "2009-05-01"),
    ("001", "F", 3, "PR02", None, 1, "2010-01-01"),
    # Both arrive before their header.
    ("006", "F", 1, "PR01", 2, 99, "2006-01-03"),
    ("006", "F", 1, "PR01", 1, 99, "2006-01-02"),
    ("404", "F", 1, "PR99", 1, 1, "2006-01-02"),
]

INSTALMENTS = [
    ("001", "F", 1, 10000, "2006-02-01", "2006-01-02 08:00"),
    ("001", "F", 2, "10000.01", "2006-06-30", "2006-07-01"),
    ("003", "F", 1, 10, "2009-12-01", None),
    ("003", "F", 1, 10, "2009-12-01", None),
    ("003", "F", 2, 20, "2009-11-30", "2010-01-01"),
    ("003", "F", 3, 30, "2009-10-02", None),
    ("003", "F", 4, 40, "2009-10-01", None),
    ("003", "F", 5, 50, "2009-12-31", None),
    ("003", "F", 6, 60, "2009-12-30", "2009-12-31 23:59"),
    ("003", "F", 7, None, "2009-01-01", None),
    ("007", "F", 1, 5, "2009-01-01", None),
    ("505", "B", 1, None, None, None),
]

CUSTOMERS = [
    make_customer("CL10", "Ana", ruc="10", saldo=100, credito=True, calificacion="A"),
    make_customer("CL11", "Beto", ruc="11", saldo=5, credito=True, calificacion="b "),
    make_customer(
        "CL11", "Beto", "2007-01-01", ruc="11", saldo=0, credito=True, calificacion="B"
    ),
    make_customer(
        "CL11", "Alberto", "2008-01-01", ruc="11", credito=True, calificacion="a"
    ),
    make_customer("cl11 ", "Otro", "2008-01-01", ruc="", calificacion="C"),
    make_customer("CL12", TEXT_50_CHARS, ruc=" 10 ", saldo=50, credito=False),
    make_customer("CL12", TEXT_50_CHARS, ruc=" 10 ", saldo=50, credito=False),
    make_customer("CL12", TEXT_51_CHARS, "2009-01-01", calificacion=" a"),
    make_customer(
        "CL13", "BETO ", ruc="", saldo=70, credito=True, calificacion="á", zona="Z9"
    ),
    make_customer("CL14", None, ruc="ana", zona="Z2"),
    make_customer("CL15", "Eva", tipocliente="X"),
    make_customer("CL16", None),
    make_customer("CL09", "", "2009-01-01", tipocliente="P"),
]

CODES = [
    ("01", "E", "Empresa"),
    ("01", "P", "Persona"),
    ("02", "E", "Efectivo"),
    ("02", "X", "Canje"),
    ("CIUDAD", "1", "Trujillo"),
    ("TIENDA", "1", "Centro"),
    ("LINEA", "L1", "Hogar"),
    ("PROVEEDOR", "V1", "Andes"),
]

BIG_ID = 2**40

TABLES = {
    "documento": HEADERS,
    "detadoc": LINES,
    "detadoc_llegadas": LINE_ARRIVALS,
    "cronograma": INSTALMENTS,
    "cliente": CUSTOMERS,
    "producto": [
        ("PR01", "Olla", "M1"),
        ("pr01", "Olla chica", "M2"),
        ("PR02", "Taza", "M2"),
        ("PR03", None, "M1"),
        ("PR04", TEXT_51_CHARS, "M1"),
        ("PR05", "Plato", "m1 "),
        ("PR06", "Vaso", None),
    ],
    "personal": [
        ("01", "Luz", "1"),
        ("02", "Max", None),
        ("03", "", "1"),
        ("04", None, "1"),
    ],
    "marca": [("M1", "Sol", "L1", "V1"), ("M2", "Luna", "L1", "V9")],
    "zona": [("Z1", "Norte", "1"), ("Z2", "Sur", None)],
    "multitabla": CODES,
    "personal_hospital": [
        (3, "Rosa", "Médico"),
        (8, "Raúl", "Farmacéutico"),
        (9, "Inés", "medico"),
        (20, None, None),
        (BIG_ID, "Saúl", "Administrativo"),
    ],
    "ordenes_compra": [
        (2, 8, "2023-05-01", "2023-05-09", 100, "Completamente Recibida"),
        (5, 77, "2023-05-01", None, None, "Parcialmente Recibida"),
        (6, None, "2024-01-01", "2023-12-01", "7.77", "Completamente Recibida "),
        (7, 77, "2023-12-31", None, 5, None),
        (BIG_ID, 100, None, None, 9, "Completamente Recibida"),
    ],
    "detalle_ordenes_compra": [
        (1, 2, 1, 9, "2.00", "18.05"),
        (4, 2, 1, 9, "2.00", "18.06"),
        (9, 5, 1, 2, "3.00", None),
        (10, 5, None, None, None, None),
        (11, 5, None, None, None, None),
        (12, 6, 1, -10, "9.00", "-900.00"),
        (13, None, 2, 1, "1.00", "1.00"),
        (14, 404, 2, 0, "1.50", "0.00"),
        (BIG_ID, BIG_ID, BIG_ID, 500, "0.45", "225.00"),
    ],
    "medicamentos": [
        {"medicamento_id": 1, "costo_unitario_ultima_compra": "2.50"},
        {"medicamento_id": BIG_ID},
    ],
    "lotes": [
        (1, 1, "L1", "2024-12-31", None, 10, "Disponible"),
        (2, 1, "L2", "2025-01-01", None, 10, "disponible"),
        (3, BIG_ID, "L3", "2025-01-31", None, 10, "Disponible"),
        (BIG_ID, 1, None, None, None, None, "Agotado"),
    ],
    "stock": [
        (1, 1, 7, 4),
        (2, 1, 7, 4),
        (3, 2, 7, 1),
        (4, 3, 7, 20),
        (5, BIG_ID, 8, 2),
        (6, 404, 8, 30),
        (7, None, 8, 500),
        (8, 1, None, 9),
        (9, 1, 9, 0),
        (BIG_ID, 1, 7, -3),
    ],
}
