"""Generate synthetic Spanish names and delivery notes from short word lists."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when

from martkit.functions.draws import SeededRandom
from martkit.pharmacy.vocabulary import FEMALE, MALE

MALE_GIVEN_NAMES = """
    Adrián Alberto Alonso Álvaro Andrés Benjamín Bruno Carlos César Daniel Diego Eduardo Emilio
    Esteban Felipe Fernando Gabriel Gonzalo Héctor Hugo Ignacio Javier Joaquín Jorge Julio Leandro
    Luis Manuel Martín Mateo Nicolás Óscar Pablo Rafael Ramiro Rodrigo Santiago Sergio Tomás Víctor
""".split()
FEMALE_GIVEN_NAMES = """
    Adriana Alicia Amparo Ana Beatriz Blanca Camila Carmen Cecilia Claudia Daniela Elena Elvira
    Esperanza Fabiola Gabriela Gloria Inés Irene Isabel Jimena Julia Laura Lucía Marcela Marta
    Milagros Natalia Noemí Olga Patricia Paula Pilar Raquel Rocío Rosa Silvia Sofía Teresa Valeria
""".split()
SURNAMES = """
    Aguilar Alvarado Arce Barrios Benavides Bravo Cabrera Campos Cárdenas Castillo Chávez Condori
    Cornejo Delgado Escobar Espinoza Figueroa Flores Fuentes Gallardo Guerrero Gutiérrez Herrera
    Huamán Ibáñez Jiménez Lara León Lozano Mamani Medina Mendoza Molina Montoya Navarro Núñez Ochoa
    Ortega Pacheco Palacios Paredes Peña Quiroga Quispe Ramos Reyes Ríos Rojas Salazar Sandoval
    Solís Soto Tapia Torres Ugarte Valdivia Vargas Vega Yupanqui Zamora
""".split()

_COMPANY_SUFFIXES = (
    "Andina",
    "del Norte",
    "del Pacífico",
    "del Sur",
    "Hermanos",
    "y Asociados",
)
_LEGAL_FORMS = ("E.I.R.L.", "S.A.", "S.A.C.", "S.R.L.")

_DELIVERY_OBSERVATIONS = (
    "Dos cajas llegaron con el embalaje húmedo.",
    "El transporte llegó fuera del horario acordado.",
    "La cadena de frío se mantuvo durante el traslado.",
    "La guía no indica el número de bultos.",
    "Los precintos estaban intactos.",
    "Varias etiquetas son difíciles de leer.",
)
_FOLLOW_UPS = (
    "El conteo se repetirá en el siguiente turno.",
    "Queda pendiente la firma de jefatura.",
    "Se adjuntan fotografías al acta.",
    "Se avisó al proveedor por teléfono.",
    "Se separó una muestra para control de calidad.",
)


def person_name(rng: SeededRandom, gender: Column) -> Column:
    """Generate a given name that matches the gender, followed by two surnames."""
    given_name = (
        when(gender == MALE, rng.choice("given name", MALE_GIVEN_NAMES))
        .when(gender == FEMALE, rng.choice("given name", FEMALE_GIVEN_NAMES))
        .otherwise(rng.choice("given name", MALE_GIVEN_NAMES + FEMALE_GIVEN_NAMES))
    )
    surnames = (
        rng.choice(stream_name, SURNAMES)
        for stream_name in ("first surname", "second surname")
    )
    return concat_ws(" ", given_name, *surnames)


def company_name(rng: SeededRandom) -> Column:
    """Generate a company name such as ``Paredes del Sur S.A.C.``."""
    return concat_ws(
        " ",
        rng.choice("founder", SURNAMES),
        rng.choice("company word", _COMPANY_SUFFIXES),
        rng.choice("legal form", _LEGAL_FORMS),
    )


def delivery_note(rng: SeededRandom) -> Column:
    """Generate a two-sentence delivery note, well under 200 characters."""
    return concat_ws(
        " ",
        rng.choice("finding", _DELIVERY_OBSERVATIONS),
        rng.choice("follow-up", _FOLLOW_UPS),
    )
