"""Categorical values for the pharmacy columns. Dicts map each value to its sampling weight."""

from martkit.sources.schemas import FULLY_RECEIVED, PARTLY_RECEIVED

# Hospital units.
SITES = (
    "Lima",
    "Arequipa",
    "Cusco",
    "Trujillo",
    "Piura",
    "Chiclayo",
    "Huancayo",
    "Iquitos",
)
AREAS = (
    "Farmacia",
    "Emergencia",
    "Consultorios",
    "Hospitalización",
    "UCI",
    "Laboratorio",
    "Rayos X",
)

# Patients and staff.
MALE, FEMALE, OTHER_GENDER = GENDERS = ("Masculino", "Femenino", "Otro")
PATIENT_GENDERS = {MALE: 45, FEMALE: 45, OTHER_GENDER: 10}
INSURANCE_TYPES = ("SIS", "Regular", "Agrario", "Independiente", "Particular")
DOCTOR = "Médico"
PHARMACIST = "Farmacéutico"
ADMINISTRATOR = "Administrativo"
ROLES = (DOCTOR, "Enfermera", PHARMACIST, "Técnico", "Auxiliar", ADMINISTRATOR)
SHIFTS = ("Mañana", "Tarde", "Noche", "Administrativo")
SPECIALTIES = (
    "Cardiología",
    "Pediatría",
    "Ginecología",
    "Traumatología",
    "Medicina General",
    "Neurología",
    "Oftalmología",
    "Dermatología",
)
STAFF_STATES = {"Activo": 4, "Inactivo": 1}

# Medicines.
GENERIC_NAMES = """
    Paracetamol Ibuprofeno Amoxicilina Omeprazol Metformina Atorvastatina Losartán Aspirina
    Diclofenaco Cetirizina Loratadina Ranitidina Ciprofloxacino Azitromicina Prednisona Salbutamol
    Insulina Levotiroxina Amlodipino Metoprolol
""".split()
MEDICINE_TYPES = """
    Analgésico Antibiótico Antihipertensivo Antidiabético Antiinflamatorio Antihistamínico Vitamina
    Antiácido
""".split()
UNITS = (
    "Tableta",
    "Cápsula",
    "Ampolla",
    "Frasco",
    "Sobre",
    "Jarabe",
    "Crema",
    "Ungüento",
)
PRIORITIES = ("Alta", "Media", "Baja")

# Purchase orders, lots and stock movements.
CANCELLED = "Cancelada"
ORDER_STATES = ("Generada", "Enviada", PARTLY_RECEIVED, FULLY_RECEIVED, CANCELLED)
AVAILABLE = "Disponible"
LOT_STATES = {AVAILABLE: 3, "En Cuarentena": 1, "Vencido": 1, "Agotado": 1}
INTAKE, ISSUE = "Entrada", "Salida"

# Prescriptions and sales.
DIAGNOSES = (
    "Hipertensión arterial",
    "Diabetes mellitus tipo 2",
    "Infección respiratoria aguda",
    "Gastritis aguda",
    "Cefalea tensional",
    "Lumbalgia",
    "Ansiedad generalizada",
    "Dermatitis atópica",
    "Conjuntivitis viral",
    "Faringitis aguda",
)
PRESCRIPTION_STATES = (
    "Pendiente",
    "Parcialmente Surtida",
    "Completamente Surtida",
    "Vencida",
)
DOSAGES = (
    "Tomar 1 cada 8 horas por 7 días",
    "Tomar 1 cada 12 horas con alimentos",
    "Tomar 1 al día en ayunas",
    "Tomar 2 cada 6 horas por 5 días",
    "Aplicar en la zona afectada 3 veces al día",
    "Tomar 1 antes de dormir",
    "Tomar según necesidad, máximo 3 al día",
)
PAYMENT_METHODS = {"Seguro": 5, "Efectivo": 3, "Tarjeta": 2}
