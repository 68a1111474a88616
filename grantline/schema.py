"""Field definitions for the funding record and schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()
TIMESTAMP_NTZ = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The publisher's columns, in published order: one record per project and beneficiary ("actor").
FIELD_TYPES = {
    "code_projet": STRING,
    "libelle_projet": STRING,
    "type_de_projet": STRING,
    "action": STRING,
    "programme": STRING,
    "volet": STRING,
    "thematique": STRING,
    "appel_a_projet": STRING,
    "date_de_depot_dun_dossier_complet": STRING,
    "date_de_decision_initiale_pm": STRING,
    "date_de_notification": STRING,
    "description_courte": STRING,
    "duree_du_projet_mois": INT,
    "acteur": STRING,
    "siret": STRING,
    "siren": STRING,
    "montants_autorises_subventions": DOUBLE,
    "montants_autorises_ar": DOUBLE,
    "total_autorise": DOUBLE,
    "total_autorise_avant_indus": DOUBLE,
    "total_contractualise": DOUBLE,
    "total_contractualise_avant_indus": DOUBLE,
    "total_indus": DOUBLE,
    "type_etablissement": STRING,
    "code_insee_etablissement": STRING,
    "libelle_commune_etablissement": STRING,
    "code_naf": STRING,
    "longitude_commune_etablissement": DOUBLE,
    "latitude_commune_etablissement": DOUBLE,
    "code_departement": STRING,
    "libelle_departement": STRING,
    "code_region": INT,
    "libelle_region": STRING,
    "code_epci": STRING,
}

FIELDS = tuple(FIELD_TYPES)
STRING_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == STRING)
NUMERIC_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] != STRING)

FILING_DATE = "date_de_depot_dun_dossier_complet"
DECISION_DATE = "date_de_decision_initiale_pm"
NOTIFICATION_DATE = "date_de_notification"
DURATION = "duree_du_projet_mois"
COMMUNE_CODE = "code_insee_etablissement"
COMMUNE_NAME = "libelle_commune_etablissement"
LONGITUDE = "longitude_commune_etablissement"
LATITUDE = "latitude_commune_etablissement"

DATE_FIELDS = (FILING_DATE, DECISION_DATE, NOTIFICATION_DATE)
AMOUNT_FIELDS = tuple(
    name for name in FIELDS if name.startswith(("montants_", "total_"))
)

# The business key of a record: one actor's participation in one project.
PARTICIPATION_KEY = ("code_projet", "acteur")

# Fixed widths of the official codes; loaders that infer types strip their leading zeros.
CODE_WIDTHS = {
    "siret": 14,
    "siren": 9,
    "code_epci": 9,
    COMMUNE_CODE: 5,
    "code_departement": 2,
}

# Durations below 1 or above this limit are sentinel values for "unknown".
MAX_DURATION_MONTHS = 600

RECORD_SCHEMA = make_schema(**FIELD_TYPES)
FUNDINGS_SCHEMA = make_schema(uuid=STRING, **FIELD_TYPES)
WRITES_SCHEMA = make_schema(
    write_id=LONG, batch_id=LONG, written_at=TIMESTAMP_NTZ, uuid=STRING, **FIELD_TYPES
)
POLLS_SCHEMA = make_schema(
    poll_id=LONG, fetched_at=TIMESTAMP_NTZ, http_status=INT, header_line=STRING
)
SNAPSHOT_LINES_SCHEMA = make_schema(poll_id=LONG, line_no=LONG, line_text=STRING)
FLAT_FILES_SCHEMA = make_schema(
    file_id=LONG, file_name=STRING, received_at=TIMESTAMP_NTZ, file_text=STRING
)
MESSAGES_SCHEMA = make_schema(
    msg_offset=LONG,
    msg_partition=INT,
    topic=STRING,
    msg_time=TIMESTAMP_NTZ,
    msg_time_type=INT,
    msg_key=BINARY,
    msg_value=BINARY,
    headers=ArrayType(make_schema(key=STRING, value=BINARY)),
)
