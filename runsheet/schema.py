"""Schemas for the run record and the tables derived from it.

A field's role determines its data type and cleaning rules, so a field added to ``RUN_FIELDS``
propagates to the Bronze, Silver, reject and fact tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
SMALLINT = ShortType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
TINYINT = ByteType()


class FieldRole(Enum):
    """A field's semantic type. Codes are upper-cased; description casing depends on word count."""

    CODE = "code"
    DESCRIPTION = "description"
    DATE = "date"
    MINUTES = "minutes"


@dataclass(frozen=True)
class Field:
    """A source file column; ``default`` replaces blank text values."""

    name: str
    role: FieldRole
    width: int
    required: bool = False
    default: str | None = None

    @property
    def is_text(self) -> bool:
        return self.role in (FieldRole.CODE, FieldRole.DESCRIPTION)

    @property
    def data_type(self) -> DataType:
        return {FieldRole.DATE: DATE, FieldRole.MINUTES: SMALLINT}.get(
            self.role, STRING
        )


AGENCY = "agency_id"
BATCH = "etl_batch_id"
COMPLAINT = "chief_complaint_dispatch"
COUNTY = "incident_county"
DESTINATION_DATE = "patient_arrived_destination_dt"
DESTINATION_MINS = "provider_to_destination_mins"
IMPRESSION = "provider_impression_primary"
INCIDENT_DATE = "incident_dt"
INCIDENT_KEY = "incident_key"
LEVEL = "provider_type_service_level"
LOAD = "etl_load"
LOADED_AT = "etl_loaded_at"
LOCATION = "chief_complaint_anatomic_loc"
SCENE_MINS = "provider_to_scene_mins"
SERVICE = "provider_type_service"
STRUCTURE = "provider_type_structure"
SYMPTOM = "primary_symptom"

# Source file columns, in file order, with their maximum length in code points.
RUN_FIELDS = (
    Field("incident_dt", FieldRole.DATE, 50, required=True),
    Field("incident_county", FieldRole.CODE, 100, required=True),
    Field("chief_complaint_dispatch", FieldRole.DESCRIPTION, 500),
    Field("chief_complaint_anatomic_loc", FieldRole.DESCRIPTION, 500),
    Field("primary_symptom", FieldRole.DESCRIPTION, 1000),
    Field("provider_impression_primary", FieldRole.DESCRIPTION, 1000),
    Field("disposition_ed", FieldRole.DESCRIPTION, 500),
    Field("disposition_hospital", FieldRole.DESCRIPTION, 500),
    Field("injury_flg", FieldRole.CODE, 20),
    Field("naloxone_given_flg", FieldRole.CODE, 20),
    Field("medication_given_other_flg", FieldRole.CODE, 20),
    Field("destination_type", FieldRole.DESCRIPTION, 200),
    Field("provider_type_structure", FieldRole.DESCRIPTION, 200),
    Field("provider_type_service", FieldRole.DESCRIPTION, 200),
    Field(
        "provider_type_service_level",
        FieldRole.DESCRIPTION,
        200,
        default="NOT RECORDED",
    ),
    Field("provider_to_scene_mins", FieldRole.MINUTES, 50),
    Field("provider_to_destination_mins", FieldRole.MINUTES, 50),
    Field("unit_notified_by_dispatch_dt", FieldRole.DATE, 50),
    Field("unit_arrived_on_scene_dt", FieldRole.DATE, 50),
    Field("unit_arrived_to_patient_dt", FieldRole.DATE, 50),
    Field("unit_left_scene_dt", FieldRole.DATE, 50),
    Field("patient_arrived_destination_dt", FieldRole.DATE, 50),
)

FIELDS = {field.name: field for field in RUN_FIELDS}
RUN_COLUMNS = tuple(FIELDS)
TEXT_COLUMNS = tuple(field.name for field in RUN_FIELDS if field.is_text)
DATE_COLUMNS = tuple(field.name for field in RUN_FIELDS if field.role is FieldRole.DATE)
MINUTES_COLUMNS = tuple(
    field.name for field in RUN_FIELDS if field.role is FieldRole.MINUTES
)
FLAG_COLUMNS = ("injury_flg", "naloxone_given_flg", "medication_given_other_flg")


def columns(*base_schemas: StructType, **extra_cols: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``extra_cols``."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in extra_cols.items()]
    )


RAW_RUN_SCHEMA = columns(**{field.name: STRING for field in RUN_FIELDS})
TYPED_RUN_SCHEMA = columns(**{field.name: field.data_type for field in RUN_FIELDS})
PROVENANCE_SCHEMA = columns(
    source_year=SMALLINT, source_file=STRING, etl_loaded_at=TIMESTAMP
)
VALIDITY_SCHEMA = columns(effective_from=DATE, effective_to=DATE, is_current=BOOLEAN)
BATCH_ID_SCHEMA = columns(etl_batch_id=BIGINT)


@dataclass(frozen=True)
class Dimension:
    """A dimension of the star schema.

    Members are identified by their lower-cased ``natural_key``. A ``versioned`` (SCD Type 2)
    dimension retains expired members, but lookups match only current ones.
    """

    name: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    versioned: bool = False

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def schema(self) -> StructType:
        string_cols = dict.fromkeys(self.natural_key + self.attributes, STRING)
        base_schema = columns(**{self.key: BIGINT}, **string_cols)
        return columns(base_schema, VALIDITY_SCHEMA) if self.versioned else base_schema


DIM_GEOGRAPHY = Dimension("geography", (COUNTY,))
DIM_COMPLAINT = Dimension("complaint", (COMPLAINT,), attributes=(LOCATION,))
DIM_PROVIDER = Dimension("provider", (STRUCTURE, SERVICE, LEVEL), versioned=True)
DIMENSIONS = (DIM_GEOGRAPHY, DIM_COMPLAINT, DIM_PROVIDER)
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)

FACT_SCHEMA = columns(
    columns(incident_key=BIGINT),
    TYPED_RUN_SCHEMA,
    **dict.fromkeys(DIMENSION_KEYS, BIGINT),
    agency_id=BIGINT,
    etl_batch_id=BIGINT,
    etl_loaded_at=TIMESTAMP,
)
LEVEL_VERSION_SCHEMA = columns(
    columns(version_key=BIGINT, agency_id=BIGINT, provider_type_service_level=STRING),
    VALIDITY_SCHEMA,
)
