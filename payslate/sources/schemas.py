"""Declared schemas and primary keys of the payroll tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_MONEY = DecimalType(19, 4)
_INTEGERS_BY_WIDTH = (ByteType(), ShortType(), IntegerType(), LongType())


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "batch_proceso": _build_schema(bpronro=_ID, bprcparam2=_TEXT),
    "proceso": _build_schema(pronro=_ID, empnro=_ID, profecini=_DATE, profecfin=_DATE),
    "confrep": _build_schema(
        repnro=_INT, confnrocol=_INT, conftipo=_TEXT, confval=_INT, confval2=_TEXT
    ),
    "catalogo": _build_schema(
        concnro=_ID,
        conccod=_TEXT,
        estrnro=_ID,
        nrocod=_TEXT,
        tidnro=_ID,
        tidsigla=_TEXT,
        nacionalnro=_ID,
        nacionaldefault=_INT,
    ),
    "tercero": _build_schema(
        ternro=_ID,
        terape=_TEXT,
        terape2=_TEXT,
        ternom=_TEXT,
        tersex=_INT,
        nacionalnro=_ID,
    ),
    "ter_doc": _build_schema(ternro=_ID, tidnro=_ID, nrodoc=_TEXT),
    "fases": _build_schema(empleado=_ID, altfec=_DATE),
    "emp_lic": _build_schema(empleado=_ID, elfechadesde=_DATE, elfechahasta=_DATE),
    "his_estructura": _build_schema(
        ternro=_ID, tenro=_INT, estrnro=_ID, htetdesde=_DATE, htethasta=_DATE
    ),
    "cabliq": _build_schema(cliqnro=_ID, pronro=_ID, empleado=_ID),
    "detliq": _build_schema(cliqnro=_ID, concnro=_ID, dlimonto=_MONEY, dlicant=_MONEY),
    "acu_liq": _build_schema(cliqnro=_ID, acunro=_INT, almonto=_MONEY),
}

# The tables that late filings can amend.
AMENDABLE_TABLES = ("detliq", "acu_liq", "emp_lic", "his_estructura")
# Two additional tables that only some jobs read: employment terminations and late filings.
ADDITIONAL_SCHEMAS = {
    "bajas": _build_schema(empleado=_ID, altfec=_DATE, bajfec=_DATE),
    "novedad": _build_schema(
        novnro=_ID,
        novfec=TimestampNTZType(),
        novtabla=_TEXT,
        novaccion=_TEXT,
        **{
            field.name: field.dataType
            for table in AMENDABLE_TABLES
            for field in SCHEMAS[table]
        },
    ),
}
ALL_SCHEMAS = SCHEMAS | ADDITIONAL_SCHEMAS

# The other tables have no primary key: they may contain duplicate rows, and every duplicate counts.
PRIMARY_KEYS = {
    "batch_proceso": "bpronro",
    "proceso": "pronro",
    "tercero": "ternro",
    "cabliq": "cliqnro",
}


class SchemaError(ValueError):
    """Raised when an input table or declared column is missing, or a column cannot be cast losslessly."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` and upcast them to their declared types.

    A date column stored as ``timestamp_ntz`` keeps that type, because truncating the time of day would change
    which rows fall inside a period.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    cast_exprs = []
    for field in ALL_SCHEMAS[table]:
        declared = field.dataType
        actual = actual_types.get(field.name)
        if actual is None:
            raise SchemaError(f"{table} has no column {field.name}")
        if declared == _DATE and actual == TimestampNTZType():
            declared = actual
        if not _is_compatible_type(actual, declared):
            raise SchemaError(
                f"{table}.{field.name} is {actual.simpleString()}, expected {declared.simpleString()}"
            )
        cast_exprs.append(
            f"CAST({field.name} AS {declared.simpleString()}) AS {field.name}"
        )
    return df.selectExpr(*cast_exprs)


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if actual in _INTEGERS_BY_WIDTH and declared in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(declared)
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        return (
            actual.scale <= declared.scale
            and actual.precision - actual.scale <= declared.precision - declared.scale
        )
    return actual == declared
