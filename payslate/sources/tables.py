"""A storage-independent interface to the payroll input tables."""

from collections.abc import Callable
from functools import cache, partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.session import run_concurrently
from payslate.sources.schemas import (
    ALL_SCHEMAS,
    SCHEMAS,
    SchemaError,
    conform_to_schema,
)

# The source payroll database has sixteen tables: these six correspond to ``tercero`` and ``catalogo`` here.
PERSON_TABLES = {
    "empleado": ("ternro", "terape", "terape2", "ternom"),
    "tercero": ("ternro", "tersex", "nacionalnro"),
}
CODE_LISTS = {
    "concepto": ("concnro", "conccod"),
    "estr_cod": ("estrnro", "nrocod"),
    "tipodocu": ("tidnro", "tidsigla"),
    "nacionalidad": ("nacionalnro", "nacionaldefault"),
}


class PayrollTables:
    """The twelve payroll tables, each loaded lazily on first access.

    ``tables["cabliq"]`` returns a table as stored. The properties are the views that operators use; they normalise
    the person id to ``ternro``, which the stored tables call either ``empleado`` or ``ternro``.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = cache(read_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    def verify(self, *tables: str) -> None:
        """Validate ``tables`` (all twelve by default), so that any ``SchemaError`` is raised before a job writes."""
        names = tables or tuple(SCHEMAS)
        run_concurrently(
            self[names[0]].sparkSession, [partial(self._read, table) for table in names]
        )

    def replacing(self, **overrides: DataFrame) -> "PayrollTables":
        """Return a copy with some tables overridden, for example by a streaming micro-batch."""
        if unknown := overrides.keys() - ALL_SCHEMAS.keys():
            raise KeyError(f"not payroll tables: {sorted(unknown)}")
        return PayrollTables(
            lambda table: (
                conform_to_schema(overrides[table], table)
                if table in overrides
                else self[table]
            )
        )

    @property
    def requests(self) -> DataFrame:
        """Report requests: ``bpronro, bprcparam2``."""
        return self["batch_proceso"]

    @property
    def runs(self) -> DataFrame:
        """Payroll runs with company and period: ``pronro, empnro, profecini, profecfin``."""
        return self["proceso"]

    @property
    def rules(self) -> DataFrame:
        """Mapping rules: ``repnro, confnrocol, conftipo, confval, confval2``."""
        return self["confrep"]

    @property
    def concepts(self) -> DataFrame:
        """Pay concepts and their codes: ``concnro, conccod``."""
        return self._code_list("concnro", "conccod")

    @property
    def structure_codes(self) -> DataFrame:
        """Codes of funds, insurers and cost centres, possibly several per structure: ``estrnro, nrocod``."""
        return self._code_list("estrnro", "nrocod")

    @property
    def document_types(self) -> DataFrame:
        """Document types and their abbreviations: ``tidnro, tidsigla``."""
        return self._code_list("tidnro", "tidsigla")

    @property
    def nationalities(self) -> DataFrame:
        """Nationalities with the home-country flag: ``nacionalnro, nacionaldefault``."""
        return self._code_list("nacionalnro", "nacionaldefault")

    @property
    def persons(self) -> DataFrame:
        """Employees: ``ternro, terape, terape2, ternom, tersex, nacionalnro``."""
        return self["tercero"]

    @property
    def documents(self) -> DataFrame:
        """Identity documents: ``ternro, tidnro, nrodoc``."""
        return self["ter_doc"]

    @property
    def hires(self) -> DataFrame:
        """Hire dates: ``ternro, altfec``."""
        return self._by_person("fases")

    @property
    def exits(self) -> DataFrame:
        """Employment terminations, from the additional table ``bajas``: ``ternro, altfec, bajfec``."""
        return self._by_person("bajas")

    @property
    def leaves(self) -> DataFrame:
        """Leaves of absence: ``ternro, elfechadesde, elfechahasta``."""
        return self._by_person("emp_lic")

    @property
    def assignments(self) -> DataFrame:
        """Effective-dated assignments of persons to structures: ``ternro, tenro, estrnro, htetdesde, htethasta``."""
        return self["his_estructura"]

    @property
    def payslips(self) -> DataFrame:
        """Payslips: ``cliqnro, pronro, ternro``."""
        return self._by_person("cabliq")

    @property
    def details(self) -> DataFrame:
        """Payslip details: ``cliqnro, concnro, dlimonto, dlicant``."""
        return self["detliq"]

    @property
    def accumulators(self) -> DataFrame:
        """Payslip subtotals: ``cliqnro, acunro, almonto``."""
        return self["acu_liq"]

    def _by_person(self, table: str) -> DataFrame:
        return self[table].withColumnRenamed("empleado", "ternro")

    def _code_list(self, key_col: str, value_col: str) -> DataFrame:
        return (
            self["catalogo"]
            .filter(F.isnotnull(key_col))
            .select(key_col, value_col)
            .distinct()
        )


def open_tables(
    read_source: Callable[[str], DataFrame], separate_lists: bool = False
) -> PayrollTables:
    """Open the payroll tables by name with ``read_source``. A missing table or column or an incompatible type raises.

    With ``separate_lists``, the source uses the payroll system's original sixteen tables: names in ``empleado``, and
    ``concepto``, ``estr_cod``, ``tipodocu`` and ``nacionalidad`` in place of ``catalogo``.
    """

    def read_or_raise(table: str) -> DataFrame:
        try:
            return read_source(table)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise SchemaError(f"there is no table {table}") from error
            raise

    def read_columns(table: str, columns: tuple[str, ...]) -> DataFrame:
        df = read_or_raise(table)
        if missing := set(columns) - set(map(str.lower, df.columns)):
            raise SchemaError(f"{table} has no column {min(missing)}")
        return df.select(*columns)

    def read_table(table: str) -> DataFrame:
        if separate_lists and table == "catalogo":
            lookup_dfs = (read_columns(*entry) for entry in CODE_LISTS.items())
            return reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                lookup_dfs,
            )
        if separate_lists and table == "tercero":
            names, persons = (read_columns(*entry) for entry in PERSON_TABLES.items())
            return names.join(persons, "ternro")
        return read_or_raise(table)

    return PayrollTables(lambda table: conform_to_schema(read_table(table), table))


def scan_payroll_tables(
    spark: SparkSession, folder: str, separate_lists: bool = False
) -> PayrollTables:
    """Open each ``<folder>/<table>.parquet``, a file or a folder of files. An empty folder reads as an empty table."""

    def read_parquet(table: str) -> DataFrame:
        try:
            return spark.read.parquet(table_path(folder, table))
        except AnalysisException as error:
            if (
                error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
                and table in ALL_SCHEMAS
            ):
                return spark.read.schema(ALL_SCHEMAS[table]).parquet(
                    table_path(folder, table)
                )
            raise

    return open_tables(read_parquet, separate_lists)


def scan_catalog_tables(
    spark: SparkSession, database: str, separate_lists: bool = False
) -> PayrollTables:
    """Open the payroll tables of a database in Spark's catalog."""
    return open_tables(lambda table: spark.table(f"{database}.{table}"), separate_lists)


def table_path(folder: str, table: str) -> str:
    """Return the Parquet path of ``table`` under ``folder``."""
    return f"{folder}/{table}.parquet"
