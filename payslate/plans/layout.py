"""Definitions of the declaration's 114 fields.

Each field specifies its type, the slots it reads and the expression that computes it from a line. The stored schema,
the final projection and the list of required slots are all derived from these definitions.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.functions import line_rules
from payslate.functions.dates import format_period
from payslate.functions.identity import decode_sex, flag_foreign_national, split_tax_id
from payslate.functions.money import MONEY
from payslate.operators.pivot import get_slot_amount, get_slot_code
from payslate.plans.options import DEFAULT_OPTIONS, DeclarationOptions

# Slots that are also used by other reports.
TAXABLE_INCOME = 10
PENSION_REGIME = 11
PENSION_FUND = 26
PENSION_BASE = 27
PENSION_CONTRIBUTION = 28
STATE_PENSION_CONTRIBUTION = 65
INSURABLE_INCOME = 100
COST_CENTRE = 105

# The leave version of slot n is slot n + 2000.
LEAVE_SLOT_OFFSET = 2000


@dataclass(frozen=True)
class Field:
    """Definition of one declaration column."""

    name: str
    type: str
    value: Callable[[DeclarationOptions], Column]
    default: int | str | None = None
    amounts: tuple[int, ...] = ()
    codes: tuple[int, ...] = ()
    first_line_only: bool = False
    keeps_time: bool = False


def _movement_code() -> Column:
    return F.col("codmovper")


def _amount_by_movement(slot: int) -> Column:
    return line_rules.switch_leave_slots(
        get_slot_amount(slot),
        get_slot_amount(slot + LEAVE_SLOT_OFFSET),
        _movement_code(),
    )


def _passthrough_field(name: str, data_type: str, source_col: str) -> Field:
    return Field(name, data_type, lambda _: F.col(source_col))


def _movement_date_field(name: str) -> Field:
    """Define a movement date field that preserves the time of day if the source has one."""
    return Field(name, "date", lambda _: F.col(name), keeps_time=True)


def _constant_field(name: str, data_type: str, value: int | str | None) -> Field:
    return Field(name, data_type, lambda _: F.lit(value))


def _period_field(name: str, date_col: str) -> Field:
    return Field(
        name,
        "string",
        lambda options: format_period(F.col(date_col), options.pad_period),
    )


def _code_field(name: str, slot: int, default: str | None = "0") -> Field:
    return Field(name, "string", lambda _: get_slot_code(slot), default, codes=(slot,))


def _amount_field(name: str, slot: int) -> Field:
    """Define an amount field that is repeated on all of an employee's lines."""
    return Field(
        name, MONEY, lambda _: get_slot_amount(slot), default=0, amounts=(slot,)
    )


def _first_line_amount_field(name: str, slot: int) -> Field:
    """Define an amount field that is populated only on a payslip's main line."""

    def build_expr(options: DeclarationOptions) -> Column:
        return line_rules.mask_first_line_slots(
            get_slot_amount(slot), _movement_code(), options.hire_is_first_line
        )

    return Field(
        name, MONEY, build_expr, default=0, amounts=(slot,), first_line_only=True
    )


def _leave_amount_field(name: str, slot: int) -> Field:
    """Define an amount field that reads a separate slot on leave lines."""
    return Field(
        name,
        MONEY,
        lambda _: _amount_by_movement(slot),
        default=0,
        amounts=(slot, slot + LEAVE_SLOT_OFFSET),
    )


def _unemployment_field(base_field: Field, shown_on_leave: bool) -> Field:
    """Wrap ``base_field`` so that it is populated only where unemployment insurance is declared."""

    def build_expr(options: DeclarationOptions) -> Column:
        income = _amount_by_movement(INSURABLE_INCOME)
        is_insured = line_rules.is_unemployment_insured(
            get_slot_code(PENSION_REGIME), income, options.insured_regime
        )
        return line_rules.gate_unemployment_insurance(
            base_field.value(options), is_insured, _movement_code(), shown_on_leave
        )

    slots = (
        *base_field.amounts,
        INSURABLE_INCOME,
        INSURABLE_INCOME + LEAVE_SLOT_OFFSET,
    )
    return Field(
        base_field.name,
        MONEY,
        build_expr,
        default=0,
        amounts=slots,
        codes=(PENSION_REGIME,),
    )


def _pension_fund(_: DeclarationOptions) -> Column:
    return line_rules.fallback_fund_code(
        get_slot_amount(PENSION_FUND), get_slot_code(PENSION_FUND)
    )


def _health_contract(options: DeclarationOptions) -> Column:
    return F.col("health_contract") if options.match_health_document else F.lit(None)


# The columns of the report table in schema order, with the slot numbers that the mapping rules use.
FIELDS = (
    # Header and identity
    _passthrough_field("bpronro", "bigint", "bpronro"),
    _passthrough_field("ternro", "bigint", "ternro"),
    _passthrough_field("num_linea", "bigint", "num_linea"),
    _passthrough_field("Titulo", "string", "titulo"),
    _constant_field("pliqnro_Desde", "int", None),
    _constant_field("pliqnro_hasta", "int", None),
    _passthrough_field("empnro", "bigint", "empnro"),
    Field("rut", "string", lambda _: split_tax_id(F.col("nrodoc"))[0]),
    Field("DV", "string", lambda _: split_tax_id(F.col("nrodoc"))[1]),
    _passthrough_field("Apellido", "string", "terape"),
    _passthrough_field("Apellido2", "string", "terape2"),
    _passthrough_field("Nombres", "string", "ternom"),
    Field("sexo", "string", lambda _: decode_sex(F.col("tersex"))),
    Field(
        "nacionalidad", "int", lambda _: flag_foreign_national(F.col("nacionaldefault"))
    ),
    _passthrough_field("tipo_pago", "int", "tipo_pago"),
    _period_field("Periodo_desde", "fecha_desde"),
    _period_field("Periodo_hasta", "fecha_hasta"),
    # Income, movement and family allowance
    _amount_field("renta_imp", 10),
    _code_field("reg_pre", 11, default=None),
    _code_field("TipTrabajador", 12, default=None),
    _amount_field("DiasTrab", 13),
    Field(
        "TipoDeLinea",
        "int",
        lambda options: line_rules.classify_line(
            _movement_code(), options.hire_is_first_line
        ),
    ),
    _passthrough_field("CodmovPer", "int", "codmovper"),
    _movement_date_field("fechadesde"),
    _movement_date_field("fechahasta"),
    Field(
        "TramoAsigFam",
        "string",
        lambda _: line_rules.decode_allowance_bracket(get_slot_amount(18)),
        amounts=(18,),
    ),
    _amount_field("NumCargasSim", 19),
    _amount_field("NumCargasMat", 20),
    _amount_field("NumCargasInv", 21),
    _first_line_amount_field("AsigFam", 22),
    _amount_field("AsigFamRetro", 23),
    _amount_field("ReintCarFam", 24),
    _constant_field("SolicSubsidioTrabJoven", "string", "N"),
    # Pension fund
    Field("CodAFP", MONEY, _pension_fund, default=0, amounts=(26,), codes=(26,)),
    _leave_amount_field("RentaImponibleAFP", 27),
    _first_line_amount_field("CotizObligAFP", 28),
    _leave_amount_field("AporteSIS", 29),
    _amount_field("CAVoluntaAFP", 30),
    _amount_field("RenImpSustAFP", 31),
    _amount_field("TasaPact", 32),
    _amount_field("AportIndem", 24),
    _constant_field("NumPeriodos", "int", 0),
    _constant_field("PeriDesdeAFP", "string", None),
    _constant_field("PeriHastaAFP", "string", None),
    Field(
        "PuesTrabPesado",
        "string",
        lambda _: line_rules.truncate_job_title(get_slot_code(37)),
        default="",
        codes=(37,),
    ),
    _amount_field("PorcCotizTrabPesa", 38),
    _amount_field("CotizTrabPesa", 39),
    # Voluntary savings and voluntary members, which are not declared
    _constant_field("InstAutAPV", "int", 0),
    _constant_field("NumContratoAPVI", "int", 0),
    _constant_field("ForPagAPV", "int", 0),
    _constant_field("CotizAPV", "int", 0),
    _constant_field("CotizDepConv", "int", 0),
    _constant_field("CodInstAutorizadaAPVC", "int", 0),
    _constant_field("NumContratoAPVC", "int", 0),
    _constant_field("FPagoAPVC", "int", 0),
    _constant_field("CotizTrabajadorAPVC", "int", 0),
    _constant_field("CotizEmpleadorAPVC", "int", 0),
    _constant_field("RUTAfVolunt", "string", ""),
    _constant_field("DVAfVolunt", "string", ""),
    _constant_field("ApePatVolunt", "string", ""),
    _constant_field("ApeMatVolunt", "string", ""),
    _constant_field("NombVolunt", "string", ""),
    _constant_field("CodMovPersVolunt", "int", 0),
    _constant_field("FecDesdeVolunt", "date", None),
    _constant_field("FecHastaVolunt", "date", None),
    _constant_field("CodAFPVolunt", "int", 0),
    _constant_field("MontoCapVolunt", "int", 0),
    _constant_field("MontoAhorroVolunt", "int", 0),
    _constant_field("NumPerVolunt", "int", 0),
    # State pension regime, severance and public health
    _code_field("CodCaReg", 62),
    _amount_field("TasaCotCajPrev", 63),
    _first_line_amount_field("RentaImpIPS", 64),
    _amount_field("CotizObligINP", 65),
    _amount_field("RentImpoDesah", 66),
    _code_field("CodCaRegDesah", 67),
    _amount_field("TasaCotDesah", 68),
    _amount_field("CotizDesah", 69),
    _first_line_amount_field("CotizFonasa", 70),
    _amount_field("CotizAccTrab", 71),
    _amount_field("BonLeyInp", 72),
    _amount_field("DescCargFam", 73),
    _amount_field("BonosGobierno", 74),
    # Private health insurance
    _code_field("CodInstSal", 75),
    Field("NumFun", "string", _health_contract, default="0"),
    _amount_field("RentaImpIsapre", 77),
    _amount_field("MonPlanIsapre", 78),
    _amount_field("CotizPact", 79),
    _amount_field("CotizObligIsapre", 80),
    _amount_field("CotizAdicVolun", 81),
    _amount_field("MontoGarantiaSaludGES", 82),
    # Family compensation fund
    _code_field("CodCCAF", 83),
    _first_line_amount_field("RentaImponibleCCAF", 84),
    _amount_field("CredPerCCAF", 85),
    _amount_field("DescDentCCAF", 86),
    _amount_field("DescLeasCCAF", 87),
    _amount_field("DescVidaCCAF", 88),
    _amount_field("OtrosDesCCAF", 89),
    _first_line_amount_field("CotCCAFnoIsapre", 90),
    _amount_field("DesCarFamCCAF", 91),
    _amount_field("OtrosDesCCAF1", 92),
    _amount_field("OtrosDesCCAF2", 93),
    _amount_field("BonosGobiernoCCAF", 94),
    _code_field("CodigoSucursalCCAF", 95),
    # Work-accident insurance
    _code_field("CodMut", 96),
    _leave_amount_field("RentaimpMut", 97),
    _leave_amount_field("CotizAccTrabMut", 98),
    _code_field("SucPagMut", 99, default=None),
    # Unemployment insurance, payer and cost centre
    _unemployment_field(_leave_amount_field("RentTotImp", 100), shown_on_leave=True),
    _unemployment_field(_amount_field("AporTrabSeg", 101), shown_on_leave=False),
    _unemployment_field(_leave_amount_field("AporEmpSeg", 102), shown_on_leave=True),
    _constant_field("RutPag", "int", 0),
    _constant_field("DVPag", "string", None),
    _code_field("CentroCosto", 105, default=None),
    _constant_field("auxdeci", "int", 0),
)
_OWN_INDEMNITY_FIELD = _amount_field("AportIndem", 33)

REPORT_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in FIELDS)
# Movement dates are stored as timestamps so that one store can accept sources with and without a time of day.
STORED_SCHEMA = ", ".join(
    f"{field.name} {'timestamp_ntz' if field.keeps_time else field.type}"
    for field in FIELDS
)
AMOUNT_SLOTS = sorted(
    {slot for field in (*FIELDS, _OWN_INDEMNITY_FIELD) for slot in field.amounts}
)
CODE_SLOTS = sorted({slot for field in FIELDS for slot in field.codes})


def get_report_fields(
    options: DeclarationOptions = DEFAULT_OPTIONS, names: Iterable[str] | None = None
) -> list[Field]:
    """Return the named fields (case-insensitive) for ``options``, or all fields in schema order by default."""
    fields_by_name = {field.name.lower(): field for field in FIELDS}
    if options.indemnity_own_slot:
        fields_by_name["aportindem"] = _OWN_INDEMNITY_FIELD
    return [fields_by_name[name.lower()] for name in names or fields_by_name]


def get_amount_slots(fields: Iterable[Field]) -> list[int]:
    """Return the amount slots required by ``fields``, in ascending order."""
    return sorted({slot for field in fields for slot in field.amounts})


def get_code_slots(fields: Iterable[Field]) -> list[int]:
    """Return the code slots required by ``fields``, in ascending order."""
    return sorted({slot for field in fields for slot in field.codes})


def project_report_layout(
    lines: DataFrame,
    fields: Iterable[Field],
    options: DeclarationOptions = DEFAULT_OPTIONS,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns from ``lines``, followed by the computed ``fields``."""
    return lines.select(*keep, *(_field_to_column(field, options) for field in fields))


@cache
def _field_to_column(field: Field, options: DeclarationOptions) -> Column:
    expr = line_rules.default_missing_slots(field.value(options), field.default)
    return (expr if field.keeps_time else expr.cast(field.type)).alias(field.name)
