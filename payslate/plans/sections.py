"""Per-section declaration reports across all valid requests, as each institution checks only its own fields."""

from pyspark.sql import DataFrame, SparkSession

from payslate.plans.batches import Batches
from payslate.plans.declaration import build_section


def report_identity_section(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title, tax id, names, sex, nationality, payroll type and periods for each line."""
    names = "titulo rut dv apellido apellido2 nombres sexo nacionalidad tipo_pago periodo_desde periodo_hasta"
    return _section(spark, folder, names)


def report_family_allowance_section(spark: SparkSession, folder: str) -> DataFrame:
    """Return the taxable income, regime, days worked and family allowance fields for each line."""
    names = """renta_imp reg_pre tiptrabajador diastrab tramoasigfam numcargassim numcargasmat numcargasinv
               asigfam asigfamretro reintcarfam"""
    return _section(spark, folder, names)


def report_pension_section(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pension fund, base, contribution and heavy work fields for each line."""
    names = """codafp rentaimponibleafp cotizobligafp aportesis cavoluntaafp renimpsustafp tasapact aportindem
               puestrabpesado porccotiztrabpesa cotiztrabpesa"""
    return _section(spark, folder, names)


def report_state_regime_section(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state pension, severance and public health fields for each line."""
    names = """codcareg tasacotcajprev rentaimpips cotizobliginp rentimpodesah codcaregdesah tasacotdesah cotizdesah
               cotizfonasa cotizacctrab bonleyinp desccargfam bonosgobierno"""
    return _section(spark, folder, names)


def report_health_section(spark: SparkSession, folder: str) -> DataFrame:
    """Return the private health insurer, plan and contributions for each line."""
    names = """codinstsal numfun rentaimpisapre monplanisapre cotizpact cotizobligisapre cotizadicvolun
               montogarantiasaludges"""
    return _section(spark, folder, names)


def report_compensation_fund_section(spark: SparkSession, folder: str) -> DataFrame:
    """Return the family compensation fund, income, loans, deductions and branch for each line."""
    names = """codccaf rentaimponibleccaf credperccaf descdentccaf descleasccaf descvidaccaf otrosdesccaf
               cotccafnoisapre descarfamccaf otrosdesccaf1 otrosdesccaf2 bonosgobiernoccaf codigosucursalccaf"""
    return _section(spark, folder, names)


def report_accident_insurance_section(spark: SparkSession, folder: str) -> DataFrame:
    """Return the work-accident insurer, base and contribution for each line. Leave lines use separate amounts."""
    return _section(spark, folder, "codmut rentaimpmut cotizacctrabmut sucpagmut")


def report_unemployment_section(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unemployment insurance fields, masked by regime and movement, and the cost centre for each line."""
    return _section(spark, folder, "renttotimp aportrabseg aporempseg centrocosto")


def _section(spark: SparkSession, folder: str, names: str) -> DataFrame:
    return build_section(Batches.in_folder(spark, folder), names.split())
