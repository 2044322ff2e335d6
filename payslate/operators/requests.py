"""Parse report requests and find the payslips they select."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.functions.dates import parse_moment
from payslate.functions.text import integer_text, plain_id
from payslate.operators.lookups import filter_by_ids

# Rule set per payroll type. Unlisted types default to the standard rule set.
STANDARD_RULE_SET = 186
RULE_SETS = {1: STANDARD_RULE_SET, 2: 256, 3: 257}

VALID, MISSING = "valid", "missing"
_FIELD_COUNT = 6


def lookup_batch_request(requests: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
    """Return the requests with the given batch ids. Unknown ids are ignored."""
    return requests.filter(F.col("bpronro").isin(list(batch_ids)))


def route_report_variant(payroll_type: Column) -> Column:
    """Return the rule set used to declare a payroll type."""
    cases = (
        F.when(payroll_type == known_type, rule_set)
        for known_type, rule_set in RULE_SETS.items()
    )
    return F.coalesce(*cases, F.lit(STANDARD_RULE_SET))


def decode_requests(requests: DataFrame, day_first: bool = True) -> DataFrame:
    """Parse ``title@runs@company@start@end@type`` into typed columns, keeping the raw text.

    ``status`` is ``valid`` or names the first validation error. The decoded columns of an invalid request are all null.
    """
    fields = F.col("_fields")
    payroll_type = integer_text(F.get(fields, 5))
    decoded_cols = {
        "titulo": F.get(fields, 0),
        "runs": F.split(F.get(fields, 1), ","),
        "empresa": integer_text(F.get(fields, 2)),
        "fecha_desde": parse_moment(F.get(fields, 3), day_first),
        "fecha_hasta": parse_moment(F.get(fields, 4), day_first),
        "tipo_pago": payroll_type,
        "repnro": route_report_variant(payroll_type),
    }
    status = (
        F.when(F.isnull("bprcparam2"), MISSING)
        .when(F.size(fields) != _FIELD_COUNT, "bad_field_count")
        .when(F.isnull("empresa") | F.isnull("tipo_pago"), "bad_number")
        .when(F.isnull("fecha_desde") | F.isnull("fecha_hasta"), "bad_date")
        .otherwise(VALID)
    )
    is_valid = F.col("status") == VALID
    return (
        requests.withColumn("_fields", F.split("bprcparam2", "@"))
        .withColumns(decoded_cols)
        .withColumn("status", status)
        .select(
            "bpronro",
            "bprcparam2",
            "status",
            *(F.when(is_valid, F.col(name)).alias(name) for name in decoded_cols)
        )
    )


def filter_valid_requests(decoded_requests: DataFrame) -> DataFrame:
    """Return the decoded requests that passed validation."""
    return decoded_requests.filter(F.col("status") == VALID).drop(
        "bprcparam2", "status"
    )


def filter_invalid_requests(decoded_requests: DataFrame) -> DataFrame:
    """Return the invalid requests in the quarantine schema: ``bpronro, bprcparam2, status``."""
    return decoded_requests.filter(F.col("status") != VALID).select(
        "bpronro", "bprcparam2", "status"
    )


def explode_run_list(requests: DataFrame) -> DataFrame:
    """Return one row per valid request and requested run: ``bpronro, repnro, pronro``.

    A token identifies a run only if it is the id's plain decimal text. Duplicate tokens are ignored.
    """
    tokens = requests.select(
        "bpronro", "repnro", F.explode(F.array_distinct("runs")).alias("token")
    )
    return tokens.select(
        "bpronro", "repnro", plain_id(F.col("token")).alias("pronro")
    ).filter(F.isnotnull("pronro"))


def filter_payslips_by_runs(
    payslips: DataFrame, requested_runs: DataFrame
) -> DataFrame:
    """Return the payslips of ``requested_runs``, each once even if several requests list its run."""
    return filter_by_ids(payslips, requested_runs, "pronro")
