"""Tests that validate the models against exact solutions, held-out months and injected errors."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from payslate import Payroll, scan_payroll_tables
from payslate.models import (
    income_forecast,
    leave_risk,
    pay_index,
    pay_segments,
    payslip_anomalies,
    pension_rates,
)
from tests.payrolls import MARCH, make_march_payroll
from tests.support import append_to_tables, make_dataframe, collect_sorted_rows, run_sql

INCOME_SCHEMA = "ternro bigint, month date, income decimal(19,4)"


def area_under_curve(scores, labels) -> float:
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_pay_index_matches_exact_least_squares_fit(spark):
    rng = random.Random(1)
    months = [date(2024, month, 1) for month in range(1, 13)]
    connected_rows = [
        (person_id, person_id % 7 + offset, rng.randint(1, 10**7))
        for person_id in range(40)
        for offset in range(person_id % 4)
    ]
    disconnected_rows = [(100, 10, 5), (100, 11, 6)]
    design_matrix = np.zeros((len(connected_rows), 40 + 9))
    for row, (person_id, month, _) in zip(design_matrix, connected_rows):
        row[[person_id, 40 + month]] = 1
    month_effects = np.linalg.lstsq(
        design_matrix, np.log([income for _, _, income in connected_rows])
    )[0][40:]

    incomes = make_dataframe(
        spark,
        INCOME_SCHEMA,
        [
            (person_id, months[month], income)
            for person_id, month, income in connected_rows + disconnected_rows
        ],
    )
    assert collect_sorted_rows(pay_index.fit_pay_index(incomes, months[::-1])) == [
        *(
            (
                months[month],
                design_matrix[:, 40 + month].sum(),
                pytest.approx(100 * np.exp(effect - month_effects[0]), rel=1e-9),
            )
            for month, effect in enumerate(month_effects)
        ),
        (months[10], 1, None),
        (months[11], 1, None),
    ]


def test_pension_rate_is_lowest_rate_minimizing_absolute_error(spark, tmp_path):
    payslip_amounts = [
        (1000, 100),
        (3000, 330),
        (2000, 240),
        (1000, 130),
        (1000, 11_000),
        (0, 5),
        (500, None),
    ]
    folder = append_to_tables(
        tmp_path,
        proceso=[(1, 1, *MARCH)],
        confrep=[
            (186, 27, "AC", 1, None),
            (186, 28, "AC", 2, None),
            (186, 26, "CTE", 8, None),
        ],
        cabliq=[
            (payslip_id, 1, payslip_id) for payslip_id in range(len(payslip_amounts))
        ],
        acu_liq=[
            (payslip_id, 1 + i, amount)
            for payslip_id, amounts in enumerate(payslip_amounts)
            for i, amount in enumerate(amounts)
        ],
    )
    expected_rate = (
        min(
            range(2000),
            key=lambda rate: sum(
                abs(1000 * contribution - rate * base)
                for base, contribution in payslip_amounts[:5]
            ),
        )
        / 1000
    )
    assert collect_sorted_rows(pension_rates.fit_pension_rates(spark, folder)) == [
        ("8", 5, pytest.approx(expected_rate))
    ]


def test_leave_risk_beats_baselines_on_held_out_quarter(spark, data_dir):
    predictions = (
        leave_risk.leave_risk_model(spark, str(data_dir / "sf0.1"))
        .toPandas()
        .sort_values("ternro")
    )
    expected = run_sql(
        data_dir / "sf0.1",
        """SELECT empleado AS ternro, count(*) FILTER (elfechadesde < '2024-10-01') AS earlier_leaves,
                  count(*) FILTER (elfechadesde BETWEEN '2024-10-01' AND '2024-12-31') > 0 AS took_leave
           FROM (SELECT DISTINCT empleado FROM cabliq JOIN proceso USING (pronro)
                 WHERE empleado IS NOT NULL AND date_trunc('month', profecfin) = '2024-09-01')
           LEFT JOIN emp_lic USING (empleado)
           GROUP BY ALL ORDER BY ALL""",
    )
    assert predictions[expected.column_names].to_dict("records") == expected.to_pylist()
    labels = predictions.took_leave
    assert predictions.probability.between(0, 1).all()
    assert area_under_curve(predictions.probability, labels) >= area_under_curve(
        predictions.earlier_leaves, labels
    )
    assert ((predictions.probability - labels) ** 2).mean() < 0.95 * labels.var(ddof=0)


def test_leave_risk_has_no_data_leakage_past_cutoff(spark, data_dir):
    tables = scan_payroll_tables(spark, str(data_dir / "sf0.01"))
    cutoff = date(2024, 7, 1)
    pre_cutoff_tables = tables.replacing(
        emp_lic=tables["emp_lic"]
        .filter(F.col("elfechadesde") < cutoff)
        .withColumn("elfechahasta", F.lit(cutoff)),
        fases=tables["fases"].filter(F.col("altfec") < cutoff),
        proceso=tables.runs.filter(F.col("profecfin") < cutoff),
    )
    training_label = F.when(F.col("quarters_back") > 0, F.col("took_leave"))
    full_df, pre_cutoff_df = (
        leave_risk.build_leave_examples(Payroll(source), cutoff)
        for source in (tables, pre_cutoff_tables)
    )
    assert collect_sorted_rows(
        full_df.withColumn("took_leave", training_label)
    ) == collect_sorted_rows(pre_cutoff_df.withColumn("took_leave", training_label))


def test_leave_risk_examples_cover_four_years_of_quarters(spark, tmp_path):
    end_dates = [date(2021 + i // 12, 1 + i % 12, 28) for i in range(48)]
    source = append_to_tables(
        tmp_path,
        proceso=[
            (run_id, 1, None, end_date) for run_id, end_date in enumerate(end_dates)
        ],
        cabliq=[(run_id, run_id, 1) for run_id in range(48)],
        emp_lic=[(1, "2021-05-05", None)],
    )
    examples = leave_risk.build_leave_examples(
        Payroll.in_folder(spark, source), date(2025, 1, 1)
    )
    assert collect_sorted_rows(examples, "quarters_back", "took_leave") == [
        (quarters_back, quarters_back == 15) for quarters_back in range(16)
    ]


def test_pay_segments_form_five_compact_clusters(spark, data_dir):
    segmented = (
        pay_segments.employee_pay_segments(spark, str(data_dir / "sf0.01"))
        .toPandas()
        .sort_values("ternro")
    )
    expected_profiles = run_sql(
        data_dir / "sf0.01",
        """SELECT empleado AS ternro, ln(1 + sum(greatest(dlimonto, 0)) / count(DISTINCT cliqnro)) AS credits,
                  ln(1 - sum(least(dlimonto, 0)) / count(DISTINCT cliqnro)) AS debits,
                  count(*) / count(DISTINCT cliqnro) AS items
           FROM cabliq JOIN detliq USING (cliqnro) WHERE empleado IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    ).to_pandas()
    np.testing.assert_allclose(segmented[expected_profiles.columns], expected_profiles)

    features = segmented[pay_segments.FEATURES]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(segmented.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segmented.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(scaled_features)), segmented.segment].sum()
        <= 0.5 * scaled_features.size
    )


def test_forecast_beats_previous_income_baseline(spark, data_dir):
    log_incomes = np.log(
        income_forecast.forecast_taxable_income(spark, str(data_dir / "sf0.1"))
        .toPandas()
        .astype(float)
    )
    assert len(log_incomes) > 1000
    assert np.isfinite(log_incomes.forecast).all()
    assert (log_incomes.forecast - log_incomes.actual).abs().mean() <= 0.9 * (
        log_incomes.previous - log_incomes.actual
    ).abs().mean()


@pytest.mark.parametrize("actual", [1, 10**9])
def test_forecast_learns_seasonality_without_target_leakage(spark, actual):
    months = [date(2023 + i // 12, 1 + i % 12, 1) for i in range(23)]
    history_rows = [
        (person_id, month, 100 * person_id * (1 + (month.month == 12)))
        for person_id in (1, 2)
        for month in months
    ]
    target_rows = [(person_id, date(2024, 12, 1), actual) for person_id in (1, 3)]
    forecasts = income_forecast.backtest_latest_month(
        make_dataframe(spark, INCOME_SCHEMA, history_rows + target_rows)
    )
    assert collect_sorted_rows(forecasts) == [(1, 100, actual, pytest.approx(200))]


def test_forecast_uses_incomes_older_than_three_years(spark):
    def compute_forecast(old_income):
        constant_rows = [
            (person_id, months_back, 100)
            for person_id in (1, 2)
            for months_back in range(1, 61)
        ]
        rising_rows = [
            (3, months_back, 500 - months_back if months_back <= 36 else old_income)
            for months_back in range(1, 61)
        ]
        history = make_dataframe(
            spark,
            "ternro bigint, months_back int, income decimal(19,4)",
            constant_rows + rising_rows,
        )
        return collect_sorted_rows(income_forecast.forecast_incomes(history))[-1][-1]

    assert compute_forecast(900) > compute_forecast(100) + 1


def test_anomaly_scoring_detects_injected_errors_and_identifies_their_slot(
    spark, data_dir
):
    tables = scan_payroll_tables(spark, str(data_dir / "sf0.01"))
    should_corrupt = F.expr("acunro = 2 AND almonto > 0 AND cliqnro % 211 = 0")
    corrupted_amount = (
        F.when(should_corrupt, F.col("almonto") * 100)
        .otherwise(F.col("almonto"))
        .cast("decimal(19,4)")
    )
    corrupted_tables = tables.replacing(
        acu_liq=tables.accumulators.withColumn("almonto", corrupted_amount)
    )
    scored = payslip_anomalies.score_payslips(Payroll(corrupted_tables)).toPandas()

    is_corrupted = scored.cliqnro.isin(
        [row.cliqnro for row in tables.accumulators.filter(should_corrupt).collect()]
    )
    assert len(scored) == tables.payslips.count()
    assert is_corrupted.sum() > 20
    assert area_under_curve(scored.score, is_corrupted) > 0.95
    assert (scored.oddest_slot[is_corrupted] == 27).mean() > 0.9


@pytest.mark.parametrize(
    ("model", "rows_from_one_month"),
    [
        (pay_index.constant_staff_pay_index, 1),
        (leave_risk.leave_risk_model, 0),
        (pay_segments.employee_pay_segments, 7),
        (income_forecast.forecast_taxable_income, 0),
        (payslip_anomalies.payslip_anomaly_model, 8),
    ],
)
def test_models_handle_missing_history_and_zero_variance(
    spark, tmp_path, model, rows_from_one_month
):
    assert collect_sorted_rows(model(spark, append_to_tables(tmp_path / "empty"))) == []
    assert (
        len(
            collect_sorted_rows(
                model(
                    spark, append_to_tables(tmp_path / "march", **make_march_payroll())
                ).dropna()
            )
        )
        == rows_from_one_month
    )
