"""Detect payslips with anomalous combinations of slot amounts.

A payslip's features are an indicator and a log total for each slot. A multivariate normal distribution fitted to
these learns, for instance, that the pension contribution correlates with the pension base and that public and
private health contributions are mutually exclusive. A high income alone is therefore not an anomaly, but a single
amount entered a hundred times too large is.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.operators.pivot import get_amounts_as_doubles, pivot_amount_slots
from payslate.plans.layout import AMOUNT_SLOTS
from payslate.plans.payroll import Payroll
from payslate.session import checkpoint

# Added to every variance, so that a slot is not flagged just for being rare or nearly constant.
_VARIANCE_FLOOR = 0.02


@dataclass(frozen=True)
class PayslipModel:
    """The feature mean and precision (inverse covariance) matrix of normal payslips."""

    slots: Sequence[int]
    mean: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(cls, payslips: DataFrame, slots: Sequence[int]) -> "PayslipModel":
        """Fit to payslips with pivoted ``slots`` in a single pass. Each task emits one partial Gram matrix."""
        n_features = 2 * len(slots) + 1

        def compute_gram_matrix(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((n_features, n_features))
            for batch in batches:
                totals = (
                    batch["totals"].flatten().to_numpy().reshape(batch.num_rows, -1)
                )
                features = np.column_stack(
                    [np.ones(len(totals)), totals > 0, np.log1p(totals)]
                )
                gram += features.T @ features
            yield pa.record_batch(
                {"cell": np.arange(gram.size), "product": gram.ravel()}
            )

        partial_sums = payslips.select(get_amounts_as_doubles(slots)).mapInArrow(
            compute_gram_matrix, "cell bigint, product double"
        )
        cells = (
            partial_sums.groupBy("cell")
            .agg(F.sum("product").alias("product"))
            .toArrow()
        )
        moments = np.zeros((n_features, n_features))
        moments.flat[cells["cell"].to_numpy()] = cells["product"].to_numpy()
        moments /= max(moments[0, 0], 1)

        mean = moments[0, 1:]
        covariance = moments[1:, 1:] - np.outer(mean, mean)
        return cls(slots, mean, np.linalg.inv(covariance + _noise_covariance(mean)))

    def score(self, payslips: DataFrame) -> DataFrame:
        """Add ``score`` (the Mahalanobis distance) and ``oddest_slot`` (the slot least explained by the others)."""
        slots = np.tile(np.int32(self.slots), 2)
        mean = self.mean
        precision = self.precision

        @F.arrow_udf("score double, oddest_slot int")
        def score_batch(batch: pa.Array) -> pa.Array:
            totals = batch.flatten().to_numpy().reshape(len(batch), -1)
            deviations = np.column_stack([totals > 0, np.log1p(totals)]) - mean
            weighted_deviations = deviations @ precision
            top_feature_idx = np.argmax(
                weighted_deviations**2 / np.diag(precision), axis=1
            )
            distance = np.sqrt(np.abs(np.sum(deviations * weighted_deviations, axis=1)))
            return pa.StructArray.from_arrays(
                [distance, slots[top_feature_idx]], ["score", "oddest_slot"]
            )

        scored = payslips.withColumn(
            "assessment", score_batch(get_amounts_as_doubles(self.slots))
        )
        return scored.select(*payslips.columns, "assessment.*")


def _noise_covariance(mean: np.ndarray) -> np.ndarray:
    """Return the covariance of benign noise: a slot appearing or disappearing at its typical amount, or amount drift."""
    presence_rate, mean_log = np.split(mean, 2)
    mean_log_if_present = np.divide(
        mean_log, presence_rate, out=np.zeros_like(mean_log), where=presence_rate > 0
    )
    identity = np.eye(len(mean_log_if_present))
    directions = np.block(
        [[identity, 0 * identity], [np.diag(mean_log_if_present), identity]]
    )
    return _VARIANCE_FLOOR * directions @ directions.T


def score_payslips(payroll: Payroll) -> DataFrame:
    """Fit the model to payslips that contribute to at least one slot, then score all payslips."""
    pivoted = pivot_amount_slots(
        payroll.fed_amounts(AMOUNT_SLOTS), ["cliqnro"], AMOUNT_SLOTS
    )
    payslips = checkpoint(payroll.tables.payslips.join(pivoted, "cliqnro", "left"))
    model = PayslipModel.fit(payslips.filter(F.isnotnull("amounts")), AMOUNT_SLOTS)
    scored = model.score(payslips).join(payroll.runs, "pronro", "left")
    return scored.select(
        "cliqnro", "ternro", "pronro", "empnro", "month", "score", "oddest_slot"
    )


def payslip_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return an anomaly score for each payslip's combination of slot amounts, along with its most anomalous slot."""
    return score_payslips(Payroll.in_folder(spark, folder))
