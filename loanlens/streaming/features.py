"""Incrementally updated history features. There is no watermark because late rows must never be dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanlens.operators.joins import get_semi_join_keys
from loanlens.operators.rollup import join_child_summaries
from loanlens.plans.history import BUREAU_BALANCE, INSTALLMENTS, aggregate_loan_status
from loanlens.sources.scratch import materialize
from loanlens.sources.streams import stream_table
from loanlens.streaming.job import (
    RunningStream,
    StreamJob,
    upsert_batch,
    empty_frame_like,
)
from loanlens.tables import APPLICANT_ID, BUREAU_LOAN_ID, COLUMNS, to_ddl


def maintain_payment_features(job: StreamJob) -> RunningStream:
    """Incrementally update payment features. The state holds one row of running totals per applicant."""
    features_df = INSTALLMENTS.rollup.apply(_stream(job, INSTALLMENTS.table))
    return job.keep_current(features_df, "installment_features", [APPLICANT_ID])


def maintain_bureau_status_features(
    job: StreamJob, bureau_df: DataFrame
) -> RunningStream:
    """Incrementally update the two-level status features for the applicants in the static ``bureau_df``.

    A mean of per-loan means cannot be updated from a new month alone, so the stream maintains loan-level
    aggregates and each micro-batch re-aggregates only the applicants whose loans changed.
    """
    loan_status_df = aggregate_loan_status(_stream(job, BUREAU_BALANCE.table))
    loan_table = job.table("loan_status", [BUREAU_LOAN_ID])
    feature_table = job.table("bureau_balance_features", [APPLICANT_ID])

    def aggregate_by_applicant(
        applicant_loans_df: DataFrame, summaries_df: DataFrame
    ) -> DataFrame:
        return BUREAU_BALANCE.rollup.apply(
            join_child_summaries(
                applicant_loans_df, summaries_df, APPLICANT_ID, BUREAU_LOAN_ID
            )
        )

    def write_batch(changed_loans_df: DataFrame, batch_no: int) -> None:
        upsert_batch(loan_table, changed_loans_df, batch_no)
        changed_keys_df = get_semi_join_keys(
            loan_table.upserted(batch_no), BUREAU_LOAN_ID
        )
        affected_applicants_df = materialize(
            bureau_df.join(changed_keys_df, BUREAU_LOAN_ID, "left_semi").select(
                APPLICANT_ID
            )
        )
        applicant_loans_df = bureau_df.select(APPLICANT_ID, BUREAU_LOAN_ID).join(
            get_semi_join_keys(affected_applicants_df, APPLICANT_ID),
            APPLICANT_ID,
            "left_semi",
        )
        applicant_loans_df = materialize(applicant_loans_df)
        summaries_df = loan_table.read().join(
            get_semi_join_keys(applicant_loans_df, BUREAU_LOAN_ID),
            BUREAU_LOAN_ID,
            "left_semi",
        )
        feature_table.upsert(
            aggregate_by_applicant(applicant_loans_df, summaries_df), batch_no
        )

    feature_table.upsert(
        aggregate_by_applicant(bureau_df, empty_frame_like(loan_status_df)), version=0
    )
    return RunningStream(job.start(loan_status_df, write_batch), feature_table.read)


def _stream(job: StreamJob, table: str) -> DataFrame:
    return stream_table(
        job.spark, job.source, to_ddl(COLUMNS[table]), job.files_per_batch
    )
