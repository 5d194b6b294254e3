"""Command-line interface: ``python -m loanlens JOB --raw FOLDER --store FOLDER --output FOLDER``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from loanlens.errors import UsageError
from loanlens.jobs import (
    comparison,
    explaining,
    features,
    ingest,
    quality,
    refresh,
    scoring,
    training,
    workflow,
)
from loanlens.jobs.project import Project
from loanlens.models.ensemble import TreeEnsemble
from loanlens.models.presets import COMPARISON_PRESETS, DEEP
from loanlens.models.store import load_model
from loanlens.plans.history import describe_features
from loanlens.session import build_session
from loanlens.sources.raw_folder import RawFolder
from loanlens.sources.reports import read_json_report, write_csv_report
from loanlens.sources.requests import read_requests
from loanlens.streaming.features import (
    maintain_bureau_status_features,
    maintain_payment_features,
)
from loanlens.streaming.job import StreamJob
from loanlens.streaming.quality import maintain_file_quality
from loanlens.streaming.scores import (
    append_record_scores,
    maintain_hourly_summary,
    maintain_latest_scores,
)

_STREAMING_JOBS = {
    "record-scores": lambda job, project, options: append_record_scores(
        job, _load_selected_model(project, options)
    ),
    "latest-scores": lambda job, project, options: maintain_latest_scores(
        job, _load_selected_model(project, options)
    ),
    "request-summary": lambda job, project, options: maintain_hourly_summary(
        job, _load_selected_model(project, options)
    ),
    "payment-features": lambda job, project, options: maintain_payment_features(job),
    "bureau-features": lambda job, project, options: maintain_bureau_status_features(
        job, project.raw.read("bureau")
    ),
    "file-quality": lambda job, project, options: maintain_file_quality(job),
}

_OPTIONS = {
    "--raw": {
        "required": True,
        "help": "folder of raw tables, as NAME.parquet or NAME.csv",
    },
    "--store": {"required": True, "help": "folder for derived tables and progress"},
    "--output": {
        "required": True,
        "help": "folder for models, predictions and reports",
    },
    "--encoding": {
        "default": "UTF-8",
        "help": "encoding of raw CSV tables, such as latin1 or cp1252",
    },
    "--no-quoted-line-breaks": {
        "action": "store_true",
        "help": "saves the scan of CSV tables that looks for them",
    },
    "--no-history": {
        "action": "store_true",
        "help": "use the application tables alone",
    },
    "--master": {"help": "Spark master, unless spark-submit sets it"},
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    },
    "--force": {"action": "store_true", "help": "rebuild stored tables"},
    "--from-start": {
        "action": "store_true",
        "help": "begin a new run instead of resuming the last one",
    },
    "--sample-rows": {
        "type": int,
        "help": "quick run on a class-preserving sample of this size",
    },
    "--presets": {
        "nargs": "+",
        "default": list(COMPARISON_PRESETS),
        "help": "names of the models to compare",
    },
    "--preset": {
        "default": DEEP.name,
        "help": "a preset name, or 'auto' for the winner of the comparison",
    },
    "--model": {"help": "model table; by default the one that the train job saved"},
    "--model-name": {"help": "which model, if the table holds several"},
    "--no-template": {
        "action": "store_true",
        "help": "deliver every applicant, even if there is a template",
    },
    "--requests": {
        "required": True,
        "help": "request log: a .parquet table or JSON lines",
    },
    "--with-history": {
        "action": "store_true",
        "help": "complete records from the stored history features",
    },
    "--landing": {
        "required": True,
        "help": "landing folder, or a .parquet table of (file_name, content)",
    },
    "name": {"choices": list(_STREAMING_JOBS)},
    "--source": {"required": True, "help": "folder to watch"},
    "--interval": {
        "help": "such as '1 minute'; without it the stream ends after what has arrived"
    },
    "--files-per-batch": {"type": int},
}
_COMMON_OPTIONS = (
    "--raw",
    "--store",
    "--output",
    "--encoding",
    "--no-quoted-line-breaks",
    "--master",
    "--conf",
)
_MODEL_OPTIONS = ("--model", "--model-name")

Job = Callable[[Project, Namespace], None]
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(handler: Job) -> Job:
        _JOBS[name] = handler, options
        return handler

    return register


@_register_job("workflow", "--from-start")
def _run_workflow(project: Project, options: Namespace) -> None:
    """run or resume all stages, from the raw tables to submission and reports"""
    workflow.run_workflow(project, options.from_start)


@_register_job("quality")
def _profile_raw_tables(project: Project, options: Namespace) -> None:
    """profile the raw tables and store the quality reports"""
    quality.report_quality(project.raw, project.reports).selectExpr(
        "inline(files)"
    ).show(truncate=False)


@_register_job("features", "--force")
def _build_features(project: Project, options: Namespace) -> None:
    """build the training and scoring tables with their history features"""
    features.build_feature_tables(project, options.force)
    read_json_report(
        project.spark, project.report(features.SHAPES_REPORT), features.SHAPES_SCHEMA
    ).show()


@_register_job("train", "--sample-rows", "--no-history")
def _train(project: Project, options: Namespace) -> None:
    """cross-validate the baseline, then fit and save it"""
    training.train_and_validate(project, sample_rows=options.sample_rows).show(
        truncate=False, vertical=True
    )


@_register_job("compare", "--presets", "--sample-rows", "--no-history")
def _compare_presets(project: Project, options: Namespace) -> None:
    """cross-validate several presets on the same folds and rank them"""
    comparison.compare(project, options.presets, options.sample_rows).show(
        truncate=False
    )


@_register_job("explain", "--preset", "--sample-rows", "--no-history")
def _explain(project: Project, options: Namespace) -> None:
    """fit a preset on numbers and categories and report its most influential inputs"""
    impact_df = explaining.explain(project, options.preset, options.sample_rows)
    impact_df.select("impact_rank", "feature", "mean_abs_shap").orderBy(
        "impact_rank"
    ).show(truncate=False)


@_register_job("charts")
def _build_chart_tables(project: Project, options: Namespace) -> None:
    """turn the stored reports into tables to plot"""
    workflow.run_stage(project, "charts")


@_register_job("score", "--no-template", "--no-history", *_MODEL_OPTIONS)
def _score(project: Project, options: Namespace) -> None:
    """score the pending applicants and write the submission"""
    model = _load_selected_model(project, options)
    scoring.deliver_submission(
        project, model, None if options.no_template else scoring.read_template(project)
    )


@_register_job("answer-requests", "--requests", *_MODEL_OPTIONS)
def _score_requests(project: Project, options: Namespace) -> None:
    """answer every logged request, or refuse it whole"""
    requests_df = read_requests(project.spark, options.requests)
    scoring.answer_requests(
        requests_df,
        _load_selected_model(project, options),
        project.predictions("requests"),
    )


@_register_job("score-records", "--requests", "--with-history", *_MODEL_OPTIONS)
def _score_records(project: Project, options: Namespace) -> None:
    """score the records of logged requests one by one, setting bad ones aside"""
    requests_df = read_requests(project.spark, options.requests)
    model = _load_selected_model(project, options)
    history = features.stored_history(project) if options.with_history else None
    scoring.store_record_scores(
        requests_df, model, project.predictions("records"), history
    )


@_register_job("profile-files", "--landing")
def _profile_files(project: Project, options: Namespace) -> None:
    """profile every landed CSV file"""
    ingest.profile_landing(project.spark, options.landing, project.reports).orderBy(
        "file_name"
    ).show(truncate=False)


@_register_job("describe-features", "--landing")
def _describe_features(project: Project, options: Namespace) -> None:
    """document the history features from the landed data dictionaries, read in the given encoding"""
    descriptions_df = describe_features(
        ingest.read_dictionary(project.spark, options.landing, options.encoding)
    )
    write_csv_report(
        descriptions_df, project.report("feature_dictionary.csv"), "feature_no"
    )


@_register_job("merge-applications", "--landing")
def _merge_applications(project: Project, options: Namespace) -> None:
    """merge landed new and corrected applications into the stored pending ones"""
    refresh.merge_applications(project, options.landing)


@_register_job("merge-payments", "--landing")
def _merge_payments(project: Project, options: Namespace) -> None:
    """merge landed payments into the stored payment features"""
    refresh.merge_payments(project, options.landing)


@_register_job("refresh", "--landing", *_MODEL_OPTIONS)
def _refresh(project: Project, options: Namespace) -> None:
    """merge landed applications and payments, and write a submission for all pending applicants"""
    scoring.merge_and_deliver(
        project, options.landing, _load_selected_model(project, options)
    )


@_register_job("rescore", "--landing", *_MODEL_OPTIONS)
def _rescore(project: Project, options: Namespace) -> None:
    """merge landed payments and rescore the applicants they belong to"""
    refresh.rescore_after_payments(
        project, options.landing, _load_selected_model(project, options)
    )


@_register_job(
    "stream", "name", "--source", "--interval", "--files-per-batch", *_MODEL_OPTIONS
)
def _stream(project: Project, options: Namespace) -> None:
    """run or resume a streaming job"""
    output_path, checkpoint_path = (
        project.table(f"streams/{options.name}/{subdir}")
        for subdir in ("output", "progress")
    )
    job = StreamJob(
        project.spark,
        options.source,
        output_path,
        checkpoint_path,
        options.files_per_batch,
        options.interval,
    )
    _STREAMING_JOBS[options.name](job, project, options).query.awaitTermination()


def _load_selected_model(project: Project, options: Namespace) -> TreeEnsemble:
    return load_model(
        project.spark, options.model or project.model(), options.model_name
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("loanlens", description="Loan-default analytics on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (handler, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*options, *_COMMON_OPTIONS):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanlens").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    raw = RawFolder(
        spark, options.raw, options.encoding, not options.no_quoted_line_breaks
    )
    handler, _ = _JOBS[options.job]
    try:
        handler(
            Project(
                raw, options.store, options.output, not vars(options).get("no_history")
            ),
            options,
        )
    except UsageError as error:
        raise SystemExit(f"loanlens {options.job}: {error}") from error
