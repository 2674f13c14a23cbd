"""CLI with one subcommand per job. Options are derived from each job's keyword arguments."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from aftermath.errors import InputError, JobError
from aftermath.jobs import (
    exports,
    intake,
    profiles,
    refresh,
    releases,
    reports,
    requests,
    scoring,
    training,
)
from aftermath.queries.catalog import QUERIES
from aftermath.session import build_session
from aftermath.sources.outputs import OutputFolder
from aftermath.streaming.feed import FileStreamSource
from aftermath.streaming.incidents import stream_reports, stream_totals
from aftermath.streaming.requests import stream_features, stream_scores, stream_volume
from aftermath.streaming.scores import stream_latest_predictions, stream_release_errors


def run_query(
    spark: SparkSession, *, name: str, tables: str, output: str
) -> OutputFolder:
    """Run a predefined query on a folder of tables and publish the result under the query name."""
    if name not in QUERIES:
        raise JobError(
            f"There is no query '{name}'. Choose from: {', '.join(sorted(QUERIES))}."
        )
    out = OutputFolder(spark, output)
    out.write(name, QUERIES[name](spark, tables))
    return out.publish()


def locate(spark: SparkSession, *, output: str) -> OutputFolder:
    """List the paths of the currently published datasets in an output folder."""
    out = OutputFolder(spark, output)
    if not out.version:
        raise InputError(f"Nothing has been published in {output}.")
    return out


COMMANDS: dict[str, Callable[..., OutputFolder]] = {
    "full-refresh": refresh.full_refresh,
    "import-incidents": exports.import_incidents,
    "import-clustered": exports.import_clustered,
    "import-profiles": exports.import_profiles,
    "export-incidents": exports.export_incidents,
    "clean-reports": intake.clean_reports,
    "merge-reports": intake.merge_reports,
    "refresh-totals": intake.refresh_totals,
    "dashboard-report": reports.dashboard_report,
    "risk-report": reports.risk_report,
    "publish-profile-summary": reports.publish_profile_summary,
    "build-cube": reports.build_cube,
    "build-profiles": profiles.build_profiles,
    "summarize-profiles": profiles.summarize_profiles,
    "build-vocabulary": training.build_vocabulary,
    "train-model": training.train_model,
    "check-releases": releases.check_release_folders,
    "promote-model": releases.promote_model,
    "retrain-and-promote": releases.retrain_and_promote,
    "validate-requests": requests.validate_requests,
    "validate-entries": requests.validate_entries,
    "encode-entries": requests.encode_entries,
    "score-requests": scoring.score_requests,
    "score-form-entries": scoring.score_form_entries,
    "predict-open-incidents": scoring.predict_open_incidents,
    "format-scores": scoring.format_scores,
    "stream-scores": stream_scores,
    "stream-features": stream_features,
    "stream-volume": stream_volume,
    "stream-reports": stream_reports,
    "stream-totals": stream_totals,
    "stream-latest-predictions": stream_latest_predictions,
    "stream-release-errors": stream_release_errors,
    "query": run_query,
    "locate": locate,
}

_FEED_OPTIONS = ("feed", "bytes_per_batch", "interval", "partitions")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and print the paths of its output datasets."""
    options = vars(_build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    if "feed" in options:
        options["feed"] = FileStreamSource(*map(options.pop, _FEED_OPTIONS))
    try:
        out = job(spark or build_session(), **options)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    for name in out.names:
        print(name, *out.paths(name), sep="\t")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "aftermath", description="Security incident analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.annotation is FileStreamSource:
        parser.add_argument(
            flag, required=True, help="the folder that receives Parquet files"
        )
        parser.add_argument(
            "--bytes-per-batch", type=int, help="default: 128 MB for each core"
        )
        parser.add_argument(
            "--interval", help="keep running at this pace, such as '30 seconds'"
        )
        parser.add_argument("--partitions", type=int, help="the number of state stores")
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif default is parameter.empty:
        parser.add_argument(flag, required=True)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
