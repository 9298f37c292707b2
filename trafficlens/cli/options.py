"""Command declaration helpers and CLI options shared by multiple commands."""

import argparse
import inspect
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trafficlens.functions.times import REPORTING_ZONE
from trafficlens.operators.flags import Thresholds
from trafficlens.operators.owners import DOMESTIC_KEYWORDS, build_owner_lookup
from trafficlens.operators.parsing import LOG_PATTERN, LogFormat
from trafficlens.operators.rollup import DURATION_MODES, RollupRules
from trafficlens.operators.summary_files import DEFAULT_PATTERN
from trafficlens.sources.exports import FORMATS, read_as_text, read_owner_blocks
from trafficlens.sources.logs import find_logs, read_logs

Options = dict[str, dict]

LOG_OPTIONS = {"logs": dict(nargs="+", help="log files, folders or globs")}
ROOT_OPTIONS = {
    "--root": dict(
        help="folder that files are named against (default: that of the first run)"
    )
}
LOG_FORMAT_OPTIONS = {
    "--line-pattern": dict(
        default=LOG_PATTERN, help="regular expression with eight groups"
    ),
    "--zone": dict(
        default=REPORTING_ZONE, help="time zone of the results (default: %(default)s)"
    ),
}
RUN_DATE_OPTIONS = {
    "--run-date": dict(
        type=date.fromisoformat, required=True, help="the day that the run stands for"
    )
}
OWNER_OPTIONS = {
    "--owner-file": dict(required=True, help="CSV file of networks and their owners"),
    "--keywords": dict(
        nargs="*", default=DOMESTIC_KEYWORDS, help="parts of domestic owners' names"
    ),
}
ABUSE_LIST_OPTIONS = {
    "--abuse-list": dict(required=True, help="export with an ipAddress column"),
    "--list-format": dict(choices=FORMATS, default="csv"),
}
SUMMARY_OPTIONS = {
    "source": dict(help="folder of daily summaries"),
    "--pattern": dict(
        default=DEFAULT_PATTERN, help="file names to take (default: %(default)s)"
    ),
}
ROLLUP_OPTIONS = {
    "--duration-mode": dict(
        choices=DURATION_MODES,
        default="sum",
        help="add daily durations up, or span the sightings",
    ),
    **{
        f"--{name.replace('_', '-')}": dict(
            type=float, default=value, help=f"flags from {value} on"
        )
        for name, value in asdict(Thresholds()).items()
    },
}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand and its options. ``run`` may return a more specific output location."""

    run: Callable[[SparkSession, argparse.Namespace], object]
    options: tuple[Options, ...]
    epilog: str | None = None

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    def register(self, subparsers) -> None:
        description = inspect.getdoc(self.run)
        parser = subparsers.add_parser(
            self.name,
            help=description.splitlines()[0],
            description=description,
            epilog=self.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parser.set_defaults(command=self)
        parser.add_argument("--output", required=True, help="folder for the results")
        for group in self.options:
            for name, settings in group.items():
                parser.add_argument(name, **settings)


def command(
    *options: Options, epilog: str | None = None
) -> Callable[[Callable], Command]:
    """Return a decorator that wraps a ``(spark, args)`` function in a command of the same name."""
    return lambda run: Command(run, options, epilog)


def lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_logs(find_logs(spark, args.logs))


def build_log_format(args: argparse.Namespace) -> LogFormat:
    return LogFormat(args.line_pattern, args.zone)


def owners(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_owner_lookup(read_owner_blocks(spark, args.owner_file), args.keywords)


def abuse_list(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_as_text(spark, args.abuse_list, args.list_format)


def build_rollup_rules(args: argparse.Namespace) -> RollupRules:
    thresholds = Thresholds(
        **{name: getattr(args, name) for name in asdict(Thresholds())}
    )
    return RollupRules(args.duration_mode, thresholds)
