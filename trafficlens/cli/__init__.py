"""Web-traffic and abuse analytics on Spark. Every path may be local, on HDFS or in a bucket."""

import argparse
import logging
from collections.abc import Sequence

from trafficlens.cli import reports, stores, streams
from trafficlens.session import build_session

COMMANDS = (*reports.COMMANDS, *stores.COMMANDS, *streams.COMMANDS)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its output location. On invalid input, exit with an error message and status 1."""
    parser = argparse.ArgumentParser("trafficlens", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for command in COMMANDS:
        command.register(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trafficlens").setLevel(logging.INFO)
    spark = build_session(f"trafficlens {args.command.name}")
    try:
        output_path = args.command.run(spark, args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    print(f"results are in {output_path or args.output}")
