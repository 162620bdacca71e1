"""CLI for training data preparation: ``python -m emberwatch.llm <command> --input <tables> --output <directory>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from emberwatch.llm import queries
from emberwatch.session import get_session

COMMANDS = {
    "format-chats": queries.formatted_conversations,
    "cut-repeats": queries.repeated_passages,
    "score-language": queries.language_model_scores,
    "find-near-copies": queries.near_duplicates,
    "find-contamination": queries.benchmark_contamination,
    "judge-quality": queries.quality_verdicts,
    "judge-urls": queries.url_verdicts,
    "plan-mix": queries.source_mix,
    "score-quality": queries.quality_scores,
    "find-secrets": queries.secret_findings,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator on a directory of corpus tables and write the result as Parquet. Never overwrites output."""
    parser = argparse.ArgumentParser(
        prog="emberwatch.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    COMMANDS[args.command](get_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
