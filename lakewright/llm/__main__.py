"""Run one corpus job: python -m lakewright.llm corpus JOB [options]."""

import sys
from collections.abc import Sequence

from lakewright import cli
from lakewright.llm import commands, queries


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified by the command-line arguments and return the exit code."""
    return cli.main(
        argv,
        cli.build_parser("python -m lakewright.llm", {"corpus": commands}, [queries]),
    )


if __name__ == "__main__":
    sys.exit(main())
