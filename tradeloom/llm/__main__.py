"""Prepare a text corpus for training language models."""

from collections.abc import Sequence

from tradeloom import llm
from tradeloom.cli import Program
from tradeloom.jobs import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    Program("python -m tradeloom.llm", __doc__, discover_jobs(llm)).run(argv)


if __name__ == "__main__":
    main()
