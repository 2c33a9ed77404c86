"""Command-line interface for the corpus jobs: ``python -m tablewright.llm --help``."""

from collections.abc import Sequence

from tablewright import cli
from tablewright.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected corpus job and show or save its result."""
    cli.main(
        argv,
        [jobs],
        description="Count, filter, deduplicate, score and pack a text corpus.",
    )


if __name__ == "__main__":
    main()
