"""Run a corpus query by name: ``python -m balancete.llm document_toxicity --source IN --save OUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from balancete.llm import queries
from balancete.session import build_session

_OPTIONS = {
    "output": "new folder for the files that the query writes; without it they go when the application ends",
    "tokenizer_dir": "folder of the vocabulary files; by default that in TOKENIZER_DIR",
}


def _is_query(member: object) -> bool:
    """Return whether ``member`` is a query: a function that takes ``spark`` and ``source`` and returns a DataFrame."""
    type_hints = inspect.get_annotations(member) if inspect.isfunction(member) else {}
    return (
        type_hints.keys() - _OPTIONS.keys() == {"spark", "source", "return"}
        and type_hints["return"] == "DataFrame"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the query and save or print its result."""
    parser = argparse.ArgumentParser(
        prog="balancete.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, _is_query):
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.set_defaults(run=query)
        subparser.add_argument(
            "--source", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        for option in sorted(_OPTIONS.keys() & inspect.signature(query).parameters):
            subparser.add_argument(
                f"--{option.replace('_', '-')}", help=_OPTIONS[option]
            )

    options = vars(parser.parse_args(argv))
    run_query = options.pop("run")
    save_path = options.pop("save")
    result = run_query(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
