"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tarnflow.llm import runs
from tarnflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    operators = {
        name: function
        for name, function in inspect.getmembers(runs, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(prog="tarnflow.llm", description=__doc__)
    parser.add_argument("run", choices=operators)
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet and, where needed, labels and benchmark",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"tarnflow {args.run}")
    operators[args.run](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
