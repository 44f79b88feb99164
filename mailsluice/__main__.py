"""Run a built-in query: ``python -m mailsluice <query> <input table directory>``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import datetime

from mailsluice import plans
from mailsluice.session import build_session


def ready_made_queries() -> dict[str, Callable]:
    """Return the ``mailsluice.plans`` functions whose first parameters are ``spark`` and ``folder``, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> None:
    """Run the selected query and write the result as Parquet, or show its first rows."""
    parser = argparse.ArgumentParser(prog="mailsluice")
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for name, query in ready_made_queries().items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("tables", help="folder that holds the input tables")
        subparser.add_argument("--output", help="new folder for the result")
        for param in list(inspect.signature(query).parameters.values())[2:]:
            arg_type = datetime.fromisoformat if param.annotation is datetime else str
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=arg_type,
                default=param.default,
            )
        subparser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query, input_dir, output_dir = (
        options.pop(name) for name in ("query", "tables", "output")
    )
    result_df = query(build_session(), input_dir, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
