"""End-to-end jobs, grouped by domain.

A job is a function ``(spark, data_dir, ...) -> DataFrame`` in a domain's ``jobs`` module. It reads the tables
in ``data_dir`` and takes an ``output_dir`` if it writes output. Jobs that can be expressed in SQL have an
equivalent DuckDB query of the same name in the same package, and the tests compare their results.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name and ordered by domain."""
    domains = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    ]
    return discover_jobs(
        *[import_module(f"{__name__}.{domain}.jobs") for domain in domains]
    )


def load_equivalent_sql(name: str) -> str | None:
    """Load the named DuckDB query, expanding each ``{{other}}`` placeholder into a subquery. Return None if missing."""
    path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    if path is None:
        return None
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"({load_equivalent_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
