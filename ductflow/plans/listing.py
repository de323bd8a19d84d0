"""Discover the built-in queries and their expected-result SQL by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from ductflow import plans

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by function name."""
    queries = {}
    for package in _list_query_packages():
        module = import_module(f"{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))


def read_sql_files() -> dict[str, str]:
    """Return the contents of each ``.sql`` file, keyed by file stem."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _list_query_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }


def build_expected_sql(name: str) -> str:
    """Build the DuckDB query for ``name`` over the input tables, with its dependencies as CTEs."""
    sql_by_name = read_sql_files()
    ctes = {}

    def add_cte(cte_name: str) -> None:
        for line in _USES_PATTERN.findall(sql_by_name[cte_name]):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql_by_name[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _list_query_packages() -> list[str]:
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return [module.name for module in modules if module.ispkg]
