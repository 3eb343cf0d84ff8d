"""Registry of queries by name, and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from larder.queries import (
    baskets,
    features,
    ingest,
    models,
    recipes,
    reports,
    search,
    similar,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files("larder.queries") / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (
            ingest,
            features,
            models,
            search,
            recipes,
            similar,
            baskets,
            reports,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    """Return whether the query has reference SQL. ML, hashing and approximate queries cannot be expressed in SQL."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load a query's brute-force DuckDB reference SQL, which reads from views named after the tables.

    Each ``$name`` placeholder is replaced with the shared fragment ``sql/parts/name.sql``.
    """
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {
            part: load_reference_sql(f"parts/{part}").strip()
            for part in template.get_identifiers()
        }
    )
