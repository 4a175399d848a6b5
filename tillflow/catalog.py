"""Discover the built-in jobs and load their reference SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = (
    "plans",
    "streaming",
    "quality",
    "reports",
    "risk",
    "estimates",
    "models",
)
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    jobs = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"tillflow.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(name, member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def load_sql_statements() -> dict[str, str]:
    """Load the DuckDB reference queries over the input tables, keyed by job or view name.

    The queries live in the ``sql`` directory of each job's package. They define the expected
    output that the jobs are tested against, and favor clarity over scalability.
    """
    templates = {}
    for package_name in ("operators", *_JOB_PACKAGES):
        sql_dir = files(f"tillflow.{package_name}") / "sql"
        if sql_dir.is_dir():
            for file in sql_dir.iterdir():
                templates[file.name.removesuffix(".sql")] = file.read_text(
                    encoding="utf-8"
                )
    return {name: fill_placeholders(sql, templates) for name, sql in templates.items()}


def fill_placeholders(sql: str, statements: dict[str, str]) -> str:
    """Recursively replace each ``{name}`` placeholder with the named statement as a subquery."""
    return _PLACEHOLDER.sub(
        lambda match: f"(\n{fill_placeholders(statements[match[1]], statements)})", sql
    )
