"""Registry of named jobs and the reference SQL queries that define their expected results."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_JOB_PACKAGES = ("plans", "streaming")
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import the listing job modules and return all registered jobs, keyed by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_jobs)


def load_reference_queries() -> dict[str, str]:
    """Load the DuckDB queries that compute expected results independently of the Spark code.

    Each query is in a ``sql`` directory next to the code it checks. Dependencies listed on its ``-- uses:`` line are
    prepended as CTEs, so every returned query needs only the input tables.
    """
    paths = (
        path
        for name in _JOB_PACKAGES
        for path in (_PACKAGE_DIR / name).rglob("sql/*.sql")
    )
    queries = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep for line in _USES.findall(queries[name]) for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in (*resolve_dependencies(dep), dep)
            )
        )

    def build_standalone_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{queries[cte]})"
            for cte in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_standalone_query(name) for name in sorted(queries)}
