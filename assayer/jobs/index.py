"""Discover jobs by name and load their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from assayer import jobs

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in the jobs package that require only ``spark`` and ``data_dir``, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            required_params = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            if required_params == ["spark", "data_dir"] and not name.startswith("_"):
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query from the SQL file next to its module, or None if there is none.

    The query reads each table as a view.
    """
    sql_path = Path(inspect.getfile(inspect.unwrap(job))).with_name(
        f"{job.__name__}.sql"
    )
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
