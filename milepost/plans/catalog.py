"""Discovery of plans by name and lookup of their equivalent SQL queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from milepost import plans

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions of every package under ``milepost.plans``, keyed by name."""
    plans_by_name = {}
    for package in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if package.ispkg:
            for name, function in inspect.getmembers(
                importlib.import_module(package.name), inspect.isfunction
            ):
                if function.__module__ == package.name and not name.startswith("_"):
                    plans_by_name[name] = function
    return plans_by_name


def get_sql_definition(plan: Plan) -> str | None:
    """Return the plan's equivalent DuckDB query over the input tables, or None if it has no SQL equivalent."""
    sql_file = resources.files(plan.__module__) / f"{plan.__name__}.sql"
    if not sql_file.is_file():
        return None
    views = (resources.files(plans) / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
