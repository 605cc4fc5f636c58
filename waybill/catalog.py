"""Discover named queries and load the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    "plans.queries",
    "reports.queries",
    "forecasting.queries",
    "quality.queries",
    "streaming.queries",
    "learning.queries",
    "steps.cleaning",
    "steps.modelling",
    "steps.figures",
    "steps.storage",
)

_SHARED_SQL_DIR = Path(__file__).with_name("sql")
_LINE_SOURCES = {
    "lines": "order_lines",
    "updates": "deliveries",
    "records": "typed_records",
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name. Each takes a SparkSession and a data folder."""
    modules = [import_module(f"waybill.{name}") for name in QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_shared_views(select_sql: str) -> str:
    """Prepend the shared views in ``sql/``, such as ``clean_lines``, as CTEs to a DuckDB query over the feeds."""
    view_template = Template((_SHARED_SQL_DIR / "typed_lines.sql").read_text())
    views = [
        (_SHARED_SQL_DIR / "raw_records.sql").read_text(),
        *(
            view_template.substitute(name=name, source=source)
            for name, source in _LINE_SOURCES.items()
        ),
        (_SHARED_SQL_DIR / "loaded_facts.sql").read_text(),
        (_SHARED_SQL_DIR / "keyed_lines.sql").read_text(),
    ]
    return "WITH\n" + ",\n".join(views) + f"SELECT * FROM (\n{select_sql}\n)"


def load_sql_definition(query: Query) -> str | None:
    """Load ``sql/<name>.sql`` next to the query's module, or return None if the query has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return with_shared_views(path.read_text()) if path.exists() else None
