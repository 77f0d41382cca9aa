"""Job discovery and the reference SQL used to cross-check job results."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import resources
from string import Template

from pyspark.sql import DataFrame

from blocktime import plans, streaming
from blocktime.plans import (
    analysis,
    benchmark,
    encoding,
    evaluation,
    ingest,
    modelling,
    reports,
    samples,
    updates,
    validation,
)
from blocktime.streaming import deliveries, messages, monitors, scoring

JOB_MODULES = (
    analysis,
    ingest,
    validation,
    reports,
    benchmark,
    samples,
    encoding,
    modelling,
    evaluation,
    updates,
    deliveries,
    messages,
    monitors,
    scoring,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public ``JOB_MODULES`` functions that take ``spark, source`` first."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in (plans, streaming)
        for file in (resources.files(package) / "sql").iterdir()
    }


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB query that reproduces a job's result from the input tables.

    Returns ``None`` if the job has no SQL equivalent. A ``$other`` placeholder in an SQL file is
    expanded to the contents of ``other.sql``.
    """
    sql_by_name = _load_sql_files()

    def expand(query_name: str) -> str:
        template = Template(sql_by_name[query_name])
        return template.substitute(
            {ref: expand(ref) for ref in template.get_identifiers()}
        )

    return expand(name) if name in sql_by_name else None
