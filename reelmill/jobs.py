"""Job registry: every public function in the job modules whose first parameters are `(spark, data_dir)`."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path
from string import Template
from types import ModuleType

from pyspark.sql import DataFrame

from reelmill.plans import (
    catalogue,
    crawl,
    estimates,
    films,
    frontier,
    genres,
    models,
    pages,
    people,
    report,
    search,
    store,
)
from reelmill.streaming import catalogue as catalogue_streams
from reelmill.streaming import crawl as crawl_streams

_MODULES = (
    frontier,
    pages,
    crawl,
    store,
    catalogue,
    genres,
    report,
    search,
    people,
    films,
    estimates,
    models,
)
_STREAMING_MODULES = (crawl_streams, catalogue_streams)


def collect_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = collect_jobs(*_MODULES, *_STREAMING_MODULES)


def load_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Load the DuckDB reference query for a job run with default parameters, or return None if there is none.

    Queries are stored in the `sql` directory next to the job's module. Each `$name` placeholder expands to
    `plans/sql/shared/name.sql`.
    """
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not sql_path.is_file():
        return None
    shared_files = (files("reelmill.plans") / "sql" / "shared").iterdir()
    subqueries = {
        file.name.removesuffix(".sql"): f"(\n{file.read_text('utf-8')})"
        for file in shared_files
    }
    statement = Template(sql_path.read_text("utf-8"))
    while statement.get_identifiers():
        statement = Template(statement.substitute(subqueries))
    return statement.template
