"""Entry points for all jobs and reports. Each takes `(spark, folder)`, where `folder` holds the input tables.

Jobs that write output use a new folder under `spark.checkpoint.dir`. For results that can be expressed in SQL, `sql/`
holds a DuckDB reference query written independently of the Spark code; the tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find(name: str) -> Query:
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    return queries[name]


def load_query_sql(name: str) -> str:
    """Load a query's reference SQL, which reads from views named after the input tables."""
    return with_sql_definitions(_read(name))


def with_sql_definitions(query: str) -> str:
    """Wrap `query` in a statement that has the shared definitions from `sql/terms.sql` in scope."""
    return f"{_read('terms')}SELECT * FROM (\n{query})"


def _read(name: str) -> str:
    return (files(__name__) / "sql" / f"{name}.sql").read_text("utf-8")
