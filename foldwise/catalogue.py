"""Discovery of built-in jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from foldwise import plans, streaming


def _is_job(func: Callable, module_name: str) -> bool:
    is_public = func.__module__ == module_name and not func.__name__.startswith("_")
    signature = inspect.signature(func)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        is_public
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs(*packages: str) -> dict[str, Callable]:
    """Return the jobs in ``packages`` (``plans`` and ``streaming`` by default), keyed by name.

    A job is a public function that requires only ``spark`` and ``data_dir`` and returns a DataFrame.
    """
    return {
        name: func
        for package in list(map(importlib.import_module, packages))
        or (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, func in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(func) and _is_job(func, module.name)
    }


def statement(job_name: str) -> str | None:
    """Return a job's DuckDB reference query, or None. It independently validates the job's output on small tables."""
    shared_sql = (resources.files(plans) / "sql" / "cleaned_tables.sql").read_text()
    sql_files = (
        resources.files(package) / "sql" / f"{job_name}.sql"
        for package in (plans, streaming)
    )
    return next(
        (
            f"{shared_sql}SELECT * FROM (\n{file.read_text()})"
            for file in sql_files
            if file.is_file()
        ),
        None,
    )
