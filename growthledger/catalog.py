"""Discover the library's analyses and load their equivalent SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from growthledger import plans, streaming

Analysis = Callable[..., DataFrame]


def get_subjects() -> dict[str, ModuleType]:
    """Return the packages that export analyses, keyed by subject."""
    batch_packages = {
        module.name: importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
        if module.ispkg
    }
    return {"suite": plans, "streaming": streaming, **batch_packages}


def get_analyses(subject: str | None = None) -> dict[str, Analysis]:
    """Return analyses keyed by name, optionally for one subject from :func:`get_subjects`."""
    packages = [get_subjects()[subject]] if subject else get_subjects().values()
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def load_equivalent_sql(analysis: Analysis) -> str | None:
    """Load the DuckDB SQL equivalent of an analysis with default arguments, if there is one.

    The query is in ``sql/<name>.sql`` next to the analysis and serves as an independent check.
    """
    path = Path(inspect.getfile(analysis)).parent / "sql" / f"{analysis.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
