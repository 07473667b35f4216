"""Registry of the built-in queries and streaming jobs, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics import queries as analytics
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.streaming import jobs


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every `queries` module by name. Each takes a session and a directory."""
    return _get_public_functions(plans, quality, analytics, models)


def all_streams() -> dict[str, Callable[..., StreamingQuery]]:
    """Return the streaming job entry points by name. Each takes a session and the job's directories."""
    return _get_public_functions(jobs)
