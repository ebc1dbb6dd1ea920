"""Discovery of all jobs and streams, keyed by name."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyword import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, data_dir) -> DataFrame` functions in `plans` and `streaming`, excluding readers."""
    return {
        f.__name__: f
        for f in _find_functions_returning(DataFrame)
        if get_required_arguments(f) == ["spark", "data_dir"]
    }


def discover_streams() -> dict[str, Callable[..., StreamingQuery]]:
    """Return the `start_<name>` functions that take a SparkSession and start a streaming query, keyed by `<name>`."""
    start_funcs = [
        f
        for f in _find_functions_returning(StreamingQuery)
        if get_required_arguments(f)[0] == "spark"
    ]
    return {func.__name__.removeprefix("start_"): func for func in start_funcs}


def get_required_arguments(func: Callable) -> list[str]:
    """Return the names of the parameters that have no default."""
    parameters = inspect.signature(func).parameters
    return [
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    ]


@cache
def _find_functions_returning(kind: type) -> list[Callable]:
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return [
        func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and inspect.signature(func).return_annotation is kind
    ]
