"""Registry of the library's jobs and commands, keyed by name.

A command is a public function that takes a Spark session, one or more directories and keyword-only
options. A job is a command whose only directory parameter is `data_dir`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "ingest",
    "models",
    "quality",
    "serving",
    "monitoring",
    "streaming",
    "analytics",
    "learning",
)
DIRECTORY_PARAMS = {
    "data_dir": "folder of the raw tables",
    "landing_dir": "folder in which files land",
    "lake_dir": "folder of the lake",
}


def get_directory_params(func: Callable) -> list[str]:
    """Return the directory parameters that follow `spark`, or an empty list if `func` is not a command."""
    positional = [
        p.name
        for p in inspect.signature(func).parameters.values()
        if p.kind != p.KEYWORD_ONLY
    ]
    is_command = positional[:1] == ["spark"] and set(positional[1:]) <= set(
        DIRECTORY_PARAMS
    )
    return positional[1:] if is_command and not func.__name__.startswith("_") else []


@cache
def all_commands() -> dict[str, Job]:
    """Discover the commands in `JOB_PACKAGES`, in package order."""
    commands = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"tillhouse.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and get_directory_params(member)
                ):
                    commands[name] = member
    return commands


def discover_jobs() -> dict[str, Job]:
    """Return the commands that need only the raw tables."""
    return {
        name: command
        for name, command in all_commands().items()
        if get_directory_params(command) == ["data_dir"]
    }
