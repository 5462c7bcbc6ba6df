"""Job registry, and lookup of the reference SQL that specifies some jobs' results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "reports",
    "plans",
    "ingest",
    "quality",
    "changes",
    "derive",
    "timetable",
    "students",
    "finance",
    "catalogue",
    "streaming",
    "estimates",
    "learning",
    "lookups",
)

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)/(\w+)$", re.MULTILINE)


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return a package's jobs by name. Each maps a session and a data directory to a DataFrame."""
    module = import_module(f"registrum.{package}")
    return {name: getattr(module, name) for name in module.__all__}


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs of all packages by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_reference_sql(job: Job) -> str | None:
    """Return a job's reference DuckDB SQL, or None if it has none.

    The SQL queries the nested tables for the result the job returns with default arguments. It is
    defined alongside the job, in a `<JOB>_SQL` constant or a `<job>.sql` file. It shares no code
    with the job, and the tests compare the two.
    """
    if sql := getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None):
        return expand_includes(sql)
    root_package, *path = job.__module__.split(".")
    return _read_sql(path[0], job.__name__) if root_package == __package__ else None


def expand_includes(sql: str) -> str:
    """Replace each `-- include <package>/<name>` line with that file's contents."""
    return _INCLUDE_PATTERN.sub(lambda match: _read_sql(*match.groups()), sql)


def _read_sql(package: str, name: str) -> str | None:
    file = resources.files(f"registrum.{package}") / f"{name}.sql"
    return expand_includes(file.read_text(encoding="utf-8")) if file.is_file() else None
