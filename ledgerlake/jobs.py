"""Job discovery by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "integrity",
    "loading",
    "models",
    "monitoring",
    "network",
    "plans",
    "posting",
    "reports",
    "streaming",
)


def all_jobs() -> dict[str, Job]:
    """Return every public function in the job packages that takes ``(spark, source, ...)``, keyed by name.

    The source is a directory of tables or a ``Ledger``. Jobs that write data also take an ``output`` location.
    """
    jobs = {}
    for package in (import_module(f"ledgerlake.{name}") for name in _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "source"]:
                    jobs[name] = function
    return dict(sorted(jobs.items(), key=lambda item: (item[1].__module__, item[0])))
