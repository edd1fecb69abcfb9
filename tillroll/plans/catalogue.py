"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans import (
    cleaning,
    exploration,
    loading,
    modelling,
    pricing,
    reporting,
    serving,
    streams,
)

_JOB_MODULES = (
    loading,
    cleaning,
    exploration,
    reporting,
    modelling,
    serving,
    pricing,
    streams,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
