"""Registry of the jobs in :mod:`ledgerloom.plans`, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.plans import (
    alerts,
    bitcoin,
    evm,
    exports,
    heads,
    ledgers,
    lines,
    mempool,
    reports,
    responses,
    selection,
    statistics,
)

_MODULES = (
    evm,
    selection,
    responses,
    lines,
    mempool,
    bitcoin,
    ledgers,
    heads,
    statistics,
    alerts,
    exports,
    reports,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
