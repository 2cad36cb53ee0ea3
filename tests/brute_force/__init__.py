"""Reference implementations that compute each job's expected output row by row in plain Python.

Each function is named after the job it verifies. It takes the archive's tables as lists of dicts
and shares no code with the library.
"""

from importlib import import_module
from pkgutil import iter_modules

_MODULES = [
    import_module(f"{__name__}.{module.name}") for module in iter_modules(__path__)
]


def find(job_name):
    """Return the reference implementation of a job, or None if there is none."""
    return next(
        (getattr(module, job_name) for module in _MODULES if hasattr(module, job_name)),
        None,
    )
