"""DuckDB SQL reference implementations of the jobs that read typed tables.

``<job>.sql`` reads the archive's tables as views of the same name. The tests compare each job with its
reference query, which can also be used to cross-check a run on a single machine.
"""

from importlib.resources import files


def get_statement(job_name: str) -> str:
    """Return the reference SQL for the given job."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
