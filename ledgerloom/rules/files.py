"""File-based rules that can be hot-reloaded while a stream is running."""

import logging
import runpy
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerloom.rules.engine import Rule, SqlRule

_SQL_RULE_SCHEMA = """rule_id string, fields map<string, string>, when string, fails_when string,
    given map<string, string>, either map<string, array<string>>"""


class RuleFile:
    """A callable that reloads a rule file and returns its current rules.

    A local ``.py`` file must define a ``RULES`` list; it is executed as code, so it must be trusted.
    Any other path is read as JSON lines with the attributes of :class:`~ledgerloom.rules.engine.SqlRule`.
    If a reload fails, the error is logged and the previously loaded rules remain active.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._in_force = self._read()

    def __call__(self) -> Sequence[Rule]:
        try:
            self._in_force = self._read()
        except Exception:
            logging.getLogger(__name__).exception(
                "cannot read %s; its earlier rules stay in force", self._path
            )
        return self._in_force

    def _read(self) -> list[Rule]:
        if self._path.endswith(".py"):
            return list(runpy.run_path(self._path)["RULES"])
        rows = (
            self._spark.read.schema(_SQL_RULE_SCHEMA)
            .json(self._path, mode="FAILFAST")
            .collect()
        )
        return [
            SqlRule(
                **{
                    name: value
                    for name, value in row.asDict().items()
                    if value is not None
                }
            )
            for row in rows
        ]
