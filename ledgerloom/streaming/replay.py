"""Replay archived tables as a stream, in row arrival order.

Spark's file source does not order files by their contents. Instead, the files that are new at the start of a
run (a *load*) are split into consecutive ranges of arrival position, each sized for one increment. Only this
plan is persisted. Each increment reads its range in place, scanning only the files that overlap it.
"""

import json
import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from ledgerloom.functions.sql import project
from ledgerloom.operators.ordered import Slicing, number_rows
from ledgerloom.sources.archive import SCHEMAS, Archive
from ledgerloom.sources.feeds import SOURCE, union_with_source_tag
from ledgerloom.storage import SharedPath, empty_table, new_shared_path
from ledgerloom.streaming.increments import Step, Tables, run_planned_increments

_LOAD = "load"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def replay(
    archive: Archive,
    tables: Sequence[str],
    read: Callable[[Archive], DataFrame],
    step: Step,
    folder: str | None,
    *,
    min_increments: int = 1,
    rows_per_increment: Mapping[str, int] | None = None,
    position: str = "seq",
) -> Tables:
    """Run a streaming step over archived tables.

    Rerunning with the same ``folder`` resumes from the checkpoint and picks up newly added files.

    Args:
        archive: The archive that contains the tables.
        tables: Names of the tables to replay. The size of their new files determines the number of increments.
        read: Builds the step's input from the archive. It should select only the required columns.
        step: The function to run on each increment.
        folder: Location of the step's tables and checkpoint, or None to create a new folder.
        min_increments: Minimum number of increments to split the new files into, regardless of their size.
        rows_per_increment: Exact number of rows per increment for each table. Overrides size-based splitting.
        position: The column that defines arrival order.
    """
    spark = archive.spark
    folder = folder or new_shared_path(spark, "run")
    load_numbers = SharedPath(spark, f"{folder}/_loads").partition_numbers(_LOAD)
    loads = [
        json.loads(SharedPath(spark, f"{folder}/_loads/{_LOAD}={number}").read_text())
        for number in load_numbers
    ]

    planned_uris = {uri for load in loads for uri in load["taken"]}
    new_files = {
        name: sorted(set(archive.table(name).inputFiles()) - planned_uris)
        for name in tables
    }
    # Empty input still gets one increment, so that the step's output tables exist.
    if any(new_files.values()) or not loads:
        loads.append(
            _plan_load(archive, new_files, position, min_increments, rows_per_increment)
        )
        SharedPath(spark, f"{folder}/_loads/{_LOAD}={len(load_numbers)}").write_text(
            json.dumps(loads[-1])
        )

    ranges = [
        replay_range
        for load in loads
        for replay_range in _build_ranges(archive, load, position)
    ]
    return run_planned_increments(
        spark, len(ranges), lambda number: read(ranges[number]), step, folder
    )


def replay_raw(
    archive: Archive,
    tables: Sequence[str],
    step: Step,
    folder: str | None,
    **options: object,
) -> Tables:
    """:func:`replay` raw text tables as a single feed, with each row's table name in the ``source`` column."""

    def read_raw(replay_range: Archive) -> DataFrame:
        return union_with_source_tag({name: replay_range.raw(name) for name in tables})

    return replay(archive, tables, read_raw, step, folder, **options)


class _FileStats(NamedTuple):
    """The size and min/max position of one file in a table."""

    table: str
    uri: str
    size: int
    lowest: int
    highest: int


@dataclass(frozen=True, kw_only=True)
class _ReplayRange(Archive):
    """A view of ``files`` limited to each table's ``bounds`` (end exclusive). Its load has ``of_ranges`` ranges."""

    files: Sequence[_FileStats]
    position: str
    bounds: Mapping[str, tuple[float, float]]
    of_ranges: int

    def table(self, name: str) -> DataFrame:
        start, end = self.bounds.get(name, (math.inf, math.inf))
        table_files = (file for file in self.files if file.table == name)
        df = _read(
            self,
            name,
            [
                file.uri
                for file in table_files
                if file.highest >= start and file.lowest < end
            ],
        )
        # Cast the bounds to the column's type to allow predicate pushdown.
        position = col(self.position)
        position_type = df.schema[self.position].dataType
        if math.isfinite(start):
            df = df.where(position >= lit(start).cast(position_type))
        return (
            df.where(position < lit(end).cast(position_type))
            if math.isfinite(end)
            else df
        )

    def size(self, name: str) -> int:
        return (
            sum(file.size for file in self.files if file.table == name)
            // self.of_ranges
        )


def _plan_load(
    archive: Archive,
    new_files: dict[str, list[str]],
    position: str,
    min_increments: int,
    rows_per_increment: Mapping[str, int] | None,
) -> dict:
    """Plan a load: its URIs (``taken``), stats for non-empty ``files``, and per-table split points (``cuts``)."""
    column_exprs = {
        "uri": "_metadata.file_path",
        "size": "_metadata.file_size",
        "at": f"bigint({position})",
    }
    scans = {
        name: project(_read(archive, name, uris), **column_exprs)
        for name, uris in new_files.items()
        if uris
    }
    if not scans:
        return {"taken": [], "files": [], "cuts": {}}
    positions = union_with_source_tag(scans)
    files = (
        positions.groupBy(SOURCE, "uri", "size").agg(F.min("at"), F.max("at")).collect()
    )
    if rows_per_increment:
        split_points = {
            name: _find_split_points(scan, rows_per_increment[name])
            for name, scan in scans.items()
        }
    else:
        num_ranges = max(
            min_increments,
            math.ceil(sum(file.size for file in files) / archive.increment_bytes),
        )
        fractions = [index / num_ranges for index in range(1, num_ranges)]
        quantiles = (
            positions.agg(percentile_approx("at", fractions, 100 * num_ranges)).first()[
                0
            ]
            if fractions and files
            else []
        )
        split_points = dict.fromkeys(scans, sorted(set(quantiles)))
    return {
        "taken": [uri for uris in new_files.values() for uri in uris],
        "files": files,
        "cuts": split_points,
    }


def _find_split_points(scan: DataFrame, rows_per_increment: int) -> list[int]:
    positions = project(scan, "at", feed="0")
    numbered = number_rows(
        positions, ["feed"], Slicing.for_tasks(positions, "at"), "place"
    )
    return sorted(
        row.at
        for row in numbered.where(
            f"place > 0 AND place % {rows_per_increment:d} = 0"
        ).collect()
    )


def _build_ranges(archive: Archive, load: dict, position: str) -> list[_ReplayRange]:
    num_ranges = 1 + max(map(len, load["cuts"].values()), default=0)
    common_kwargs = {
        "files": list(map(_FileStats._make, load["files"])),
        "position": position,
        "of_ranges": num_ranges,
    }
    bounds_by_table = {
        name: list(pairwise([-math.inf, *splits, *[math.inf] * num_ranges]))
        for name, splits in load["cuts"].items()
    }
    bounds_by_range = (
        {name: bounds[index] for name, bounds in bounds_by_table.items()}
        for index in range(num_ranges)
    )
    return [
        _ReplayRange(archive.spark, archive.folder, bounds=bounds, **common_kwargs)
        for bounds in bounds_by_range
    ]


def _read(archive: Archive, name: str, uris: Sequence[str]) -> DataFrame:
    if not uris:
        return empty_table(archive.spark, SCHEMAS[name])
    paths = (_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in uris)
    return archive.spark.read.schema(SCHEMAS[name]).parquet(*paths)
