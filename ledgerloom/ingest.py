"""Entry point for ingesting entities from any feed to any output."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerloom.entities import Entity, DecodedInputs, IngestOptions, find_entity
from ledgerloom.functions.addresses import format_addresses
from ledgerloom.functions.sql import project
from ledgerloom.operators import selection
from ledgerloom.rules.engine import Rule, run_rules
from ledgerloom.rules.events import Envelope
from ledgerloom.run import Run
from ledgerloom.sinks.outputs import FileOutput, Output, OutputTable
from ledgerloom.sources.feeds import Feed, union_with_source_tag
from ledgerloom.storage import checkpoint, compact_partitions, new_shared_path
from ledgerloom.streaming import increments

Source = TypeVar("Source")

_ROW_COUNTS = "row_counts"


@dataclass(frozen=True)
class IngestJob:
    """A job that decodes entities, writes them, and evaluates rules against them.

    Attributes:
        entities: Names or aliases from :mod:`ledgerloom.entities`. Unknown names raise an error.
        output: The default sink, used for entities that have no entry in ``outputs``.
        options: Options that control what is read from the feed.
        address_format: Address format for EVM entities: ``lower``, ``upper`` or ``tron``.
        replay: Whether to emit each fat EVM transaction as the only transaction in its block.
        limit: Row limit per entity, for trial runs. A batch run never exceeds it. A stream writes
            complete increments and stops once every entity has reached the limit, so no rows are
            lost and it can resume with a higher limit.
        rules: Rules to evaluate on every row, or a callable that returns them. The callable is invoked
            before each write, so the rules can change while a stream is running.
        alert_output: The sink for rule results, which are written as the table ``<entity>_alerts``.
        envelope: Wraps each rule result as an event. Set to None to emit unwrapped results.
    """

    entities: Sequence[str]
    output: Output = FileOutput()
    outputs: Mapping[str, Output] = field(default_factory=dict)
    options: IngestOptions = IngestOptions()
    address_format: str | None = None
    replay: bool = False
    limit: int | None = None
    rules: Sequence[Rule] | Callable[[], Sequence[Rule]] = ()
    alert_output: Output = FileOutput()
    envelope: Envelope | None = Envelope()

    def __post_init__(self) -> None:
        for name in (*self.entities, *self.outputs):
            find_entity(name)

    @property
    def resolved(self) -> list[Entity]:
        """The requested entities, with aliases resolved and duplicates removed."""
        return list(dict.fromkeys(map(find_entity, self.entities)))

    def run(
        self,
        spark: SparkSession,
        feed: Feed,
        folder: str | None = None,
        feeds: Mapping[str, Feed] | None = None,
    ) -> str:
        """Process all of ``feed`` as a batch and return the output folder.

        An entity that has its own feed in ``feeds`` runs separately, in ``<folder>/<entity>.feed``.
        """
        folder = folder or new_shared_path(spark, "run")
        for job, source, job_folder in self.per_source(feed, feeds or {}, folder):
            with Run(spark, source, job_folder) as run:
                job._write(run, at_most=self.limit)
        return folder

    def start(
        self,
        stream: DataFrame,
        folder: str,
        streams: Mapping[str, DataFrame] | None = None,
        every: str | None = None,
    ) -> list[increments.RunningJob]:
        """Start one query per stream of raw rows. This is the streaming equivalent of :meth:`run`."""
        source_jobs = self.per_source(stream, streams or {}, folder)
        return [
            increments.start(source, job.step, job_folder, every)
            for job, source, job_folder in source_jobs
        ]

    def step(self, increment: increments.Increment, _: DataFrame) -> None:
        """Process one streaming increment.

        An EVM block with missing receipts is buffered across increments and restarts until they arrive, and
        its rows are then emitted once; see :mod:`ledgerloom.streaming.assembly`.
        """
        if self.limit is None:
            self._write(increment)
            return
        previous_counts_df = increment.previous(
            _ROW_COUNTS, "entity string, records bigint"
        )
        if previous_counts_df.where(col("records") >= self.limit).count() == len(
            self.resolved
        ):
            raise increments.JobFinished(f"every entity has {self.limit} rows")
        count_dfs = {
            name: df.agg(count("*").alias("records"))
            for name, df in self._write(increment).items()
        }
        grouped_counts = (
            union_with_source_tag(count_dfs, "entity")
            .unionByName(previous_counts_df)
            .groupBy("entity")
        )
        increment.write_last(
            _ROW_COUNTS, grouped_counts.agg(F.sum("records").alias("records"))
        )

    def per_source(
        self, default: Source, overrides: Mapping[str, Source], folder: str
    ) -> Iterator[tuple[Self, Source, str]]:
        """Split this job by source, yielding a ``(job, source, folder)`` tuple for each."""
        overrides = {
            find_entity(name).name: source for name, source in overrides.items()
        }
        entity_names = [entity.name for entity in self.resolved]
        if default_entities := [name for name in entity_names if name not in overrides]:
            yield replace(self, entities=default_entities), default, folder
        for name in entity_names:
            if name in overrides:
                yield replace(self, entities=[name]), overrides[
                    name
                ], f"{folder}/{name}.feed"

    def _write(self, run: Run, at_most: int | None = None) -> dict[str, DataFrame]:
        """Start writing each entity and its alerts, and return the DataFrames keyed by entity name."""
        entity_dfs = {}
        inputs = DecodedInputs(
            run,
            self.options,
            with_headers=any(entity.fat or entity.nested for entity in self.resolved),
        )
        outputs = {find_entity(name): output for name, output in self.outputs.items()}
        rules = self.rules() if callable(self.rules) else self.rules
        for entity in self.resolved:
            df = self._finished(entity, entity.build(inputs))
            if rules or self.limit is not None:
                df = checkpoint(df if at_most is None else df.limit(at_most))
            entity_dfs[entity.name] = df
            run.start(
                outputs.get(entity, self.output).write,
                run,
                OutputTable(entity.name, df, entity.key, entity.time),
            )
            if rules:
                self._raise_alerts(run, entity, df, rules)
        return entity_dfs

    def _finished(self, entity: Entity, df: DataFrame) -> DataFrame:
        if self.options.transaction_list is not None and entity.tx_hash:
            df = selection.filter_listed_transactions(
                df, self.options.transaction_list, entity.tx_hash
            )
        if self.replay and entity.fat:
            df = selection.as_single_transaction_blocks(df)
        if self.address_format and entity.evm_addresses:
            df = format_addresses(df, self.address_format)
        return df

    def _raise_alerts(
        self, run: Run, entity: Entity, df: DataFrame, rules: Sequence[Rule]
    ) -> None:
        # Keys are not unique (e.g. a transaction's logs share one), so a row digest distinguishes them.
        metadata_exprs = {
            "entity_key": f"string({entity.key})",
            "entity_ts": entity.time,
            "entity_digest": "xxhash64(to_json(struct(*)))",
        }
        results_df = run_rules(
            project(df, "*", **metadata_exprs), rules, keep=["chain", *metadata_exprs]
        )
        alerts_df = results_df.where("error IS NULL").drop("error")
        if self.envelope:
            alerts_df = self.envelope.wrap(
                alerts_df, "entity_key", "entity_digest", "rule_id"
            )
        run.start(
            self.alert_output.write,
            run,
            OutputTable(f"{entity.name}_alerts", alerts_df, "entity_key", "entity_ts"),
        )
        failures_df = results_df.where("error IS NOT NULL").drop("data", "tx_hash")
        run.start_writing(
            f"{entity.name}_rule_failures", compact_partitions(failures_df)
        )
