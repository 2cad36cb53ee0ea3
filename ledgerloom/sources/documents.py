"""Parse raw JSON node responses into typed records.

A *document* is a single JSON object: either the whole body or one element of a batch response.
Parse failures are not dropped: input that yields no record is returned as a row with a ``reason``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from ledgerloom.functions.json_text import parse_json_objects, rename_field
from ledgerloom.functions.sql import project
from ledgerloom.storage import compact_partitions

# Sort key for arrival order: body, then document within the body, then entry within the document.
ARRIVAL_ORDER = ("seq", "position", "entry_position")


def texts(names: str) -> str:
    """Build DDL that declares the space-separated field names as strings, to be decoded later."""
    return ", ".join(f"`{name}` string" for name in names.split())


def split_documents(
    raw_df: DataFrame, document_type: str, *, batches: bool = True
) -> DataFrame:
    """Explode each ``body`` into one row per document, with its ``position`` and parsed ``doc``.

    A body with no documents yields one row with a null ``doc``, a ``reason`` (``empty`` or
    ``broken``) and the body as ``detail``. Otherwise the body text is dropped before the explode.
    """
    metadata_columns = [column for column in raw_df.columns if column != "body"]
    parsed_df = project(
        raw_df, "*", docs=parse_json_objects("body", document_type, batches=batches)
    )
    validated_df = project(
        parsed_df,
        *metadata_columns,
        "docs",
        reason="CASE WHEN array_size(docs) > 0 THEN NULL WHEN trim(body) <> '' THEN 'broken' ELSE 'empty' END",
        detail="if(array_size(docs) > 0, NULL, body)",
    )
    return validated_df.selectExpr(
        *metadata_columns,
        "reason",
        "detail",
        "posexplode_outer(docs) AS (position, doc)",
    )


@dataclass(frozen=True, eq=False)
class DocumentLayout:
    """Parsing specification for one type of node response.

    Attributes:
        table: The archive table that holds these responses.
        kind: The value to match in the table's ``kind`` column, if it has one.
        schema: DDL for the document fields to parse. All other fields are ignored.
        fields: The record's columns, as SQL expressions over ``item``.
        required: Columns that must be non-null for a record to be valid.
        item: SQL expression over ``doc`` that selects the record.
        listed: Whether ``item`` is an array of records.
        skip: SQL predicate over ``doc`` for documents that are neither records nor errors, such as acknowledgements.
        batches: Whether a body may be a batch response.
        body: SQL expression for the text to parse.
        needs_text: Whether ``fields`` also reference the full body, exposed as ``text``.
    """

    table: str
    kind: str | None
    schema: str
    fields: Mapping[str, str]
    required: tuple[str, ...]
    item: str = "doc.result"
    listed: bool = False
    skip: str | None = None
    batches: bool = True
    body: str = "body"
    needs_text: bool = False

    @property
    def name(self) -> str:
        return f"{self.table}.{self.kind}" if self.kind else self.table

    def only(self, *columns: str) -> Self:
        """Return a copy of this layout pruned to the given columns and the required ones."""
        selected_columns = {*columns, *self.required}
        return replace(
            self,
            fields={
                name: sql
                for name, sql in self.fields.items()
                if name in selected_columns
            },
        )

    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Parse a batch or streaming DataFrame of response bodies into records and rejected rows.

        ``reason`` is null for valid records, otherwise one of empty, broken, error, no_result or invalid.
        """
        if self.kind and "kind" in raw_df.columns:
            raw_df = raw_df.where(f"kind = '{self.kind}'")
        metadata_columns = [
            column for column in raw_df.columns if column not in ("body", "kind")
        ]
        bodies_df = project(
            raw_df,
            *metadata_columns,
            body=self.body,
            **({"text": "body"} if self.needs_text else {}),
        )
        document_type = f"struct<{self.schema}, error string>"
        documents_df = split_documents(bodies_df, document_type, batches=self.batches)
        items_df = self._items(
            documents_df.where(f"NOT ({self.skip})") if self.skip else documents_df
        )

        base_columns = [*metadata_columns, "position", "entry_position"]
        records_df = project(
            items_df,
            *base_columns,
            "reason",
            "detail",
            "node_error",
            absent="item IS NULL",
            **self.fields,
        )
        is_valid = " AND ".join(
            ["NOT absent", *(f"{column} IS NOT NULL" for column in self.required)]
        )
        reason = f"""CASE WHEN reason IS NOT NULL THEN reason WHEN {is_valid} THEN NULL
            WHEN node_error IS NOT NULL THEN 'error' WHEN absent THEN 'no_result' ELSE 'invalid' END"""
        return project(
            records_df,
            *base_columns,
            *self.fields,
            reason=reason,
            detail="coalesce(detail, node_error)",
        )

    def _items(self, documents_df: DataFrame) -> DataFrame:
        """Return one row per ``item`` in each document, or a single row with a null item if it is missing."""
        document_columns = ["* EXCEPT (doc)", "doc.error AS node_error"]
        if not self.listed:
            return project(
                documents_df, *document_columns, entry_position="0", item=self.item
            )
        entries_df = project(
            documents_df,
            *document_columns,
            entries=f"coalesce({self.item}, array(NULL))",
        )
        return entries_df.selectExpr(
            "* EXCEPT (entries)", "posexplode(entries) AS (entry_position, item)"
        )


def receipt_layout(
    table: str, kind: str | None, receipt: str, fields: Mapping[str, str]
) -> DocumentLayout:
    """Build the layout for responses whose ``result`` is a single receipt or an array of a block's receipts."""
    return DocumentLayout(
        table,
        kind,
        schema=f"result struct<{receipt}>, `result list` array<struct<{receipt}>>",
        fields=fields,
        required=("block_hash", "hash"),
        item="coalesce(doc.`result list`, array(doc.result))",
        listed=True,
        body=rename_field("body", "result", "result list", if_followed_by="["),
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records, without the ``reason`` and ``detail`` columns."""
    return parsed_df.where("reason IS NULL").drop("reason", "detail")


def rejected(parsed_df: DataFrame, *keep: str) -> DataFrame:
    """Return the rejected rows. Use ``seq`` to look up the original body."""
    columns = ["seq", "received_at", "chain", "reason", "detail", *keep]
    return compact_partitions(parsed_df.where("reason IS NOT NULL").select(*columns))
