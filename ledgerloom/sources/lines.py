"""Parse text feeds with one JSON or CSV record per line."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ledgerloom.functions.json_text import is_json, parse_json_object, json_string
from ledgerloom.functions.sql import let, project, struct_of
from ledgerloom.sources.shapes import (
    TEXT_LIST,
    Shape,
    conversion_sql,
    is_malformed,
    wire_type,
)

# Matches one CSV field and its trailing comma: plain text, backslash escapes and balanced quotes.
_QUOTED_FIELD = r'\G(?:[^,"\\]++|\\.|"(?:[^"\\]++|\\.)*+")*+,'


@dataclass(frozen=True, eq=False)
class LineLayout:
    """Parsing specification for one feed. Lines starting with ``{`` are parsed as JSON, all others as CSV.

    Attributes:
        name: The value to match in the ``feed`` column, if present.
        shape: The fields, in CSV column order.
        header: Prefix of the CSV header line, or None if the feed is JSON-only.
        quoted: Whether CSV fields may be quoted.
        lowered: CSV fields to convert to lowercase.
        trimmed: CSV fields to strip of surrounding whitespace.
        late_fields: Default values for trailing fields that are missing from older CSV files.
    """

    name: str
    shape: dict[str, Shape]
    header: str | None = None
    quoted: bool = False
    lowered: tuple[str, ...] = ()
    trimmed: tuple[str, ...] = ()
    late_fields: Mapping[str, str] = field(default_factory=dict)
    table: str = "export_lines"

    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Parse each line of a batch or streaming DataFrame into a typed row, skipping blank and header lines.

        Invalid lines get a ``reason`` (``malformed`` or ``bad_field:<name>``) and the raw line as ``detail``.
        """
        if "feed" in raw_df.columns:
            raw_df = raw_df.where(f"feed = '{self.name}'").drop("feed")
        lines_df = raw_df.withColumnRenamed("body", "line").where(r"line RLIKE r'\S'")
        if self.header:
            lines_df = lines_df.where(f"NOT startswith(line, '{self.header}')")
        metadata_columns = [column for column in lines_df.columns if column != "line"]

        csv_record = self._from_csv() if self.header else "NULL"
        record = f"if(startswith(ltrim(line), '{{'), {parse_json_object('line', wire_type(self.shape))}, {csv_record})"
        # The single-element explode blocks predicate pushdown, which would parse each line again.
        parsed_df = project(lines_df, "*", parsed=f"explode(array({record}))")
        typed_df = project(parsed_df, "*", typed=conversion_sql(self.shape, "parsed"))
        when_clauses = " ".join(
            f"WHEN {is_malformed(field_shape, f'parsed.`{name}`', f'typed.`{name}`')} THEN 'bad_field:{name}'"
            for name, field_shape in self.shape.items()
        )
        validated_df = project(
            typed_df,
            "*",
            reason=f"CASE WHEN parsed IS NULL THEN 'malformed' {when_clauses} END",
        )
        return project(
            validated_df,
            *metadata_columns,
            "typed.*",
            "reason",
            detail="if(reason IS NULL, NULL, line)",
        )

    def _from_csv(self) -> str:
        cells = _split_quoted_csv("line") if self.quoted else "split(line, ',')"
        valid_field_counts = (
            f"{len(self.shape)}, {len(self.shape) - len(self.late_fields)}"
        )
        record = struct_of(
            **{name: self._cell(index, name) for index, name in enumerate(self.shape)}
        )
        return let(
            "cells",
            cells,
            f"if(array_size(cells) IN ({valid_field_counts}), {record}, NULL)",
        )

    def _cell(self, index: int, name: str) -> str:
        cell = f"get(cells, {index})"
        if name in self.late_fields:
            cell = f"coalesce({cell}, '{self.late_fields[name]}')"
        if name in self.lowered:
            cell = f"lower({cell})"
        if name in self.trimmed:
            cell = rf"regexp_replace({cell}, r'^\s+|\s+\z', '')"
        if self.shape[name] == TEXT_LIST:
            return f"if({cell} = '', array(), split({cell}, ','))"
        return f"if({cell} = '', NULL, {cell})" if self.shape[name].optional else cell


def _split_quoted_csv(line: str) -> str:
    """Build SQL to split a CSV line with quotes and escapes. Unlike ``from_csv``, an unclosed quote yields null."""
    tokens = f"regexp_extract_all(concat({line}, ','), r'(?s){_QUOTED_FIELD}', 0)"
    unquoted = r"""transform(pieces, piece -> regexp_replace(piece, r'(?s)\\(.)|"|,\z', '$1'))"""
    return let(
        "pieces",
        tokens,
        f"if(array_join(pieces, '') = concat({line}, ','), {unquoted}, NULL)",
    )


def as_json_payloads(lines_df: DataFrame) -> DataFrame:
    """Add a ``form`` column (empty, json or text) and a single-line JSON ``payload`` for each ``line``.

    JSON is passed through without being reserialized, so large numbers keep full precision.
    """
    form = rf"""CASE WHEN NOT coalesce(line RLIKE r'[^ \t\r\n]', false) THEN 'empty'
        WHEN {is_json("line")} THEN 'json' ELSE 'text' END"""
    payload = rf"""CASE form WHEN 'empty' THEN '{{}}'
        WHEN 'json' THEN trim(replace(replace(line, '\r', ' '), '\n', ' ')) ELSE {json_string("line")} END"""
    return project(project(lines_df, "*", form=form), "*", payload=payload)
