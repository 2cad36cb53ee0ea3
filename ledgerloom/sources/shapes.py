"""Nested record shapes, used to derive parser schemas, type conversions and validation checks.

A shape is a :class:`Field`, a dict of shapes (a struct), or a list holding one shape (an array).
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from ledgerloom.functions.numbers import whole, whole_to_decimal
from ledgerloom.functions.sql import struct_of
from ledgerloom.functions.times import seconds_to_ms


@dataclass(frozen=True)
class Field:
    """A field that is parsed as ``wire_type`` and then converted. Malformed values convert to null."""

    wire_type: str = "string"
    convert: Callable[[str], str] = str
    optional: bool = False


Shape = Field | dict[str, "Shape"] | list["Shape"]

TEXT = Field()
TEXT_LIST = Field("array<string>")
INT = Field(convert=lambda text: whole(text, "int"))
LONG = Field(convert=whole)
AMOUNT = Field(convert=whole_to_decimal)
SECONDS_AS_MS = Field(convert=lambda text: seconds_to_ms(whole(text)))


def optional(field: Field) -> Field:
    """Return a nullable copy of the field."""
    return replace(field, optional=True)


def wire_schema_ddl(shape: dict[str, Shape]) -> str:
    """Build the DDL for a struct's fields."""
    return ", ".join(
        f"`{name}` {wire_type(field_shape)}" for name, field_shape in shape.items()
    )


def wire_type(shape: Shape) -> str:
    """Return the DDL type to pass to ``from_json``."""
    if isinstance(shape, dict):
        return f"struct<{wire_schema_ddl(shape)}>"
    if isinstance(shape, list):
        return f"array<{wire_type(shape[0])}>"
    return shape.wire_type


def conversion_sql(shape: Shape, value: str) -> str:
    """Build SQL that converts every field of a parsed value. Null structs and arrays stay null."""
    if isinstance(shape, dict):
        fields = {
            name: conversion_sql(field_shape, f"{value}.`{name}`")
            for name, field_shape in shape.items()
        }
        return f"if({value} IS NULL, NULL, {struct_of(**fields)})"
    if isinstance(shape, list):
        return f"transform({value}, entry -> {conversion_sql(shape[0], 'entry')})"
    return shape.convert(value)


def is_malformed(shape: Shape, parsed: str, typed: str) -> str:
    """Build a SQL predicate that is true if a required field is missing or any field failed conversion."""
    if isinstance(shape, dict):
        checks = (
            is_malformed(field_shape, f"{parsed}.`{name}`", f"{typed}.`{name}`")
            for name, field_shape in shape.items()
        )
        return f"({' OR '.join(checks)})"
    if isinstance(shape, list):
        element_checks = f"zip_with({parsed}, {typed}, (was, now) -> {is_malformed(shape[0], 'was', 'now')})"
        return f"coalesce(array_contains({element_checks}, true), true)"
    return (
        f"({typed} IS NULL AND {parsed} IS NOT NULL)"
        if shape.optional
        else f"({typed} IS NULL)"
    )
