"""Functions for extracting EVM addresses from log topics and formatting them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    concat,
    conv,
    expr,
    lit,
    lower,
    lpad,
    ltrim,
    regexp_substr,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    upper,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType

# Bitcoin's Base58 alphabet, and the Tron address version byte in hex.
BASE58_DIGITS = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
TRON_VERSION = "41"

# A Tron address's 25 bytes fit in 9 limbs of 6 hex digits; its 34 characters fit in 7 groups of 5 Base58 digits.
_LIMBS, _LIMB_DIGITS = 9, 6
_GROUPS, _GROUP_DIGITS = 7, 5
_ADDRESS_FIELD_NAMES = ("address", "miner", "receipt_contract")


def topic_to_address(topic: str) -> str:
    """Build SQL that extracts the address from the last 20 bytes of a 32-byte topic."""
    return f"concat('0x', substring({topic}, 27))"


def tron_address(address: Column | str) -> Column:
    """Convert an EVM address to Tron's Base58Check format, returning null for invalid input."""
    hex_digits = regexp_substr(address, lit(r"(?<=^0x)\p{XDigit}{40}\z"))
    payload = concat(lit(TRON_VERSION), hex_digits)
    checksum = substring(sha2(unhex(sha2(unhex(payload), 256)), 256), 1, 8)
    # Wrap the value in a single-element array so the digests are computed once rather than per reference.
    return transform(array(concat(payload, checksum)), _encode_base58)[0]


def _encode_base58(hex_digits: Column) -> Column:
    """Base58-encode a hex number too large for any SQL numeric type, without leading zeros.

    Each limb is multiplied by its place value, expressed as groups of Base58 digits. The products are summed
    per group within 64 bits, then a single pass divides by the group base to propagate carries from low to high.
    """
    base = 58**_GROUP_DIGITS
    padded = lpad(hex_digits, _LIMBS * _LIMB_DIGITS, "0")
    place_values = (16 ** (_LIMB_DIGITS * limb) for limb in reversed(range(_LIMBS)))
    weight_literals = (
        ", ".join(f"{value // base**group % base}L" for group in range(_GROUPS))
        for value in place_values
    )
    weights = expr(
        f"array({', '.join(f'array({literals})' for literals in weight_literals)})"
    )

    def multiply_limb(limb_weights: Column, limb_index: Column) -> Column:
        limb = conv(
            substring(padded, limb_index * _LIMB_DIGITS + 1, _LIMB_DIGITS), 16, 10
        ).cast("bigint")
        return zip_with(
            limb_weights,
            array_repeat(limb, _GROUPS),
            lambda weight, value: weight * value,
        )

    def add_elementwise(acc: Column, products: Column) -> Column:
        return zip_with(acc, products, lambda left, right: left + right)

    def encode_group(acc: Column, group_sum: Column) -> Column:
        total = group_sum + acc["carry"]
        digits = (
            call_function("div", total, lit(58**power)) % 58
            for power in reversed(range(_GROUP_DIGITS))
        )
        encoded = concat(
            *(
                substring(lit(BASE58_DIGITS), digit.cast("int") + 1, 1)
                for digit in digits
            ),
            acc["text"],
        )
        return struct(
            call_function("div", total, lit(base)).alias("carry"), encoded.alias("text")
        )

    group_sums = aggregate(
        transform(weights, multiply_limb),
        expr(f"array_repeat(0L, {_GROUPS})"),
        add_elementwise,
    )
    encoded = aggregate(
        group_sums, expr("named_struct('carry', 0L, 'text', '')"), encode_group
    )["text"]
    return ltrim(encoded, lit(BASE58_DIGITS[0]))


ADDRESS_FORMATS = {"lower": lower, "upper": upper, "tron": tron_address}


def format_addresses(table: DataFrame, address_format: str) -> DataFrame:
    """Apply one of ``ADDRESS_FORMATS`` to every address in an EVM table, including those in structs and arrays."""
    if address_format not in ADDRESS_FORMATS:
        raise ValueError(
            f"unknown address format {address_format!r}; choose from {sorted(ADDRESS_FORMATS)}"
        )
    formatter = ADDRESS_FORMATS[address_format]
    fields = _find_address_fields(table.schema)
    return table.withColumns(
        {
            name: _format_nested_addresses(col(name), data_type, formatter)
            for name, data_type in fields.items()
        }
    )


def _find_address_fields(schema: StructType) -> dict[str, DataType]:
    """Return the names and types of the fields that are addresses or contain nested addresses."""
    address_fields = {}
    for field in schema:
        inner_type = (
            field.dataType.elementType
            if isinstance(field.dataType, ArrayType)
            else field.dataType
        )
        if (
            _find_address_fields(inner_type)
            if isinstance(inner_type, StructType)
            else field.name.endswith(_ADDRESS_FIELD_NAMES)
        ):
            address_fields[field.name] = field.dataType
    return address_fields


def _format_nested_addresses(
    column: Column, data_type: DataType, formatter: Callable[[Column], Column]
) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            column,
            lambda element: _format_nested_addresses(
                element, data_type.elementType, formatter
            ),
        )
    if not isinstance(data_type, StructType):
        return formatter(column)
    result = column
    for name, field_type in _find_address_fields(data_type).items():
        result = result.withField(
            name, _format_nested_addresses(column[name], field_type, formatter)
        )
    return result
