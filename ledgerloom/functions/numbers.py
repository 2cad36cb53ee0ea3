"""SQL expressions for parsing and converting the numeric formats used by nodes and exporters.

Ledger amounts can reach 2^256, which overflows every exact Spark numeric type. They are stored as
*decimal strings*: exact base-10 digits without leading zeros. Use :mod:`ledgerloom.functions.big_sums` to sum them.
"""

SATS_PER_COIN = 10**8
COIN_DECIMALS = 18
COINS_PATTERN = r"[0-9]{1,20}(\.[0-9]{1,18})?"

# Spark has no 256-bit integer type, but it bundles this parser and can call it inside the JVM.
_BIG_INTEGER_PARSER = "'org.apache.commons.lang3.math.NumberUtils', 'createBigInteger'"


def is_hex_quantity(text: str) -> str:
    """Check whether the string is ``0x`` followed by 1 to 64 hex digits."""
    return rf"({text} RLIKE r'^0x\p{{XDigit}}{{1,64}}\z')"


def is_hex_word(text: str) -> str:
    """Check whether the string is a full 32-byte word: ``0x`` followed by exactly 64 hex digits."""
    return rf"({text} RLIKE r'^0x\p{{XDigit}}{{64}}\z')"


def hex_to_long(text: str) -> str:
    """Convert a hex quantity to bigint, returning null on overflow."""
    return f"try_cast({_parse_hex_uint64(text)} AS bigint)"


def hex_to_int(text: str) -> str:
    """Convert a hex quantity to int, returning null on overflow."""
    return f"try_cast({_parse_hex_uint64(text)} AS int)"


def _parse_hex_uint64(text: str) -> str:
    return rf"conv(regexp_extract({text}, r'^0x0{{0,48}}(\p{{XDigit}}{{1,16}})\z', 1), 16, 10)"


def hex_to_decimal(text: str) -> str:
    """Convert a hex quantity of up to 256 bits to a decimal string.

    Only values wider than 64 bits need a ``java_method`` call. Spark allows that call in a projection or
    a filter, but not inside an aggregate or a join condition.
    """
    uint64_expr = f"conv(substring({text}, 3), 16, 10)"
    big_integer_expr = f"java_method({_BIG_INTEGER_PARSER}, {text})"
    return f"if({is_hex_quantity(text)}, if(octet_length({text}) <= 18, {uint64_expr}, {big_integer_expr}), NULL)"


def is_integer(text: str) -> str:
    """Check whether the string contains only ASCII digits, with an optional leading minus sign."""
    return rf"({text} RLIKE r'^-?[0-9]+\z')"


def whole(text: str, sql_type: str = "bigint") -> str:
    """Parse an integer string as ``sql_type``, returning null on overflow. Stricter than a cast."""
    return f"if({is_integer(text)}, try_cast({text} AS {sql_type}), NULL)"


def whole_to_decimal(text: str) -> str:
    """Normalize an integer string of any length to a decimal string."""
    return rf"if({is_integer(text)}, regexp_replace({text}, r'^-0*(?=0\z)|^(-?)0+(?=.)', '$1'), NULL)"


def integer_part(text: str) -> str:
    """Truncate a number in plain or scientific notation to its integer part, as a decimal string."""
    from_plain = rf"regexp_extract({text}, r'^(-?[0-9]+)(\.[0-9]+)?\z', 1)"
    number = f"try_cast({text} AS decimal(38,12))"
    from_scientific = f"string(if({number} < 0, ceil({number}), floor({number})))"
    return whole_to_decimal(f"coalesce(nullif({from_plain}, ''), {from_scientific})")


def listed_number(text: str) -> str:
    """Parse a user-supplied block number, in decimal or ``0x`` hex, as bigint."""
    from_decimal = rf"nullif(regexp_extract({text}, r'^[0-9]+\z', 0), '')"
    from_hex = (
        rf"conv(regexp_extract({text}, r'^0x0*(\p{{XDigit}}{{1,16}})\z', 1), 16, 10)"
    )
    return f"try_cast(coalesce({from_decimal}, {from_hex}) AS bigint)"


def coins_to_sats(coins: str) -> str:
    """Convert a decimal amount of Bitcoin-style coins to satoshis without losing precision."""
    return f"try_cast({coins} * {SATS_PER_COIN} AS bigint)"


def coins_to_float_sats(coins: str) -> str:
    """Convert coins to satoshis in double precision. Inexact: 0.29 coins gives just under 29000000."""
    return f"(double({coins}) * {SATS_PER_COIN}D)"


def nearly_equal(left: str, right: str) -> str:
    """Check whether two floating-point amounts differ by less than one unit."""
    return f"(abs({left} - {right}) < 1)"


def coins_to_units(text: str) -> str:
    """Convert an EVM coin amount such as ``'1.5'`` to base units, as decimal(38,0)."""
    is_valid = rf"{text} RLIKE r'^{COINS_PATTERN}\z'"
    digits = f"concat(split_part({text}, '.', 1), rpad(split_part({text}, '.', 2), {COIN_DECIMALS}, '0'))"
    return f"if({is_valid}, try_cast({digits} AS decimal(38,0)), NULL)"


def units_to_coins(amount: str) -> str:
    """Format a non-negative amount of base units as an exact coin amount, without trailing zeros."""
    padded = f"concat('{'0' * COIN_DECIMALS}', string({amount}))"
    fixed_point = rf"regexp_replace({padded}, r'^0*([0-9]+)([0-9]{{{COIN_DECIMALS}}})\z', '$1.$2')"
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {fixed_point}))"
