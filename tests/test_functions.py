"""Test scalar functions and exact aggregates against Python's arithmetic and JSON parser."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from ledgerloom.functions import json_text, numbers, times
from ledgerloom.functions.addresses import format_addresses, tron_address
from ledgerloom.functions.big_sums import big_max, big_min, big_sum
from ledgerloom.functions.sql import literal, project
from tests.brute_force import wire
from tests.made_up import EDGE_CASE_STRINGS, INTEGER_BOUNDARIES

QUANTITIES = [
    fmt.format(number)
    for number in INTEGER_BOUNDARIES
    for fmt in ("0x{:x}", "0x{:X}", "0x{:064x}", "0x{:065x}")
]
QUANTITIES += [hex(random.Random(bits).getrandbits(bits)) for bits in range(1, 257)]
QUANTITIES += [
    None,
    "",
    "0x",
    "0xg",
    "0X1",
    "10",
    "-0x1",
    "0x-1",
    "0x+1",
    "0x1\n",
    " 0x1",
    "0x１",
    "#1",
]


@pytest.fixture
def evaluate(spark):
    def apply(function, values, sql_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {sql_type}")
        return [row.y for row in project(df, y=function("x")).collect()]

    return apply


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (numbers.hex_to_decimal, lambda text: wire.digits(wire.parse_quantity(text))),
        (numbers.hex_to_long, lambda text: wire.parse_quantity(text, wire.LONG)),
        (numbers.hex_to_int, lambda text: wire.parse_quantity(text, wire.INT)),
    ],
)
def test_quantities_are_exact_or_null(evaluate, function, expected):
    assert evaluate(function, QUANTITIES) == [expected(text) for text in QUANTITIES]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            numbers.whole,
            {"007": 7, "-3": -3, "+3": None, " 3": None, "3.0": None, str(2**63): None},
        ),
        (
            numbers.whole_to_decimal,
            {"-00": "0", "-012": "-12", "0": "0", "9" * 90: "9" * 90, "1e3": None},
        ),
        (
            numbers.integer_part,
            {
                "7.99999999999999": "7",
                "1.1E14": "110000000000000",
                "4.6E-10": "0",
                '"1"': None,
            },
        ),
        (
            numbers.listed_number,
            {"0x1f": 31, "031": 31, "-1": None, "0x": None, "0x" + "f" * 16: None},
        ),
        (
            numbers.coins_to_units,
            {"1.5": 15 * 10**17, "0." + "0" * 17 + "1": 1, "1.": None, "1e3": None},
        ),
        (
            numbers.units_to_coins,
            {
                "0": "0",
                "1": "0." + "0" * 17 + "1",
                str(10**20): "100",
                str(105 * 10**17): "10.5",
            },
        ),
        (
            times.iso_to_ms,
            {
                "1970-01-01T00:00:01Z": 1000,
                "2025-02-30T00:00:00Z": None,
                "2025-03-03": None,
            },
        ),
    ],
)
def test_parses_numbers_and_timestamps_from_strings(evaluate, function, cases):
    assert evaluate(function, cases) == list(cases.values())


def test_satoshi_conversion_is_exact_with_decimals_but_not_floats(evaluate):
    coins = [Decimal("0.29")]
    assert evaluate(numbers.coins_to_sats, coins, "decimal(28,8)") == [29_000_000]
    assert (
        int(evaluate(numbers.coins_to_float_sats, coins, "decimal(28,8)")[0])
        == 28_999_999
    )


def test_amounts_less_than_one_apart_are_nearly_equal(evaluate):
    assert evaluate(
        lambda x: numbers.nearly_equal(x, "100D"), [100.0, 99.1, 101.0], "double"
    ) == [True, True, False]


def test_timestamps_round_down_in_utc_including_before_epoch(evaluate):
    assert evaluate(times.utc_date, [-1, 86_399_999], "bigint") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
    assert evaluate(times.utc_hour, [-1, 3_600_000], "bigint") == [23, 1]
    assert evaluate(times.nanos_to_ms, [-1, 1_999_999], "bigint") == [-1, 1]


def test_big_integer_aggregates_match_python(spark):
    rng = random.Random(0)
    groups = [
        [
            (rng.getrandbits(rng.randint(1, bits)), rng.choice(signs))
            for _ in range(size)
        ]
        for bits in (8, 60, 119, 130, 256)
        for signs in ([1], [-1], [1, -1])
        for size in (1, 2, 300)
    ]
    groups += [
        [(2**256 - 1, 1), (2**256 - 1, -1)],
        [(10**36, 1), (1, -1)],
        [(10**36 - 1, 1)] * 200,
        [(0, -1)],
    ]
    rows = [
        (key, str(amount), sign)
        for key, group in enumerate(groups)
        for amount, sign in group
    ]
    df = spark.createDataFrame(rows, "key int, amount string, sign int")
    totals_df = df.groupBy("key").agg(
        *map(expr, [big_sum("amount", "sign"), big_min("amount"), big_max("amount")])
    )
    assert [tuple(row)[1:] for row in totals_df.orderBy("key").collect()] == [
        (
            str(sum(amount * sign for amount, sign in group)),
            str(min(group)[0]),
            str(max(group)[0]),
        )
        for group in groups
    ]


def test_json_validation_matches_python(evaluate):
    # Generate every truncation and every single-character deletion, duplication or replacement.
    text = '{"a":{"b":[{"c":"x\\n"},null],"skipped":[1.5,true,"y"]},"d":-12}'
    mutations = [text[:end] for end in range(len(text))]
    for index, char in enumerate(text):
        mutations += [
            text[:index] + replacement + text[index + 1 :]
            for replacement in ["", char * 2, *",:]}[{\"'\n"]
        ]
    valid = [wire.loads(case) is not wire.NOT_JSON for case in mutations]
    schema = "struct<a struct<b array<struct<c string>>>, d string>"
    assert evaluate(json_text.is_json, mutations) == valid
    parsed = evaluate(
        lambda x: f"{json_text.parse_json_object(x, schema)} IS NOT NULL", mutations
    )
    assert [
        case
        for case, actual, expected in zip(mutations, parsed, valid, strict=True)
        if actual != expected
    ] == []


def test_strings_round_trip_through_json_and_sql_literals(spark, evaluate):
    texts = [*EDGE_CASE_STRINGS, "it's", "${spark.app.name}"]
    assert [
        json.loads(quoted) for quoted in evaluate(json_text.json_string, texts)
    ] == texts
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_tron_address_encodes_known_contract(spark):
    addresses_df = spark.createDataFrame(
        [("0xA614f803b6fd780986a42c78ec9c7f77e6ded13c",), ("0x1",), (None,)], "x string"
    )
    encoded = [row[0] for row in addresses_df.select(tron_address("x")).collect()]
    assert encoded == ["TR7NHqjeKQxGTCi8q8ZY4pL8otSzgjLj6t", None, None]


@pytest.mark.parametrize(
    ("address_format", "rendered"),
    [("upper", "0X" + "0" * 40), ("tron", "T9yD14Nj9j7xAB4dbGeiX9h8unkKHxuWwb")],
)
def test_nested_addresses_are_formatted_and_hashes_are_not(
    spark, address_format, rendered
):
    zero_address = literal("0x" + "0" * 40)
    logs = f"array(named_struct('address', {zero_address}))"
    df = project(
        spark.range(1),
        hash=zero_address,
        to_address=zero_address,
        block=f"named_struct('miner', {zero_address})",
        transactions=f"array(NULL, named_struct('from_address', {zero_address}, 'logs', {logs}))",
    )
    row = format_addresses(df, address_format).first()
    null_tx, nested_tx = row.transactions
    assert (
        row.to_address,
        row.block.miner,
        nested_tx.from_address,
        nested_tx.logs[0].address,
    ) == (rendered,) * 4
    assert (row.hash, null_tx) == ("0x" + "0" * 40, None)
