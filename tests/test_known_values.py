"""Decode a small synthetic response for each ledger family and compare it with hand-computed rows."""

import json
from decimal import Decimal

import pytest

from ledgerloom.chains import evm, icp, solana, vechain
from ledgerloom.sources.documents import filter_valid_records
from tests.comparison import collect_rows


@pytest.fixture
def decode(spark):
    def decode_document(layout, transform, document, *columns):
        raw_df = spark.createDataFrame(
            [(0, "c", json.dumps(document))], "seq bigint, chain string, body string"
        )
        return [
            tuple(row.values())
            for row in collect_rows(
                transform(filter_valid_records(layout.parse(raw_df))).select(*columns)
            )
        ]

    return decode_document


def test_decodes_evm_hex_quantities(decode):
    def extract_transactions(blocks_df):
        return evm.transactions(
            evm.with_synthetic_receipts(evm.explode_transactions(blocks_df))
        )

    tx = {
        "hash": "0xa",
        "nonce": "0x124",
        "gas": "0x5208",
        "value": "0xde0b6b3a7640000",
    }
    block = {
        "result": {
            "number": "0x10",
            "hash": "0xb",
            "timestamp": "0x3c",
            "transactions": [tx],
        }
    }
    rows = decode(
        evm.BLOCKS,
        extract_transactions,
        block,
        "block_number",
        "ts",
        "nonce",
        "gas",
        "value",
    )
    assert rows == [(16, 60_000, "292", 21_000, "1000000000000000000")]


def test_decodes_icp_approval_with_max_uint64_amount(decode):
    entry = {
        "block_height": "7",
        "block_hash": "b",
        "created_at": 9,
        "amount": str(2**64 - 1),
        "fee": "10000",
    }
    rows = decode(
        icp.LEDGER_PAGES,
        icp.ledger_transactions,
        {"blocks": [entry]},
        "ts",
        "to_account",
        "amount",
        "fee",
    )
    assert rows == [(9000, None, Decimal("18446744073709551615"), 10_000)]


def test_decodes_rosetta_payment_from_unordered_operations(decode):
    operations = [
        {
            "type": op_type,
            "status": "Completed",
            "account": {"address": address},
            "amount": {"value": value},
        }
        for op_type, address, value in [
            ("FEE", "a", "-2"),
            ("TRANSACTION", "b", "50"),
            ("TRANSACTION", "a", "-50"),
        ]
    ]
    tx = {"operations": operations, "metadata": {"timestamp": 1_999_999}}
    block = {
        "block": {
            "block_identifier": {"index": 1, "hash": "h"},
            "timestamp": 1,
            "transactions": [tx],
        }
    }
    columns = ("from_account", "to_account", "amount", "fee", "ts")
    assert decode(icp.ROSETTA_BLOCKS, icp.rosetta_transactions, block, *columns) == [
        ("a", "b", 50, 2, 1)
    ]


def test_vechain_clauses_include_only_their_own_events(decode):
    tx = {
        "clauses": [
            {"to": "x", "data": "0x01"},
            {"to": "y", "data": "0x"},
            {"to": None, "data": "0x02"},
        ],
        "outputs": [
            {"events": [{"address": address}]}
            for address in ("of x", "of y", "of the new contract")
        ],
    }
    block = {"number": 1, "id": "b", "timestamp": 1, "transactions": [tx]}
    rows = decode(
        vechain.EXPANDED_BLOCKS,
        vechain.fat_clauses,
        block,
        "to_address",
        "logs.address",
    )
    assert rows == [("x", ["of x"]), ("y", []), (None, ["of the new contract"])]


def test_solana_signatures_are_indexed_per_block(decode):
    successful_tx = {"transaction": {"signatures": ["s1", "s2"]}}
    failed_tx = {
        "transaction": {"signatures": ["s3"]},
        "meta": {"status": {"Err": {"InstructionError": [0, "Custom"]}}},
    }
    block = {
        "result": {
            "blockhash": "b",
            "parentSlot": 41,
            "blockTime": 1,
            "transactions": [successful_tx, failed_tx],
        }
    }
    assert decode(
        solana.BLOCKS,
        solana.transactions,
        block,
        "slot",
        "sig_index",
        "signature",
        "status",
    ) == [
        (42, 0, "s1", "Ok"),
        (42, 1, "s2", "Ok"),
        (42, 2, "s3", '{"InstructionError":[0,"Custom"]}'),
    ]
