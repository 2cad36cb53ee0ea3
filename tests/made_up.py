"""Synthetic archive generator for tests. Much of the data is deliberately malformed.

Values are drawn from small pools, so that keys are duplicated and collide across chains. Any field
of a document may be missing, null, of the wrong type, malformed or out of range.
"""

import base64
import json
import random
import re
import struct
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.archive import SCHEMAS
from tests.brute_force import lines

CHAINS = ["alpha", "alpha", "Alpha", "b/é t=a%", "007", ""]
START_TIME = datetime(2025, 3, 3, 23, 57, tzinfo=UTC)
TRANSFER = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
ADDRESSES = [
    f"0x{number:040x}" for number in (0, 0xA1, 0xB2, 0xC3, 0xD4, 0xE5, 0xF6, 2**160 - 1)
]
ADDRESSES += [f"0x{0xA1:040X}", f" {ADDRESSES[2]}", "0xÉß", ""]

ABSENT = object()
EDGE_CASE_STRINGS = [
    "",
    " ",
    "0x",
    " 0xAb ",
    'a,"b"\\',
    "x\r\ny\n",
    "\r",
    "é中😀",
    "null",
    "\\N",
    "#",
    '""',
    "\ufeff\0",
]
EDGE_CASE_TEXT_VALUES = [
    *EDGE_CASE_STRINGS,
    '"result":[',
    '"result":null',
    12,
    True,
    {"a": [1, None]},
    ["error", "code"],
]
EDGE_CASE_QUANTITIES = [
    "0x",
    "0xzz",
    "0X1",
    "1",
    5,
    " 0x1",
    "0x1\n",
    "-0x1",
    "0x-1",
    "0x١",
    "0x" + "0" * 64 + "1",
    {},
]
INTEGER_BOUNDARIES = [
    0,
    2**31 - 1,
    2**31,
    2**63 - 1,
    2**63,
    2**64 - 1,
    2**64,
    10**38,
    2**256 - 1,
]
EDGE_CASE_INTEGERS = [
    "",
    "+1",
    " 1",
    "1.0",
    "-",
    "ten",
    "0x1",
    "١",
    "007",
    "-0",
    -7,
    1.5,
    True,
    [1],
]
INVALID_AMOUNTS = ["1e3", "-1", "1.", "1\n"]
MALFORMED_BODIES = [
    None,
    "",
    "  ",
    "\n",
    "<html>502</html>",
    "[]",
    "[1,2]",
    "null",
    '"text"',
    "{}",
    "{'result':1}",
]
MALFORMED_BODIES += [
    '{"result":null}',
    '{"error":{"code":-32000}}',
    '{"error":{"code":"429"},"result" : null}',
]
MALFORMED_BODIES += [
    '{"error":"busy"}',
    '{"error":{"code":1.5}}',
    '[{"error":{"code":7}},{"result":null},3]',
]


def write_archive(folder, **tables):
    """Write all archive tables as Parquet; omitted tables are empty. Requires an active SparkSession."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def dumps(value, **json_options):
    """Serialize to JSON, omitting ``ABSENT`` fields and writing decimals as unquoted numbers."""

    def drop_absent(item):
        if isinstance(item, dict):
            return {
                name: drop_absent(field)
                for name, field in item.items()
                if field is not ABSENT
            }
        if isinstance(item, list):
            return [drop_absent(entry) for entry in item]
        return None if item is ABSENT else item

    return re.sub(
        '"<bare>(.*?)"',
        r"\1",
        json.dumps(
            drop_absent(value), default=lambda number: f"<bare>{number}", **json_options
        ),
    )


class ArchiveGenerator(random.Random):
    """Generate archive tables from a random seed."""

    def archive(self):
        tables = {name: getattr(self, name)() for name in SCHEMAS}
        for rows in tables.values():
            self.shuffle(rows)
        return tables

    # Field values

    def mostly(self, default, *edge_cases):
        return (
            default
            if self.random() < 0.88
            else self.choice([ABSENT, None, *edge_cases])
        )

    def some(self, factory, max_count=3):
        return [factory() for _ in range(self.randint(0, max_count))]

    def listed(self, entries):
        return self.mostly(
            [entry if self.random() < 0.97 else None for entry in entries],
            "list",
            {"a": 1},
        )

    def one_or_a_list(self, factory, max_count):
        return {"result": self.choice([factory(), self.some(factory, max_count)])}

    def nested(self, **fields):
        return self.mostly(
            fields | {"further": {"error": {"code": 1}, "result": None}}, "text", 3
        )

    def text(self):
        return self.mostly(f"0x{self.getrandbits(32):x}", *EDGE_CASE_TEXT_VALUES)

    def texts(self, names):
        return {name: self.text() for name in names.split()}

    def text_list(self):
        return self.listed(self.some(self.text))

    def amount(self):
        return (
            self.choice(INTEGER_BOUNDARIES)
            if self.random() < 0.2
            else self.getrandbits(self.choice([4, 20, 20, 70]))
        )

    def quantities(self, names):
        def make_quantity():
            return self.choice(["0x{:x}", "0x{:X}", "0x{:064x}"]).format(self.amount())

        return {
            name: self.mostly(make_quantity(), *EDGE_CASE_QUANTITIES)
            for name in names.split()
        }

    def whole(self, number):
        return self.mostly(self.choice([number, str(number)]), *EDGE_CASE_INTEGERS)

    def wholes(self, names):
        return {name: self.whole(self.amount()) for name in names.split()}

    def seconds(self):
        return int(START_TIME.timestamp()) + self.randrange(400)

    def flag(self):
        return self.mostly(self.random() < 0.5, "true", 1)

    def word(self, number):
        return self.choices(
            [f"0x{number:064x}", f"0x{number:064X}", None, "0x", "0x" + "1" * 66],
            [9, 3, 1, 1, 1],
        )[0]

    def log(self):
        signature = self.choices(
            [TRANSFER, TRANSFER.upper(), TRANSFER[:18] + "0" * 48, None], [12, 2, 1, 1]
        )[0]
        topics = [
            signature,
            self.word(self.randrange(9, 13)),
            self.word(self.randrange(9, 13)),
            self.word(7),
        ]
        return {
            "address": self.choice([*ADDRESSES[1:3], ADDRESSES[8], None]),
            "data": self.word(self.amount()),
            "topics": self.choices(
                [topics[:3], topics, topics[:2], [], None], [14, 2, 1, 1, 1]
            )[0],
        }

    # Rows

    def arrived(self, rows):
        """Yield rows with a strictly increasing ``seq`` and an arrival time that is sometimes out of order."""
        seq = self.choice([-50, 10**17])
        for index, row in enumerate(rows):
            seq += self.randint(1, 9)
            seconds = index // 2 + self.choice([0, 0, 0, -7, 4])
            offset = timedelta(seconds=seconds, microseconds=self.choice([0, 999_999]))
            yield {
                "seq": seq,
                "received_at": START_TIME + offset,
                "chain": self.choice(CHAINS),
            } | row

    def body(self, factory):
        document = self.choices(
            [factory(), [factory(), factory()], [factory(), 1, None, [factory()]]],
            [12, 3, 1],
        )[0]
        text = dumps(
            document,
            **self.choice(
                [{"separators": (",", ":")}, {"indent": 1}, {"ensure_ascii": False}]
            ),
        )
        end = self.randrange(len(text))
        corrupted = [
            text[:end],
            text + text,
            f"{text},{text}",
            f"{text} x",
            text.replace(",", ",,", 1),
            text + "]",
        ]
        return self.choices(
            [
                text,
                f" \n{text}\t",
                self.choice(corrupted),
                self.choice(MALFORMED_BODIES),
            ],
            [20, 2, 2, 2],
        )[0]

    def responses(self, count, **factories):
        rows = [
            {
                "kind": kind,
                "asked": str(self.randrange(8)),
                "tx_hash": self.tx_hash(),
                "body": self.body(factory),
            }
            for kind, factory in factories.items()
            for _ in range(count)
        ]
        self.shuffle(rows)
        return list(self.arrived(rows))

    # EVM nodes

    def tx_hash(self):
        return self.choice(["0xa1", "0xA1", "0xb2", "0xc3", "0xd4", "0xe5"])

    def block_hash(self):
        return self.choice(["0xb{:x}", "0xb{:x}", "0xB{:x}"]).format(self.randrange(9))

    def evm_transaction(self):
        return {
            "hash": self.tx_hash() if self.random() < 0.95 else None,
            "from": self.mostly(self.choice([ADDRESSES[1], ADDRESSES[8]])),
            "nonce": self.mostly(
                self.choice(["0x1", "0x01", "0x2"]), *EDGE_CASE_QUANTITIES
            ),
            **self.texts("to input r s"),
            **self.quantities(
                "value gas gasPrice type chainId maxFeePerGas maxPriorityFeePerGas v"
            ),
        }

    def evm_head(self):
        return {
            "number": self.mostly(hex(self.randrange(50)), *EDGE_CASE_QUANTITIES),
            "hash": self.mostly(self.block_hash()),
            "timestamp": self.mostly(hex(self.seconds()), *EDGE_CASE_QUANTITIES),
            **self.texts("parentHash nonce sha3Uncles logsBloom miner extraData"),
            **self.texts("transactionsRoot stateRoot receiptsRoot"),
            **self.quantities(
                "difficulty totalDifficulty gasLimit gasUsed baseFeePerGas size"
            ),
        }

    def evm_blocks(self):
        def make_block():
            return {
                "result": self.evm_head()
                | {"transactions": self.listed(self.some(self.evm_transaction))}
            }

        return self.responses(150, block=make_block)

    def evm_receipts(self):
        def make_receipt():
            return {
                "blockHash": self.mostly(self.block_hash()),
                "transactionHash": self.mostly(self.tx_hash()),
                "contractAddress": self.text(),
                "logs": self.listed(
                    self.some(lambda: self.log() | self.quantities("logIndex"))
                ),
                **self.quantities("cumulativeGasUsed gasUsed status effectiveGasPrice"),
            }

        return self.responses(350, receipts=lambda: self.one_or_a_list(make_receipt, 9))

    def ws_frames(self):
        def make_frame_factory(factory):
            return lambda: self.choices(
                [{"params": self.nested(result=factory())}, {"result": "0x9"}], [9, 1]
            )[0]

        return self.responses(
            150,
            head=make_frame_factory(self.evm_head),
            pending=make_frame_factory(lambda: self.mostly(self.tx_hash(), 4)),
        )

    def txpool_snapshots(self):
        def make_tx():
            return self.evm_transaction() | self.choice(
                [{}, {"hash": f"0xf{self.randrange(4)}"}]
            )

        def make_pool():
            senders = self.sample(ADDRESSES, self.randint(0, 3))
            return self.mostly(
                {
                    sender: self.mostly({"1": make_tx(), "0": self.mostly(make_tx())})
                    for sender in senders
                }
            )

        return self.responses(
            80,
            poll=lambda: {
                "result": self.nested(queued=make_pool(), pending=make_pool())
            },
        )

    def pending_lookups(self):
        def make_account():
            slots = self.sample(["0x0", "0xA", ""], 2)
            storage = self.mostly(
                {slot: self.choice(["0x1", "0x2", None]) for slot in slots}
            )
            balance = self.mostly(
                self.choice(["0x5", "0x05", hex(2**200)]), *EDGE_CASE_QUANTITIES
            )
            return self.mostly(
                {
                    "balance": balance,
                    "nonce": self.whole(7),
                    "code": self.text(),
                    "storage": storage,
                }
            )

        def make_accounts():
            return self.mostly(
                {address: make_account() for address in self.sample(ADDRESSES[:3], 2)}
            )

        def make_call(depth):
            subcalls = (
                [make_call(depth - 1)]
                if depth > 2
                else self.some(lambda: make_call(depth - 1), depth)
            )
            call = self.texts("type from to revertReason") | self.quantities(
                "value gas gasUsed"
            )
            return call | {
                "error": self.mostly(ABSENT, *EDGE_CASE_TEXT_VALUES),
                "calls": subcalls if depth > 2 else self.listed(subcalls),
            }

        return self.responses(
            45,
            transaction=lambda: {"result": self.nested(**self.evm_transaction())},
            state=lambda: {
                "result": self.nested(pre=make_accounts(), post=make_accounts())
            },
            calls=lambda: {
                "result": self.nested(**make_call(self.choice([0, 2, 2, 2, 2, 60])))
            },
        )

    # Non-EVM chains

    def btc_responses(self):
        def make_txid():
            return self.mostly(f"t{self.randrange(40)}")

        def make_output():
            coins = self.choice(
                [
                    "0.29",
                    "0.29",
                    "0",
                    "50",
                    "1E-8",
                    "20999999.99999999",
                    f"{self.random():.8f}",
                ]
            )
            address = self.mostly(self.choice("aAé😀\uffee") + str(self.randrange(9)))
            return {
                "value": self.mostly(Decimal(coins), "much", "0.5"),
                "scriptPubKey": self.nested(address=address),
            }

        def make_input():
            return {
                "coinbase": self.mostly(ABSENT, "03", "", 3),
                "txid": make_txid(),
                "vout": self.whole(self.randrange(2)),
                "txinwitness": self.text_list(),
                "scriptSig": self.texts("asm hex"),
                "prevout": self.nested(**make_output()),
                **self.wholes("sequence"),
            }

        def make_tx():
            vin_vout = {
                "vin": self.listed(self.some(make_input)),
                "vout": self.listed(self.some(make_output)),
            }
            return (
                {"txid": make_txid(), "hash": self.text()}
                | self.wholes("version size vsize weight locktime")
                | vin_vout
            )

        def make_block():
            block = {
                "hash": self.mostly(self.block_hash()),
                "height": self.whole(self.randrange(8)),
                "time": self.whole(self.seconds()),
                "difficulty": self.choice(
                    [
                        Decimal(text)
                        for text in ("1", "1.1E+14", "4.6E-10", "7.99999999999999")
                    ]
                ),
                "tx": self.listed(self.some(make_tx, 4)),
                **self.texts(
                    "merkleroot bits chainwork previousblockhash nextblockhash"
                ),
                **self.wholes(
                    "mediantime confirmations version nonce nTx strippedsize size weight"
                ),
            }
            return self.choice([block, {"result": block, "error": None}])

        return self.responses(
            70,
            block=make_block,
            hash=lambda: {"result": self.mostly(self.block_hash())},
        )

    def node_responses(self):
        return self.responses(
            60,
            icp_ledger=lambda: {"blocks": self.listed(self.some(self.icp_entry))},
            icp_rosetta=self.rosetta_block,
            starknet_block=self.starknet_block,
            starknet_receipts=lambda: self.one_or_a_list(self.starknet_receipt, 50),
            vechain_block=lambda: self.vechain_block(self.text),
            vechain_expanded=lambda: self.vechain_block(self.vechain_transaction),
            stellar_ledger=self.stellar_ledger,
            stellar_page=lambda: {
                "_embedded": self.nested(
                    records=self.listed(self.some(self.stellar_record, 5))
                )
            },
            solana_block=self.solana_block,
        )

    def identity(self, number_field, hash_field, time_field):
        return {
            number_field: self.whole(self.randrange(12)),
            hash_field: self.mostly(self.block_hash()),
            time_field: self.whole(self.seconds()),
        }

    def icp_entry(self):
        return (
            self.identity("block_height", "block_hash", "created_at")
            | self.texts("parent_hash transaction_hash transfer_type memo icrc1_memo")
            | self.texts(
                "from_account_identifier to_account_identifier spender_account_identifier"
            )
            | self.wholes("fee allowance expected_allowance expires_at")
            | {"amount": self.whole(self.choice([10_000, 10_001, self.amount()]))}
        )

    def rosetta_block(self):
        def make_operation():
            amount = self.mostly(
                self.choice(["{}", "-{}", " -{} "]).format(self.amount()),
                "--1",
                "-",
                "x",
                -4,
            )
            return {
                "type": self.mostly(
                    self.choice(
                        ["TRANSACTION", "Transaction", "FEE", "fee", "TRANSFER", "MINT"]
                    )
                ),
                "status": self.mostly(
                    self.choice(["COMPLETED", "completed", "REVERTED"])
                ),
                "account": self.nested(address=self.text()),
                "amount": self.nested(value=amount),
            }

        def make_tx():
            return {
                "transaction_identifier": self.nested(hash=self.text()),
                "operations": self.listed(self.some(make_operation, 6)),
                "metadata": self.nested(**self.wholes("block_height memo timestamp")),
            }

        identifier = self.identity("index", "hash", "timestamp")
        block = {
            "block_identifier": identifier,
            "parent_block_identifier": self.nested(hash=self.text()),
            "timestamp": identifier["timestamp"],
            "transactions": self.listed(self.some(make_tx)),
        }
        return {"block": block}

    def starknet_block(self):
        def make_tx():
            return (
                {"transaction_hash": self.mostly(self.tx_hash())}
                | {"signature": self.text_list(), "calldata": self.text_list()}
                | self.texts("type sender_address entry_point_selector")
                | self.quantities("version nonce max_fee")
            )

        header = self.identity("block_number", "block_hash", "timestamp")
        header |= self.texts("parent_hash new_root sequencer_address status")
        header["l1_gas_price"] = self.nested(**self.quantities("price_in_wei"))
        return {"result": header | {"transactions": self.listed(self.some(make_tx))}}

    def starknet_receipt(self):
        events = self.some(
            lambda: {
                "from_address": self.text(),
                "keys": self.text_list(),
                "data": self.text_list(),
            },
            2,
        )
        join_keys = {
            "block_hash": self.mostly(self.block_hash()),
            "transaction_hash": self.mostly(self.tx_hash()),
        }
        return (
            join_keys
            | self.texts("actual_fee execution_status finality_status")
            | {"events": self.listed(events)}
        )

    def vechain_block(self, tx_factory):
        return (
            self.identity("number", "id", "timestamp")
            | self.texts("parentID beneficiary txsRoot stateRoot receiptsRoot signer")
            | self.wholes("size gasLimit gasUsed totalScore txsFeatures")
            | {
                "com": self.flag(),
                "isFinalized": self.flag(),
                "transactions": self.listed(self.some(tx_factory)),
            }
        )

    def vechain_transaction(self):
        return {
            "reverted": self.flag(),
            "clauses": self.listed(
                self.some(lambda: self.texts("to data") | self.quantities("value"))
            ),
            "outputs": self.listed(
                self.some(lambda: {"events": self.listed(self.some(self.log))})
            ),
            **self.texts("id origin nonce blockRef delegator dependsOn gasPayer"),
            **self.wholes("size gas gasPriceCoef expiration gasUsed"),
            **self.quantities("paid reward"),
        }

    def iso_time(self):
        formatted = datetime.fromtimestamp(self.seconds(), UTC).strftime(
            "%Y-%m-%dT%H:%M:%SZ"
        )
        return self.mostly(formatted, "2025-02-30T10:00:00Z", "2025-03-03", "soon", 17)

    def stellar_ledger(self):
        counts = {
            f"{outcome}_transaction_count": self.whole(self.randrange(3))
            for outcome in ("successful", "failed")
        }
        header = {"closed_at": self.iso_time(), "prev_hash": self.text()}
        return self.identity("sequence", "hash", "time") | counts | header

    def stellar_record(self):
        xdr_values = [
            self.choice([100, -1, 2**63 - 1]),
            *self.choices([0, 0, 0, -1, 1, -9, 2**31 - 1], k=4),
        ]
        result = base64.b64encode(
            struct.pack(">qiiii", *xdr_values)[
                : self.choice([11, 12, 15, 16, 23, 24, 24])
            ]
        ).decode()
        return {
            "id": self.mostly(f"s{self.randrange(60)}"),
            "successful": self.flag(),
            "created_at": self.iso_time(),
            "valid_after": self.iso_time(),
            "signatures": self.text_list(),
            "result_xdr": self.mostly(
                result,
                "",
                result[:-1],
                f"{result}====",
                f"*{result[1:]}",
                f"{result}\n",
            ),
            **self.texts(
                "source_account source_account_sequence fee_account memo_type"
            ),
            **self.texts("envelope_xdr result_meta_xdr fee_meta_xdr"),
            **self.wholes("fee_charged max_fee operation_count"),
        }

    def solana_block(self):
        def make_tx():
            error = self.choice(
                [ABSENT, None, "AccountInUse", {"Z": [0, {"Custom": 1}], "A": "a é"}]
            )
            meta = self.wholes("computeUnitsConsumed fee") | {
                "logMessages": self.text_list(),
                "status": {"Err": error},
            }
            signed_tx = self.nested(
                signatures=self.text_list(),
                message=self.nested(accountKeys=self.text_list()),
            )
            version = self.mostly(self.choice(["legacy", 0]))
            return {
                "version": version,
                "meta": self.nested(**meta),
                "transaction": signed_tx,
            }

        header = self.identity("parentSlot", "blockhash", "blockTime") | self.wholes(
            "blockHeight"
        )
        return {
            "result": header
            | {
                "previousBlockhash": self.text(),
                "transactions": self.listed(self.some(make_tx)),
            }
        }

    # Text feeds

    def record(self, schema):
        def make_value(field_type, optional):
            if self.random() < (0.3 if optional else 0.008):
                return self.choice([ABSENT, None])
            if field_type == "list":
                return self.sample(["0xAb", "0xcd", ""], self.randint(0, 3))
            if self.random() < 0.03:
                return self.choice(
                    EDGE_CASE_INTEGERS + INTEGER_BOUNDARIES
                    if field_type
                    else EDGE_CASE_TEXT_VALUES
                )
            return {"": f"0xAb{self.randrange(9)}", "big": self.amount()}.get(
                field_type, self.randrange(10**9)
            )

        return {
            name: make_value(field_type, optional)
            for name, field_type, optional in lines.fields(schema)
        }

    def line(self, record):
        def format_cell(value):
            if isinstance(value, list):
                return '"{}"'.format(",".join(map(str, value)))
            return "" if value in (None, ABSENT) else str(value)

        as_json = dumps(record)
        cells = [format_cell(value) for value in record.values()]
        as_csv = ",".join(cells)
        edge_cases = [
            None,
            "",
            " \t\r\n",
            ",".join(record),
            ",".join(cells[:15]),
            f"{as_csv},",
            f"{as_csv}\r",
            f" {as_csv}",
        ]
        edge_cases += [
            as_csv[:-1],
            f'"{as_csv}',
            as_csv.replace("0xAb1", r'"a,\"b"'),
            as_json[:-3],
            f"  {as_json}\r",
            "1 2",
        ]
        edge_cases += [f"\t{as_json}", as_json * 2, as_json.replace('"', "'")]
        edge_cases += ["null", str(10**80), '"text"', "NaN", "01", "[1,]"]
        return self.choice([as_json, as_csv, self.choice(edge_cases)])

    def export_lines(self):
        def make_enriched_tx(tx_schema, block_schema, log_schema):
            logs = self.listed(self.some(lambda: self.record(log_schema)))
            return self.record(tx_schema) | {
                "block": self.record(block_schema),
                "logs": logs,
            }

        factories = {
            "block.etl": lambda: self.record(lines.ETL_BLOCK),
            "transaction.etl": lambda: self.record(lines.ETL_TRANSACTION),
            "transfer.etl": lambda: self.record(lines.ETL_TRANSFER),
            "log.etl": lambda: self.record(lines.ETL_LOG),
            "tx.etl": lambda: make_enriched_tx(
                lines.ETL_FAT, lines.ETL_BLOCK, lines.ETL_FAT_LOG
            ),
            "block.lake": lambda: self.record(lines.LAKE_BLOCK),
            "transaction.lake": lambda: self.record(lines.LAKE_TRANSACTION),
            "transfer.lake": lambda: self.record(lines.LAKE_TRANSFER),
            "log.lake": lambda: self.record(lines.LAKE_LOG),
            "tx.lake": lambda: make_enriched_tx(
                lines.LAKE_FAT, lines.LAKE_BLOCK, lines.LAKE_FAT_LOG
            ),
        }
        return list(
            self.arrived(
                {"feed": feed, "line": self.line(factories[feed]())}
                for feed in list(factories) * 90
            )
        )

    # Typed tables

    def wandering_heads(self, count):
        """Yield mostly consecutive block headers, with forks, rollbacks, duplicates and large gaps."""
        heights = dict.fromkeys(CHAINS, -2)
        for _ in range(count):
            chain = self.choice(CHAINS)
            heights[chain] += self.choices(
                [1, 0, -1, -3, -12, 3, 10**12], [60, 12, 6, 3, 1, 2, 1]
            )[0]
            hash_prefix, parent_prefix = self.choices("aAc", [8, 2, 1], k=2)
            yield {
                "chain": chain,
                "block_number": heights[chain],
                "block_hash": f"{hash_prefix}{heights[chain] % 40}",
                "parent_hash": f"{parent_prefix}{(heights[chain] - 1) % 40}",
                "block_time": START_TIME
                + timedelta(
                    seconds=heights[chain] % 1000 * 7 + self.choice([0, 0, 0, 3600.5])
                ),
            }

    def chain_heads(self):
        return list(
            self.arrived(
                head | {"tx_count": self.choice([None, 3])}
                for head in self.wandering_heads(600)
            )
        )

    def fat_transaction(self, tx_hash):
        def choose_nullable(*values):
            return self.choice([None, *values])

        return {
            "hash": tx_hash,
            "nonce": self.randrange(9),
            "transaction_index": self.randrange(9),
            "from_address": self.choice(ADDRESSES),
            "to_address": choose_nullable(*ADDRESSES),
            "value": Decimal(
                self.choice(
                    [
                        0,
                        0,
                        1,
                        15 * 10**17,
                        10**19 - 1,
                        10**19,
                        10**20 + 5 * 10**16,
                        10**38 - 1,
                    ]
                )
            ),
            "gas": self.choice([0, 100, 100, 21_000]),
            "gas_price": self.choice([self.randrange(100), 2**62 + self.randrange(9)]),
            "input": self.choice(
                [
                    "0x",
                    "0xa9059cbb" + "0" * self.choice([0, 0, 30_000]),
                    *EDGE_CASE_STRINGS,
                ]
            ),
            "max_priority_fee_per_gas": choose_nullable(0, 2**40),
            "receipt_cumulative_gas_used": self.randrange(10**6),
            "receipt_gas_used": self.choice([0, 94, 95, 100]),
            "receipt_contract_address": choose_nullable(None, ADDRESSES[3]),
            "receipt_status": choose_nullable(0, 1, 1),
            "receipt_effective_gas_price": choose_nullable(self.randrange(100)),
            "block_miner": self.choice(ADDRESSES),
            "logs": self.some(
                lambda: (
                    self.log() | {"index": choose_nullable(1, 2)}
                    if self.random() < 0.97
                    else None
                )
            ),
        }

    def tx_feed(self):
        rows = []
        for block in self.wandering_heads(220):
            nearby_numbers = (
                block["block_number"] + self.randrange(4)
                for _ in range(self.randrange(4))
            )
            hashes = [f"0x{number:x}{self.choice('aA')}" for number in nearby_numbers]
            block["block_transaction_count"] = len(hashes) + self.choice([0, 0, 0, 1])
            rows += [
                block | self.fat_transaction(tx_hash) for tx_hash in hashes or [""]
            ]
        messages = list(self.arrived(rows))
        return messages + self.choices(messages, k=40)

    def rule_requests(self):
        def make_request():
            return {
                "rule_id": self.choice(
                    [
                        "a",
                        "A",
                        " a",
                        "b",
                        "c",
                        "d",
                        "règle",
                        "規則",
                        "",
                        *map(str, range(12)),
                    ]
                ),
                "request": self.choice(
                    [
                        "create",
                        "create",
                        "update",
                        "update",
                        "delete",
                        "UPDATE",
                        "pause",
                    ]
                ),
                "from_address": self.choice([None, "", self.choice(ADDRESSES).upper()]),
                "to_address": self.choice(
                    [None, "", self.choice(ADDRESSES).swapcase()]
                ),
                "min_coins": self.choice(
                    [
                        None,
                        "",
                        "0",
                        "1.5",
                        "10",
                        "9" * 20 + "." + "9" * 18,
                        *INVALID_AMOUNTS,
                    ]
                ),
            }

        return list(self.arrived(make_request() for _ in range(300)))

    def user_lists(self):
        def make_block_number():
            return self.choice(["{}", "0{}", " 0X{:X} "]).format(
                self.randrange(self.choice([8, 50]))
            )

        def make_bound():
            return self.choice(
                [make_block_number(), make_block_number(), "", "Latest", str(2**63 - 1)]
            )

        factories = {
            "block": make_block_number,
            "range": lambda: f"{make_bound()}:{make_bound()}",
            "skip": lambda: self.block_hash().upper(),
            "tx": lambda: f" {self.tx_hash().upper()}",
            "address": lambda: self.choice(ADDRESSES).upper(),
        }
        edge_cases = [None, "", "# comment", "-1", "1:2:3", "0x", "\t4", str(2**63)]
        return [
            {
                "chain": self.choice([*CHAINS, "other"]),
                "kind": kind,
                "entry": self.choice([factories[kind]()] * 30 + edge_cases),
            }
            for kind in ["block"] * 150
            + ["range"] * 50
            + ["skip", "tx", "tx", "address"] * 10
        ]
