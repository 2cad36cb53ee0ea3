"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use internally for intermediate columns and variables.
CONFLICTING_COLUMNS = (
    "doc key id start end anchor spans repeats quality line lines host words body parts place rest fingerprint label "
    "name lot language toxic fold vector shard block tile partition data headers count a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "\x00\x01\x02 control",
    "ÀÉÎ àéî İstanbul ẞ ǅ",
    "no break wide　spaces \u0085next line",
    "日本語のテキスト、句読点。",
    "emoji 😀👩‍👩‍👧 and 𝔘𝔫𝔦𝔠𝔬𝔡𝔢 � ﻿",
    "▁marked▁▁text <s> </s> <unk> <0x41> <|endoftext|>  <|endoftext|>x",
    "it's we'll they'd've 'tis don't  ",
    "12345 67.89 -1e5\n\n\n",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi tu re sa no vé di pöl"
) -> str:
    """Generate random words with enough variety that texts from different seeds share no phrases."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    full_rows = [
        (*row, *("xx", "host")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return (
        spark.createDataFrame(full_rows, DOCUMENT_SCHEMA)
        .repartition(num_partitions)
        .checkpoint()
    )


def with_edge_case_rows(texts):
    """Assign IDs to the texts and append edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    duplicate_row = (9001, generate_text(9001, 80))
    duplicate_id_rows = [
        (9002, generate_text(1002, 80)),
        (9002, generate_text(1003, 80)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, generate_text(1004, 80)),
        (None, None),
    ]


def with_conflicting_columns(df):
    """Add each missing column in ``CONFLICTING_COLUMNS``, using the column name as its value."""
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def to_sorted_tuples(rows):
    """Convert a DataFrame or an iterable of rows to a sorted list of tuples."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def run_sql(data_dir, statement):
    """Run a SQL statement against the corpus tables in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.register(name, pq.read_table(path))
        return to_sorted_tuples(connection.sql(statement).fetchall())
