"""Small test corpora and shared reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from surveymart.llm.tokenization import tokenizer_path

DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "...",
    "one",
    "Ünï \U0001f600 çödé\x00K",
    "a" * 100_000,
    "spam and eggs " * 30_000,
]


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate deterministic random words, with no passages shared between seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abdeghilmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> list:
    """Collect one column as values, or several as tuples, sorted by a unique key."""
    sorted_rows = sorted(df.select(key, *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def read_sample_column(data_dir: str, table: str, column: str) -> list:
    """Read a column from a sample table, sorted by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0])[column].to_pylist()


def reference_token_ids(name, texts):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode(texts)
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in map(sorted, sequences.values()):
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets and end <= capacity
    return len(sequences)


def run_corpus_sql(statement: str, data_dir: str, *tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()
