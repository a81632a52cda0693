"""Small test corpora. All texts, including the deliberately corrupted ones, are synthetic."""

import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.wordwise import read_vocabulary_file

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ["ta", "ko", "mi", "ru", "sa", "ne", "po", "li"],
    "bb": ["zür", "sch", "äng", "wolf", "brück", "eit", "ung", "pf"],
}
# Names that collide with the operators' output and temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "start",
        "n_tokens",
        "ids",
        "length",
        "n_docs",
        "kept",
        "N_WORDS",
        "base_",
        "cleaning_",
        "score",
        "prediction_",
    ),
    *(
        "language",
        "draw",
        "page_",
        "dropped_",
        "looked_up_page_",
        "host",
        "line",
        "lines",
        "n_lines_dropped",
        "pool",
    ),
    *(
        "digest",
        "node",
        "root",
        "address",
        "address_",
        "class_id",
        "path",
        "path_",
        "size_",
        "epoch",
        "tokens",
        "a.b",
    ),
    *("message", "level", "turn", "depth", "place", "slice"),
]


def generate_text(
    seed, n_words: int = 60, lang: str = "aa", line_words: int = 15
) -> str:
    """Generate deterministic lines of synthetic words, ending each line with a period."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words]) + "."
        for start in range(0, n_words, line_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "\n\n",
    "1234 ... 56",
    "x",
    "  It's  two blanks,\ttabs.\r\n\r\n\n  and <|endoftext|> here ",
    "ΟΔΥΣΣΕΥΣ İstanbul é ́.   　 x \u0085y \x1c z \x00 \U0001f600 中文没有空格。",
    "a" * 3000,
    "one two three four five " * 40,
    generate_text("long", 30_000),
]


def make_edge_case_documents() -> list[tuple]:
    """Build (doc_id, text, lang, source) rows with nulls in each column, duplicate rows, and duplicate and extreme IDs."""
    regular_rows = [
        (100 + n, generate_text(n, lang=lang), lang, f"src{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 6)
    ]
    edge_text_rows = [
        (n, text, None, None if n % 2 else "src0")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_id_rows = [
        (doc_id, generate_text(f"id {n}"), "aa", "src1")
        for n, doc_id in enumerate([None, None, 100, -(2**63), 2**63 - 1])
    ]
    return [
        *regular_rows,
        *edge_text_rows,
        *edge_id_rows,
        regular_rows[1],
        regular_rows[1],
        (None, None, None, None),
    ]


def table(records) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*record, None, None)[:4] for record in records]
    row_dicts = [
        dict(zip(SCHEMA.names, (*row, None if row[1] is None else len(row[1]))))
        for row in padded_rows
    ]
    return pa.Table.from_pylist(row_dicts, SCHEMA)


def documents(spark, records) -> DataFrame:
    return spark.createDataFrame(table(records)).repartition(3)


def write_documents(folder: Path, records) -> str:
    pq.write_table(table(records), folder / "documents.parquet")
    return str(folder)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@cache
def _tokenizer(file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(read_vocabulary_file(file))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None, file: str) -> list[int]:
    """Return the token IDs from encoding the full text directly with the tokenizer."""
    return _tokenizer(file).encode(text or "", add_special_tokens=False).ids


def decoded(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
