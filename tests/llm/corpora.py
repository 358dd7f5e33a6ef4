"""Small test corpora. All texts, pages and labels are synthetic."""

from __future__ import annotations

import math
import os
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "embeddings": pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    ),
    "conversations": pa.schema(
        {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    ),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "id_part Decision place scores lines text_hash fingerprint size copies shard spans words node digest payload "
    "high hash width rows events base stretch a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  TWO\tthree",
    "!?, --",
    "İstanbul ÉCOLE école école K ΟΔΟΣ straße ́mark",
    "no break line\u0085next\x1cfile\x00null",
    "😀 emoji😀 日本語の文 it's <|endoftext|> a<|startoftext|>b 1234",
    "CC BY cc-by_CC.BY cc cc by; All Rights\nReserved, all rights all rights reserved General Public Lİcense cc",
]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_random_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ba", "ke", "mi", "no", "ru", "sa", "té", "vo", "Zu", "li", "do", "ña"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[name]))


def make_documents(texts: Iterable[str | None], first: int = 0) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts, first)
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in COLLIDING_COLUMNS])


def write_corpus(corpus_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table to Parquet with ``COLLIDING_COLUMNS`` added, and return the directory."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        for column in COLLIDING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.repeat(column, len(arrow_table))
            )
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(corpus_dir, f"{name}.parquet")).to_pylist()


def run_sql(corpus_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for name, schema in SCHEMAS.items():
        connection.execute(
            f"CREATE VIEW {name} AS SELECT {', '.join(schema.names)} FROM '{corpus_dir}/{name}.parquet'"
        )
    return pa.table(connection.sql(sql))


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls in every column, duplicate rows, ids and texts, ties, and one multi-megabyte text."""
    rng = random.Random(7)
    items = [generate_random_text(rng, num_words) for num_words in (30, 10, 9, 3, 25)]
    footer = generate_random_text(rng, 12)
    long_text = generate_random_text(rng, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_random_text(rng, rng.randint(5, 200))}\n{footer}"
            for _ in range(40)
        ),
        *(
            f" {footer.replace('a', 'A')}\r\n{generate_random_text(rng, 20)}\n{footer}\n"
            for _ in range(3)
        ),
        *(
            f"{long_text} {generate_random_text(rng, extra_words)}"
            for extra_words in (0, 0, 1, 2, 5, 20, 80)
        ),
        *(
            f"{generate_random_text(rng, 7)}, {item.replace('k', 'K')}! {generate_random_text(rng, 4)} {item}"
            for item in items
        ),
        *(
            f"{generate_random_text(rng, 30)} grumbleworm {generate_random_text(rng, 9)} snarkface"
            for _ in range(20)
        ),
        "\n".join(generate_random_text(rng, 50) + "x" * 2000 for _ in range(2000))
        + f" {items[0]} all rights reserved",
    ]
    sources = ["web", "web", "web", "Web", "é", "😀", "Ａ", "", None]
    docs = [
        doc | {"source": rng.choice(sources)} for doc in make_documents(texts, first=-3)
    ]
    docs += [
        docs[20],
        docs[20],
        docs[0],
        docs[21] | {"text": long_text},
        {"text": footer},
        {"text": long_text},
        {},
    ]
    docs += [
        {"doc_id": 500, "source": "hollow"},
        {"doc_id": 2**63 - 1, "text": "tiny", "source": "tiny"},
    ]
    labels = [
        {
            "doc_id": doc.get("doc_id"),
            "quality": rng.choice([0, 1, 1, None]),
            "toxic": int("snark" in str(doc)),
        }
        for doc in docs
    ]

    bodies = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "<p>\r\n\r\nWARC/1.1\r\n\r\n</p>" * 9 + "\r\n\r\n",
        texts[-1],
    ]
    urls = [
        None,
        "",
        "no url",
        "http://a.example/\r\nX: 1",
        "https://WWW.A.example:443/é?q#f",
        "http://a.example/é?q",
    ]
    pages = [
        {"page_id": page_id, "url": rng.choice(urls), "html": body}
        for page_id, body in enumerate(bodies * 3, -2)
    ]
    pages += [
        pages[3],
        pages[9],
        {"html": bodies[3]},
        {"html": long_text},
        {"html": long_text},
        {},
    ]

    base = [rng.gauss(0, 1) for _ in range(16)]
    vectors = [
        [x + rng.gauss(0, noise) for x in base]
        for noise in (0, 0, 0.01, 0.1, 0.1, 2, 2, 2)
    ]
    vectors += [
        [3 * x for x in base],
        [-x for x in base],
        base[:8],
        base[:8],
        [1e38] * 4,
        [1e-38] * 4,
    ]
    vectors += [
        None,
        [],
        [0.0] * 16,
        [None, *base[1:]],
        [math.nan, *base[1:]],
        [math.inf, *base[1:]],
    ] * 2
    embeddings = [
        {"vec_id": 100 - index, "embedding": vector}
        for index, vector in enumerate(vectors)
    ]

    benchmark = [
        {"item_id": item_id, "text": text}
        for item_id, text in zip((9, 10, 10, None, 2), items)
    ]
    return {
        "documents": docs,
        "labels": [*labels, {"doc_id": 9999, "toxic": 1}, {"doc_id": 5}, {}],
        "benchmark": [
            *benchmark,
            benchmark[0],
            benchmark[0] | {"item_id": 100},
            {"item_id": 3, "text": "..."},
            {},
        ],
        "pages": pages,
        "embeddings": [*embeddings, embeddings[5], {"embedding": base}, {}],
    }
