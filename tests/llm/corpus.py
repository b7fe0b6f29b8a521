"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "  two  words \n",
    "\ufeffno\u00a0break\u2003spaces\x1c\x85 and a \x00 too",
    "it's I'LL we've 123 4.5 ½ ٣ ...\r\n\r\n   end  ",
    "日本語の文章です。 Привет, мир! 👩‍👩‍👧 🏳️ e\u0301 İstanbul ΣΟΦΟΣ",
    "<|endoftext|> #tag *bold* $5 100% a&b x|y <p>",
    "same line\nsame line\n \n \nsame line\r\n",
]

_SYLLABLES = "ba den fi gor hal in ko lum mer no ost pra qui ran sel tu ver wen".split()


def prose(draw: random.Random, words: int) -> str:
    """Generate sentences of random synthetic words."""
    tokens = [
        "".join(draw.choices(_SYLLABLES, k=draw.randint(1, 3))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    )


def junk(draw: random.Random, words: int) -> str:
    """Generate low-quality text: all caps, symbol spam, a navigation menu or a single repeated word."""
    tokens = prose(draw, words).split()
    return draw.choice(
        [
            "!! ".join(tokens).upper(),
            "$$$ ".join(tokens),
            " | ".join(tokens),
            " ".join([tokens[1]] * words),
        ]
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, first_id)]


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows],
        SCHEMAS[name],
    )


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    name: str = "documents",
    clashing: str = "",
) -> DataFrame:
    """Create a DataFrame, adding a column set to "mine" for each name in `clashing` to test name collisions."""
    return spark.createDataFrame(table(name, rows)).withColumns(
        {column: F.lit("mine") for column in clashing.split()}
    )


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to `output_dir` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def assert_native_query_plan(df: DataFrame, capsys) -> None:
    df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
