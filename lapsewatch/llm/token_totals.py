"""Incrementally maintained document and token counts per source, language and tokenizer version.

Every change is a signed delta, and totals are sums of deltas. The cost of a batch therefore depends on
its own size rather than the corpus size, and batches may be committed in any order.
"""

import hashlib
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.errors import InvalidInputError
from lapsewatch.llm.bpe import text_encoder
from lapsewatch.llm.columns import text_or_empty
from lapsewatch.llm.vocabularies import BYTE_RANKS, SPLIT_PATTERN, read_vocabulary
from lapsewatch.llm.workers import with_computed_columns
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.store import StoredTable

GROUP_COLUMNS = ("source", "lang", "tokenizer")


def tokenizer_version(ranks_file: str) -> str:
    """Return the vocabulary name plus a content hash, so that a modified file is counted as a separate version."""
    return f"{Path(ranks_file).stem}@{hashlib.sha256(read_vocabulary(ranks_file)).hexdigest()[:8]}"


def count_tokens(
    docs: DataFrame, ranks_files: Sequence[str] = (BYTE_RANKS,)
) -> DataFrame:
    """Return each row once per vocabulary, adding `tokenizer` (its version) and `n_tokens` (0 for null text)."""
    versions = [tokenizer_version(path) for path in ranks_files]
    vocabularies = docs.sparkSession.sparkContext.broadcast(
        [read_vocabulary(path) for path in ranks_files]
    )

    def compute_token_counts(texts: pa.Array) -> dict:
        encodings = (
            text_encoder(content, SPLIT_PATTERN).encode(texts)
            for content in vocabularies.value
        )
        return {
            "n_tokens": list(
                zip(
                    *(pc.list_value_length(ids).to_pylist() for ids in encodings),
                    strict=True,
                )
            )
        }

    counts_df = with_computed_columns(
        docs, text_or_empty("text"), compute_token_counts, "n_tokens array<bigint>"
    )
    exploded_df = counts_df.withColumn(
        "tokenizer", F.explode(F.lit(list(range(len(versions)))))
    )
    index = F.col("tokenizer")
    return exploded_df.withColumns(
        {"n_tokens": F.col("n_tokens")[index], "tokenizer": F.lit(versions)[index]}
    )


def deltas_for_inserts(counts_df: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents. A null token count adds one document and no tokens."""
    return _signed_deltas(counts_df, 1)


def deltas_for_deletes(counts_df: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents. Rows must have the group keys and counts they were inserted with."""
    return _signed_deltas(counts_df, -1)


def deltas_for_updates(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the deltas for documents whose token count, source, language or tokenizer has changed."""
    return deltas_for_deletes(before_df).unionByName(deltas_for_inserts(after_df))


class TokenTotals:
    """A persisted rollup. Supports a single writer at a time; an interrupted commit has no effect."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch of deltas exactly once. Return False if it was already committed.

        The batch id and a checksum are written atomically with the deltas, and survive
        compaction. Reusing a batch id with different deltas raises InvalidInputError.
        """
        totals_df = materialize(_sum_deltas(deltas))
        row_hash = F.xxhash64(F.to_json(F.struct(*totals_df.columns)))
        log_entry_df = totals_df.agg(
            F.lit(batch_id).alias("file_name"), F.bit_xor(row_hash).alias("checksum")
        )
        commit_log_df = self._table.applied_files()
        if (
            existing_entry := commit_log_df is not None
            and commit_log_df.filter(F.col("file_name") == batch_id).first()
        ):
            if existing_entry != log_entry_df.first():
                raise InvalidInputError(
                    f"Batch {batch_id} was already committed with other deltas."
                )
            return False
        self._table.compact_if_due(_sum_deltas)
        self._table.append(totals_df, files=log_entry_df)
        return True

    def read(self) -> DataFrame:
        """Return (source, lang, tokenizer, documents, tokens). Requires at least one commit, which may be empty.

        Null is a valid group key, duplicate rows are all counted, and groups whose totals are both zero are omitted.
        """
        return _sum_deltas(self._table.read())


def _signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    def apply_sign(amount: Column) -> Column:
        return sign * F.coalesce(amount, F.lit(0)).cast("long")

    return counts_df.select(
        *GROUP_COLUMNS,
        apply_sign(F.lit(1)).alias("documents"),
        apply_sign(F.col("n_tokens")).alias("tokens"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    totals_df = deltas.groupBy(*GROUP_COLUMNS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return totals_df.filter("documents != 0 OR tokens != 0")
