"""Detect delivered files that reuse a name with different content.

Tables skip file names they have already applied. That is correct for a redelivered file, but
would silently drop a new file that reuses a name.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import InvalidInputError
from lapsewatch.sources.schemas import Feed
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.store import Store

log = logging.getLogger(__name__)


def compute_file_fingerprints(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each file's `content` fingerprint: its line count and a checksum of line numbers and text."""
    fingerprint = F.struct(
        F.count("*").alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("checksum"),
    )
    return lines.groupBy("file_name", *extra_keys).agg(fingerprint.alias("content"))


def file_name_conflict_error(file_name: str) -> InvalidInputError:
    """Build the error for two files with the same name but different content."""
    return InvalidInputError(
        f"Two different files are named {file_name}. Give each delivered file a name of its own."
    )


class DeliveryManifest:
    """The files in a feed's delivery, checked against those previously recorded in the output folder.

    The constructor raises InvalidInputError if a known name has different content. It does not write to the folder.
    """

    def __init__(self, store: Store, feed: Feed, lines: DataFrame):
        self._feed = feed
        self._table = store.table(f"received_files/{feed.name}")
        self._files = compute_file_fingerprints(lines).withColumn(
            "is_known", F.lit(False)
        )
        if self._table.exists():
            previous_df = self._table.read().withColumnRenamed("content", "earlier")
            joined_df = self._files.join(previous_df, "file_name", "left")
            self._files = materialize(
                joined_df.withColumn("is_known", F.expr("earlier IS NOT NULL"))
            )
            known_count, conflicting_name = self._files.selectExpr(
                "count_if(is_known)", "min(if(earlier != content, file_name, NULL))"
            ).first()
            if conflicting_name is not None:
                raise file_name_conflict_error(conflicting_name)
            if known_count:
                log.warning(
                    "%s: %d delivered files were received before and are not counted again",
                    feed.name,
                    known_count,
                )

    def record(self) -> None:
        """Record the new files. Call this before applying them, so that every applied file has a fingerprint."""
        self._table.compact_if_due()
        self._table.append(
            self._files.filter("NOT is_known").select("file_name", "content")
        )

    def report(self) -> DataFrame:
        """Return (feed, file_name, line_count, status), where status is 'applied' or 'already_known'."""
        return self._files.selectExpr(
            f"'{self._feed.name}' AS feed",
            "file_name",
            "content.lines AS line_count",
            "if(is_known, 'already_known', 'applied') AS status",
        )
