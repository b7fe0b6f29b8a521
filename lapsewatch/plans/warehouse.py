"""Warehouse tables that incremental deliveries are merged into."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.concurrency import run_concurrently
from lapsewatch.functions.dates import parse_date_column
from lapsewatch.operators.frames import union_all
from lapsewatch.operators.merges import get_latest_updates, find_new_rows
from lapsewatch.operators.skew import prefilter_by_members
from lapsewatch.operators.usage import merge_totals, listening_totals
from lapsewatch.sources.csv_lines import get_accepted_rows, check_lines
from lapsewatch.sources.inputs import Inputs, Source
from lapsewatch.sources.receipts import DeliveryManifest
from lapsewatch.sources.schemas import LABELS, MEMBERS, TRANSACTIONS, Feed
from lapsewatch.sources.scratch import materialize, create_small_dataframe
from lapsewatch.sources.store import Store, StoredTable


class Warehouse:
    """Manages the member, label, transaction and listening totals tables in one output directory.

    Missing tables are bootstrapped from the source's historical data, which is never modified.
    Each merge is an atomic, idempotent write to a single table, so a job interrupted at any
    point can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, source: Source, output_dir: str | None):
        self.inputs = Inputs(spark, source)
        self.store = Store(spark, output_dir)

    @cached_property
    def members(self) -> StoredTable:
        """One profile per member, with its source file name and line number."""
        return self._filled(
            MEMBERS.table, lambda: _with_null_position(self.inputs.members)
        )

    @cached_property
    def labels(self) -> StoredTable:
        """One label per labelled member, with its source file name and line number."""
        return self._filled(
            LABELS.table, lambda: _with_null_position(self.inputs.labels)
        )

    @cached_property
    def transactions(self) -> StoredTable:
        """All transactions with parsed dates; invalid dates are null."""
        return self._filled(
            TRANSACTIONS.table,
            lambda: parse_date_column(
                parse_date_column(self.inputs.transactions, "transaction_date"),
                "membership_expire_date",
            ),
        )

    @cached_property
    def totals(self) -> StoredTable:
        """Listening totals per member. Historical logs are not rescanned once the totals are stored."""
        return self._filled(
            "listening_totals", lambda: listening_totals(self.inputs.logs)
        )

    def all_tables(self) -> list[StoredTable]:
        """Return all four tables, bootstrapping any missing ones concurrently."""
        loaders = [
            lambda: self.members,
            lambda: self.labels,
            lambda: self.transactions,
            lambda: self.totals,
        ]
        return run_concurrently(self.store.spark, loaders)

    def receive(
        self, feeds: Sequence[Feed]
    ) -> tuple[list[DataFrame], list[DeliveryManifest]]:
        """Parse and validate each feed's lines, record its manifest, and return all lines and manifests.

        Raises before writing anything if a feed reuses a file name with different content.
        """

        def validate_feed(feed: Feed) -> tuple[DataFrame, DeliveryManifest]:
            lines_df = self.inputs.lines(feed)
            return check_lines(lines_df, feed), DeliveryManifest(
                self.store, feed, lines_df
            )

        results = run_concurrently(
            self.store.spark, [partial(validate_feed, feed) for feed in feeds]
        )
        checked_dfs, manifests = map(list, zip(*results, strict=True))
        run_concurrently(self.store.spark, [manifest.record for manifest in manifests])
        return checked_dfs, manifests

    def delivered(self, feed: Feed) -> DataFrame:
        """Return a feed's accepted rows. Transactions are deduplicated by content, so they need no manifest."""
        if feed is TRANSACTIONS:
            return get_accepted_rows(check_lines(self.inputs.lines(feed), feed), feed)
        (checked_df,), _ = self.receive([feed])
        return get_accepted_rows(checked_df, feed)

    def merge_members(self, incoming_df: DataFrame) -> None:
        """Upsert member profiles, replacing the entire row on a match."""
        _upsert_latest(self.members, incoming_df)

    def merge_labels(self, incoming_df: DataFrame) -> None:
        """Upsert labels by member ID."""
        _upsert_latest(self.labels, incoming_df)

    def merge_transactions(self, incoming_df: DataFrame) -> DataFrame:
        """Deduplicate incoming transactions, then append and return those not already stored."""
        deduplicated_df = materialize(
            incoming_df.select(*TRANSACTIONS.columns).distinct()
        )
        return self.transactions.append(
            find_new_rows(deduplicated_df, self.transactions.read(), "transaction_date")
        )

    def merge_logs(self, incoming_df: DataFrame) -> DataFrame:
        """Merge logs from unprocessed files into the totals and return the per-member increments."""
        file_totals_df = materialize(
            listening_totals(
                self.totals.unapplied(incoming_df), by=("file_name", "msno")
            )
        )
        increments_df = file_totals_df.drop("file_name")
        existing_df = prefilter_by_members(self.totals.read(), increments_df).join(
            increments_df, "msno", "left_semi"
        )
        self.totals.upsert(
            merge_totals(existing_df.unionByName(increments_df)),
            ["msno"],
            files=_get_file_names(file_totals_df),
        )
        return merge_totals(increments_df)

    def refresh(
        self,
        table: StoredTable,
        sources: Sequence[StoredTable],
        compute_rows: Callable[[DataFrame | None], DataFrame],
        made_with: str = "",
    ) -> None:
        """Incrementally refresh a derived table with one row per member from its source tables.

        `compute_rows` returns rows for the given members, or for all members if passed None. The table checkpoints
        the last processed version of each source, and only members in later writes are recomputed.
        This lets it catch up after an interruption or another job's merges. `made_with` identifies any
        other dependency, such as a model; changing it triggers a full refresh.
        """
        sources_by_name = {source.path.rsplit("/", 1)[1]: source for source in sources}
        current_versions = [
            (name, source.version(), made_with)
            for name, source in sources_by_name.items()
        ]
        versions_df = create_small_dataframe(
            table.spark,
            current_versions,
            "file_name string, version int, made_with string",
        ).coalesce(1)
        checkpoints_df = table.applied_files()
        processed_versions = {}
        if checkpoints_df is not None:
            matching_df = checkpoints_df.filter(F.col("made_with") == made_with)
            processed_versions = dict(
                matching_df.groupBy("file_name").max("version").collect()
            )
        if not processed_versions:
            table.replace(compute_rows(None), files=versions_df)
            return
        change_dfs = (
            source.written_since(processed_versions.get(name, 0))
            for name, source in sources_by_name.items()
        )
        if changed_key_dfs := [
            df.select("msno") for df in change_dfs if df is not None
        ]:
            table.upsert(
                compute_rows(materialize(union_all(changed_key_dfs).distinct())),
                ["msno"],
                files=versions_df,
            )

    def _filled(
        self, name: str, load_initial_rows: Callable[[], DataFrame]
    ) -> StoredTable:
        table = self.store.table(name)
        if not table.exists():
            table.replace(load_initial_rows())
        return table


def _with_null_position(history_df: DataFrame) -> DataFrame:
    return history_df.withColumns(
        {"file_name": F.expr("string(NULL)"), "line_no": F.expr("bigint(NULL)")}
    )


def _upsert_latest(table: StoredTable, incoming_df: DataFrame) -> None:
    table.upsert(get_latest_updates(incoming_df, table.read()), ["msno"])


def _get_file_names(df: DataFrame) -> DataFrame:
    return df.select("file_name").distinct()
