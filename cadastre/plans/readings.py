"""Land the flat catalog views read from instances and compare them with the last snapshot."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cadastre.operators.catalog import changes
from cadastre.operators.skew import join_aggregate
from cadastre.sinks.delivery import Delivery
from cadastre.sinks.steps import StepsFailedError, run_steps
from cadastre.sinks.store import BATCH_COLUMN, TableStore, Table, Writer
from cadastre.sources.replies import Replies
from cadastre.sources.schemas import INSTANCE_KEY
from cadastre.sources.snapshot import Snapshot
from cadastre.sources.system_views import VIEWS

logger = logging.getLogger(__name__)

READ_COLUMNS = "instance_id bigint, database_id bigint, view_name string"
READS = Table(
    "reads",
    f"{READ_COLUMNS}, status string, message string, rows_landed bigint, rows_rejected bigint",
    key=INSTANCE_KEY,
)
REJECTS = Table(
    "rejects",
    f"{READ_COLUMNS}, packet_no bigint, position int, reason string, entry string",
    key=INSTANCE_KEY,
)
PROBLEMS = Table(
    "problems", f"{READ_COLUMNS}, database_name string, problem string, message string"
)


class ViewLandingZone:
    """Landing zone with one typed table per catalog view, loaded in batches covering any set of instances.

    Each batch writes only its own rows, which supersede all earlier rows for the same instances. Batches
    are committed atomically. As in a snapshot, rows and rejected entries are not redacted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.tables = {
            name: Table(name, view.columns_landed().toDDL(), INSTANCE_KEY)
            for name, view in VIEWS.items()
        }
        self.store = TableStore(
            spark, root, READS, REJECTS, PROBLEMS, *self.tables.values()
        )

    def land(self, responses: Replies) -> DataFrame:
        """Store the rows and rejected entries of successful reads, plus all problems. Return each read's status."""

        def write_batch(write: Writer) -> None:
            def log_problems() -> None:
                for problem, count in (
                    write(PROBLEMS, responses.problems())
                    .groupBy("problem")
                    .count()
                    .collect()
                ):
                    logger.warning(
                        "%s: %d, see the problems in %s",
                        problem,
                        count,
                        self.store.root,
                    )

            def write_view(name: str) -> None:
                write(self.tables[name], responses.rows(name))

            steps = {
                **{name: partial(write_view, name) for name in responses.landed_views},
                READS.name: partial(write, READS, responses.reads),
                REJECTS.name: partial(write, REJECTS, responses.rejects()),
                PROBLEMS.name: log_problems,
            }
            outcomes = run_steps(self.store.spark, steps, logger.log)
            if failures := {
                name: outcome.error
                for name, outcome in outcomes.items()
                if outcome.error
            }:
                raise StepsFailedError(failures)

        batch_id = self.store.next_batch()
        self.store.commit(batch_id, write_batch)
        return self.store.read_batch(READS, batch_id)

    def rows(self, view_name: str, **filters: int) -> DataFrame:
        """Return a view's current rows, optionally filtered by ``instance_id`` and further by ``database_id``."""
        return self._current(self.tables[view_name], filters)

    def rejects(self, **filters: int) -> DataFrame:
        return self._current(REJECTS, filters)

    def problems(self) -> DataFrame:
        """Return the failed reads and skipped databases from all batches, each with its ``batch`` number."""
        return self.store.read_with_batch(PROBLEMS)

    def _current(self, table: Table, filters: dict[str, int]) -> DataFrame:
        # Take the latest batch from READS, which also covers batches where an instance had no rows in this table.
        latest_batches = (
            self.store.read_with_batch(READS)
            .select(*INSTANCE_KEY, BATCH_COLUMN)
            .distinct()
        )
        df = join_aggregate(
            self.store.read_with_batch(table),
            latest_batches,
            latest_batches.columns,
            "left_semi",
        ).drop(BATCH_COLUMN)
        for column, value in filters.items():
            df = df.filter(df[column] == value)
        return df


def log_changes(
    snapshot: Snapshot, responses: Replies, delivery: Delivery
) -> DataFrame:
    """Write and return the changes between a snapshot and later reads, listing reads that could not be compared."""
    delivery.warnings("uncompared_reads", changes.uncompared_reads(responses))
    return delivery.table(
        "changes",
        changes.catalog_changes(snapshot, responses),
        ["database_id", "relation"],
    )
