"""Lakehouse table maintenance. Each append creates a new folder, and reads slow down as folders accumulate.

Run this between other jobs, since a table supports only one writer at a time. Nothing is deleted here:
superseded folders are listed so the storage retention policy can expire them once they have no active readers.
"""

import logging

from pricelake.plans.cursors import INGEST_EPOCHS, STRICT, read_cursors, unread
from pricelake.plans.dimensions import UNPLACED_VARIETIES
from pricelake.plans.fact import FACT_REJECTS
from pricelake.plans.id_marks import ID_MARKS
from pricelake.plans.lenient_ingest import ACCEPTED_RECORDS, PAGE_QUARANTINE
from pricelake.plans.migration import UNMIGRATED_ROWS
from pricelake.plans.record_load import RECORD_QUARANTINE
from pricelake.plans.silver import STAR_PROGRESS
from pricelake.plans.star_repair import FACT_BACKUP
from pricelake.plans.strict_ingest import FAILED_PAGES, RANKED_BRONZE
from pricelake.quality.constraints import ORPHAN_ROWS, RULE_VIOLATIONS
from pricelake.schema import BRONZE, STORED_TABLES
from pricelake.sources.download import DOWNLOAD_STATUS, LANDED_PAGES
from pricelake.sources.lakehouse import Lakehouse, Table
from pricelake.streaming import anomalies, pages, records

log = logging.getLogger(__name__)

MIN_FOLDERS = 8

ALL_TABLES = (
    *STORED_TABLES,
    LANDED_PAGES,
    DOWNLOAD_STATUS,
    FAILED_PAGES,
    PAGE_QUARANTINE,
    ACCEPTED_RECORDS,
    RECORD_QUARANTINE,
    UNPLACED_VARIETIES,
    FACT_REJECTS,
    FACT_BACKUP,
    STAR_PROGRESS,
    ID_MARKS,
    INGEST_EPOCHS,
    UNMIGRATED_ROWS,
    ORPHAN_ROWS,
    RULE_VIOLATIONS,
    pages.WAITING_PAGES,
    pages.FETCH_HEALTH,
    records.CURRENT_PRICES,
    records.SUMMARIZED_PRICES,
    records.DAILY_PRICES,
    records.WATCHED_PRICES,
    records.REVISION_ALERTS,
    anomalies.SERIES_MEDIANS,
    anomalies.FORESTS,
    anomalies.ANOMALY_SCORES,
)


def compact(lake: Lakehouse, min_folders: int = MIN_FOLDERS) -> list[str]:
    """Compact each partition with at least `min_folders` folders into one and return the compacted table names.

    Rows are unchanged, except that waiting pages already behind their feed's cursor are dropped.
    """
    compacted_tables = []
    for spec in ALL_TABLES:
        # Use the ranked bronze spec to preserve the columns that only the ingest stream reads.
        table = lake.table(RANKED_BRONZE if spec == BRONZE else spec)
        if partitions := table.fragmented_partitions(min_folders):
            _compact_partitions(table, partitions, lake)
            compacted_tables.append(spec.name)
            log.info("compacted %d partitions of %s", len(partitions), spec.name)
    return compacted_tables


def _compact_partitions(
    table: Table, partitions: set[str | None], lake: Lakehouse
) -> None:
    if table.spec.partition_by:
        months = {
            partition
            for partition in partitions
            if partition == table.month_of(partition)
        }
        days = {
            partition
            for partition in partitions
            if table.month_of(partition) not in months
        }
        for partition_group in filter(None, (months, days)):
            table.replace(
                table.read(partition_group),
                only=partition_group,
                by_day=partition_group is days,
            )
        return
    df = table.read()
    if table.spec == pages.WAITING_PAGES:
        df = unread(df, read_cursors(lake, STRICT))
    table.replace(df.hint("rebalance"))


def find_unused_folders(lake: Lakehouse) -> list[str]:
    """List the folders, across all tables, that are no longer needed by new reads or restarted jobs."""
    return [path for spec in ALL_TABLES for path in lake.table(spec).superseded_paths()]
