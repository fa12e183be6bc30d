import shutil
from pathlib import Path

from pricelake import maintenance
from pricelake.schema import AUDIT, BRONZE, CURSOR
from pricelake.sources.lakehouse import Lakehouse
from pricelake.streaming.pages import WAITING_PAGES
from tests.builders import (
    bronze,
    make_bronze_row,
    fetches,
    make_df,
    page,
    collect_sorted,
)


def copy_without_unused_folders(lake: Lakehouse) -> Lakehouse:
    """Return a copy of the lakehouse, excluding the folders reported as unused."""
    unused_folders = set(maintenance.find_unused_folders(lake))
    copy_root = f"{lake.root}-expired"
    shutil.copytree(
        lake.root,
        copy_root,
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in unused_folders
        ],
    )
    return Lakehouse(lake.spark, copy_root)


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(spark, lake):
    table = lake.table(BRONZE)
    for day in (0, 1, 2, 40):
        table.append(bronze(spark, [make_bronze_row(day)]))
    original_rows = collect_sorted(table.read())
    february_files = table.read(["202402"]).inputFiles()

    assert maintenance.compact(lake, min_folders=3) == ["bronze_prices"]
    assert maintenance.compact(lake, min_folders=3) == []
    assert (
        len(table.read(["202401"]).inputFiles()) == 1
        and table.read(["202402"]).inputFiles() == february_files
    )
    unused_folders = sorted(
        Path(path).name for path in maintenance.find_unused_folders(lake)
    )
    assert unused_folders == [f"write=00000{n}.append" for n in "123"]
    assert (
        collect_sorted(copy_without_unused_folders(lake).read(BRONZE)) == original_rows
    )


def test_compaction_drops_waiting_pages_below_cursor_offset(spark, lake):
    lake.table(CURSOR).append(
        make_df(
            spark,
            CURSOR,
            [{"feed_name": "main", "ingest_mode": "strict", "last_offset": 5}],
        )
    )
    for waiting_page in (page(4, []), page(5, []), page(4, [], feed="other")):
        lake.table(WAITING_PAGES).append(fetches(spark, waiting_page))
    maintenance.compact(lake, min_folders=2)
    assert collect_sorted(lake.read(WAITING_PAGES), "feed_name", "offset_start") == [
        ("main", 5),
        ("other", 4),
    ]
