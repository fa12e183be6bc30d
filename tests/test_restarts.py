"""Test that restarting strict ingest writes only the changes the interrupted run did not apply."""

import pytest

from pricelake.operators.merge import MergeRule
from pricelake.schema import BRONZE, CURSOR
from tests.builders import fetches, page, record, collect_sorted, table

FIRST_PAGE = page(
    0,
    [
        record(Arrival_Date="1/1/2024", Max_Price=None),
        record(Grade=None),
        record(Modal_Price="2"),
    ],
)


def test_change_is_pending_unless_values_and_ranks_match_target(spark):
    ddl = "id int, value int, first_rank int, last_rank int"
    target_rows = [
        (1, None, None, 5),
        (2, None, 5, 5),
        (3, 7, 5, 5),
        (4, None, 5, None),
        (5, None, 6, 5),
    ]
    changes_df = table(
        spark, ddl, [(key, None, 5, 5) for key in (None, 1, 2, 3, 4, 5, 6)]
    )
    pending_df = MergeRule(("id",), update=("value",)).outstanding(
        table(spark, ddl, target_rows), changes_df
    )
    assert collect_sorted(pending_df, "id") == [(None,), (3,), (4,), (5,), (6,)]
