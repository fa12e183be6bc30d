"""Keyed upserts: collapse the versions of each row into a single change, then apply it in one merge."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from pricelake.schema import TableSpec


@dataclass(frozen=True)
class MergeRule:
    """Rule for merging versions of a key: first write wins for `keep` columns, last write wins for `update` columns.

    Nulls are treated as ordinary values on both sides. Key columns must not be null.
    """

    key: tuple[str, ...]
    update: tuple[str, ...]
    keep: tuple[str, ...] = ()

    @classmethod
    def replacing_all(cls, spec: TableSpec) -> "MergeRule":
        """Create a rule that overwrites all non-key columns of the table."""
        return cls(
            spec.key,
            update=tuple(name for name in spec.columns if name not in spec.key),
        )

    def collapse(
        self, versions: DataFrame, first_order: Column, last_order: Column | None = None
    ) -> DataFrame:
        """Reduce each key's versions to a single change that is equivalent to applying them in order.

        The `keep` columns come from the version with the lowest `first_order`, and the `update` columns from
        the one with the highest `last_order` (defaults to `first_order`). These ordering values are returned as
        `first_rank` and `last_rank`. Rows are partially aggregated before the shuffle.
        """
        last_order = first_order if last_order is None else last_order
        aggregated = versions.groupBy(*self.key).agg(
            F.min(struct(first_order.alias("first_rank"), *self.keep)).alias("first"),
            F.max(struct(last_order.alias("last_rank"), *self.update)).alias("last"),
        )
        return aggregated.select(*self.key, "first.*", "last.*")

    def upsert(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert `changes` into `target`, adding an `action` column of `inserted`, `updated` or `kept`.

        If `target` has rank columns, a change overwrites only the columns for which its rank takes precedence,
        making the upsert idempotent and order-independent. A null rank in `target` counts as the oldest.
        """
        if "last_rank" not in target.columns:
            return _merge(target, changes, self.key, dict.fromkeys(self.update, "true"))
        is_newer = "old.last_rank is null or new.last_rank > old.last_rank"
        conditions = dict.fromkeys([*self.update, "last_rank"], is_newer)
        if "first_rank" in target.columns:
            conditions |= dict.fromkeys(
                [*self.keep, "first_rank"], "new.first_rank < old.first_rank"
            )
        return _merge(target, changes, self.key, conditions)

    def outstanding(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the changes not yet reflected in `target`. Upserting the rest would be a no-op."""
        compare_cols = (
            [*self.update, "last_rank"]
            if "last_rank" in target.columns
            else self.update
        )
        conditions = [
            f"old.{self.key[0]} is null",
            *(f"not (old.{name} <=> new.{name})" for name in compare_cols),
        ]
        if "first_rank" in target.columns:
            conditions.append("new.first_rank < old.first_rank")
        join_condition = [expr(f"old.{name} = new.{name}") for name in self.key]
        joined = changes.alias("new").join(target.alias("old"), join_condition, "left")
        return joined.filter(" or ".join(conditions)).select("new.*")


def _merge(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    update_when: Mapping[str, str],
) -> DataFrame:
    is_new = f"old.{key_cols[0]} is null"
    has_change = f"new.{key_cols[0]} is not null"

    def build_column_sql(name: str) -> str:
        condition = (
            f"{is_new} or ({has_change} and ({update_when[name]}))"
            if name in update_when
            else is_new
        )
        return f"if({condition}, new.{name}, old.{name}) as {name}"

    join_condition = expr(" and ".join(f"old.{name} = new.{name}" for name in key_cols))
    action_sql = f"case when {is_new} then 'inserted' when {has_change} then 'updated' else 'kept' end as action"
    joined = target.alias("old").join(changes.alias("new"), join_condition, "full")
    return joined.selectExpr(*map(build_column_sql, target.columns), action_sql)


def filter_new_keys(
    df: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in `target`."""
    return df.join(target.select(*key_cols), list(key_cols), "left_anti")
