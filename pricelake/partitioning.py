"""Table partitioning schemes. Each partition is identified by a string, such as `202501-31`."""

from collections.abc import Collection
from dataclasses import dataclass

_MAX_RANGES = 32


@dataclass(frozen=True)
class ByValue:
    """Partition by the value of a SQL expression."""

    sql: str

    @property
    def coarse_sql(self) -> str:
        """The partition expression itself, since this scheme has no coarser granularity."""
        return self.sql

    def coarse(self, partition: str) -> str:
        """Return the partition name unchanged."""
        return partition

    def collected(self, where: str = "true") -> str:
        """Return a SQL aggregate that collects the distinct partition names of the rows matching `where`."""
        return f"cast(collect_set(if({where}, {self.sql}, null)) as array<string>)"

    def condition(self, partitions: Collection[str]) -> str:
        """Return a SQL predicate that selects the given partitions."""
        quoted = ", ".join(f"'{partition}'" for partition in sorted(partitions))
        return f"({self.sql}) in ({quoted})"


@dataclass(frozen=True)
class ByDay:
    """Partition by day on a date column or, with `numeric`, on an integer column with values like 20250131.

    Data is stored by month when daily partitions would produce too many small files. A month, such as `202501`, is
    accepted wherever a partition name is expected and covers all of its days.
    """

    column: str
    numeric: bool = False

    @property
    def sql(self) -> str:
        """SQL expression for a row's daily partition name, such as `202501-31`."""
        return f"concat({self.coarse_sql}, '-', lpad({self._day_sql}, 2, '0'))"

    @property
    def coarse_sql(self) -> str:
        """SQL expression for a row's month as an integer, such as 202501."""
        return (
            f"{self.column} div 100"
            if self.numeric
            else f"year({self.column}) * 100 + month({self.column})"
        )

    def coarse(self, partition: str) -> str:
        """Return the month of a daily or monthly partition."""
        return partition.rpartition("-")[0] or partition

    def collected(self, where: str = "true") -> str:
        """Return a SQL aggregate of the daily partition names of rows matching `where`, formatting each day once."""
        return f"transform(collect_set(if({where}, {self.column}, null)), {self.column} -> {self.sql})"

    def condition(self, partitions: Collection[str]) -> str:
        """Return a SQL predicate for the given days and months, using ranges to allow Parquet predicate pushdown."""
        full_months = {
            partition for partition in partitions if partition == self.coarse(partition)
        }
        days = [self.coarse(day) + day[-2:] for day in set(partitions) - full_months]
        months = sorted({int(self.coarse(partition)) for partition in partitions})
        ranges: list[list[int]] = []
        for month in months:
            if ranges and ranges[-1][1] == month:
                ranges[-1][1] = self._following(month)
            else:
                ranges.append([month, self._following(month)])
        month_filter = " or ".join(
            f"{self.column} >= {self._start(start)} and {self.column} < {self._start(end)}"
            for start, end in ranges
        )
        if len(ranges) > _MAX_RANGES:
            month_filter = _build_in_predicate(self.coarse_sql, months)
        if not days:
            return month_filter
        date_id_sql = (
            self.column
            if self.numeric
            else f"({self.coarse_sql}) * 100 + {self._day_sql}"
        )
        return f"({month_filter}) and ({_build_in_predicate(date_id_sql, days)} or {_build_in_predicate(self.coarse_sql, full_months)})"

    @property
    def _day_sql(self) -> str:
        return f"abs({self.column} % 100)" if self.numeric else f"day({self.column})"

    def _following(self, month: int) -> int:
        return (
            (month // 100 + 1) * 100 + 1
            if month % 100 == 12 and not self.numeric
            else month + 1
        )

    def _start(self, month: int) -> str:
        return (
            f"{month * 100}"
            if self.numeric
            else f"make_date({month // 100}, {month % 100}, 1)"
        )


def _build_in_predicate(sql: str, values: Collection[int | str]) -> str:
    return f"({sql}) in ({', '.join(sorted(map(str, values)))})" if values else "false"
