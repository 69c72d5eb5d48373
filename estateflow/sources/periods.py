"""Date filters that every store type can push down to its data source."""

import datetime
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, month, try_to_date

# SQL expression for a listing's partition value in stores partitioned by month.
MONTH = "coalesce(date_format(date, 'yyyy-MM'), 'undated') AS month"


@dataclass(frozen=True)
class Period:
    """Dates from ``first`` to ``last`` inclusive, limited to January through ``last_month``. Excludes null dates."""

    first: datetime.date | None = None
    last: datetime.date | None = None
    last_month: int = 12

    def holds(self, date_col: Column) -> Column:
        condition = month(date_col) <= self.last_month
        if self.first:
            condition &= date_col >= self.first
        if self.last:
            condition &= date_col <= self.last
        return condition

    def may_touch(self, month_col: Column) -> Column:
        """Return a pruning predicate for ``MONTH`` partitions. Partitions with unrecognized values are kept."""
        month_aligned = replace(self, first=self.first and self.first.replace(day=1))
        return coalesce(
            month_aligned.holds(try_to_date(month_col, "yyyy-MM")),
            ~month_col.eqNullSafe("undated"),
        )

    def sql(self, date_col: str) -> str:
        """Return the filter as a SQL predicate in JDBC escape syntax, which is portable across databases."""
        bounds = (
            f"{date_col} {op} {{d '{bound}'}}"
            for op, bound in ((">=", self.first), ("<=", self.last))
            if bound
        )
        return " AND ".join(
            [f"{{fn MONTH({date_col})}} <= {int(self.last_month)}", *bounds]
        )


JAN_FEB = Period(last_month=2)
