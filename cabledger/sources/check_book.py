"""Cache of data quality check results per month, valid until that month's data changes.

It lets a run report on the full marts while scanning only the months that have changed.
"""

from collections.abc import Mapping

from cabledger.months import Month
from cabledger.sources.files import Location
from cabledger.sources.partitions import Months

NULL_MONTH_KEY = "none"

CheckCounts = Mapping[str, tuple[int, int]]
"""A mapping of check name to (checked row count, failed row count)."""


class CheckResultCache:
    """A small JSON file of check results for months that are unchanged since they were checked."""

    def __init__(self, path: Location):
        self._note = path

    def read(self) -> dict[Month | None, CheckCounts]:
        """Return the cached results by month."""
        return {
            None if month == NULL_MONTH_KEY else Month.parse(month): counts
            for month, counts in self._note.read_note().items()
        }

    def write(self, results: Mapping[Month | None, CheckCounts]) -> None:
        """Overwrite the cache with ``results``."""
        self._note.write_note(
            {str(month or NULL_MONTH_KEY): counts for month, counts in results.items()}
        )

    def forget(self, months: Months | None) -> None:
        """Invalidate the results for ``months`` (all if None), so that they are checked again."""
        cached = self.read()
        remaining = (
            {}
            if months is None
            else {key: cached[key] for key in cached.keys() - set(months)}
        )
        if len(remaining) < len(cached):
            self.write(remaining)
