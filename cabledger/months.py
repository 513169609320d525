"""The calendar month: the unit in which trips are ingested, partitioned and overwritten."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month that sorts chronologically and formats as ``YYYY-MM``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not (1 <= self.year <= 9999 and 1 <= self.month <= 12):
            raise ValueError(f"{self} is not a calendar month")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a string in strict ``YYYY-MM`` format."""
        match = re.fullmatch(r"([0-9]{4})-([0-9]{2})", text)
        if not match:
            raise ValueError(f"expected a month as YYYY-MM, got {text!r}")
        return cls(int(match[1]), int(match[2]))

    @classmethod
    def of(cls, day: date) -> Month:
        """Return the month containing ``day``."""
        return cls(day.year, day.month)

    @property
    def start(self) -> datetime:
        """The start of the month (inclusive)."""
        return datetime(self.year, self.month, 1)

    @property
    def end(self) -> datetime:
        """The end of the month (exclusive)."""
        return self.plus(1).start

    @property
    def days(self) -> list[date]:
        return [
            self.start.date() + timedelta(day)
            for day in range((self.end - self.start).days)
        ]

    @property
    def folder(self) -> str:
        """The month's partition path, relative to the dataset root."""
        return f"year={self.year}/month={self.month}"

    def plus(self, months: int) -> Month:
        """Return this month offset by ``months``, which may be negative."""
        year, month = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, month + 1)

    def through(self, last: Month) -> list[Month]:
        """Return all months from this one to ``last``, inclusive."""
        if last < self:
            raise ValueError(f"{last} lies before {self}")
        span = (last.year - self.year) * 12 + last.month - self.month
        return [self.plus(offset) for offset in range(span + 1)]
