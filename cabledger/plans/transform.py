"""Clean landed files and write each to its month's directory in the cleaned layer."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Observation
from pyspark.sql import functions as F

from cabledger.months import Month
from cabledger.operators.cleaning import DEFAULT_RULES, Rules, clean_trips
from cabledger.session import map_concurrently
from cabledger.sources.cleaned import write_cleaned_month
from cabledger.sources.files import Location
from cabledger.sources.landing import LandedFile, read_landed_file

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReport:
    """Row counts for one file before and after cleaning."""

    month: Month
    rows_read: int
    rows_kept: int

    @property
    def rows_removed(self) -> int:
        return self.rows_read - self.rows_kept

    def __str__(self) -> str:
        return (
            f"{self.month}: {self.rows_read} rows read, {self.rows_kept} kept,"
            f" {self.rows_removed} removed"
        )


class ObservedCleaning:
    """A file's cleaned ``rows``, with counts observed during the write to avoid an extra scan."""

    def __init__(self, landing: Location, file: LandedFile, rules: Rules):
        self._month = file.month
        self._read = Observation()
        self._kept = Observation()
        row_count = F.count("*").alias("rows")
        landed = read_landed_file(landing, file).observe(self._read, row_count)
        self.rows = clean_trips(landed, file.month, rules).observe(
            self._kept, row_count
        )

    def report(self) -> TransformReport:
        """Log and return the counts. Call this only after the rows have been written."""
        report = TransformReport(
            self._month, self._read.get["rows"], self._kept.get["rows"]
        )
        log.info("%s", report)
        return report


def transform_file(
    landing: Location, cleaned: Location, file: LandedFile, rules: Rules = DEFAULT_RULES
) -> TransformReport:
    """Clean one file and write it to its month's directory, in a single scan with no shuffle."""
    cleaning = ObservedCleaning(landing, file, rules)
    write_cleaned_month(cleaning.rows, cleaned, file.month)
    return cleaning.report()


def transform_files(
    landing: Location,
    cleaned: Location,
    files: Iterable[LandedFile],
    rules: Rules = DEFAULT_RULES,
) -> list[TransformReport]:
    """Clean several monthly files concurrently, reading each with its own schema."""
    transform = partial(transform_file, landing, cleaned, rules=rules)
    return map_concurrently(landing.spark, transform, require_one_file_per_month(files))


def require_one_file_per_month(files: Iterable[LandedFile]) -> list[LandedFile]:
    """Return the files as a list, raising ``ValueError`` if two target the same month."""
    files = list(files)
    if len({file.month for file in files}) < len(files):
        raise ValueError("two editions of one month cannot be written together")
    return files
