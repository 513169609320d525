"""Input datasets for reports and models, read from selected months of an existing warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.months import Month
from cabledger.operators.cleaning import (
    Rules,
    all_conditions_met,
    clean_trips,
    get_plausible_trips,
    with_trip_metrics,
)
from cabledger.operators.labelling import with_labels, with_zones
from cabledger.operators.marts import with_tip_pct
from cabledger.sources.files import Location
from cabledger.sources.landing import (
    LandedFile,
    list_landed_files,
    get_latest_revisions,
    read_raw_parts,
    read_landed_files,
)
from cabledger.sources.warehouse import Warehouse
from cabledger.sources.zone_csv import read_zone_csv, get_valid_zones

# Datasets read from the landing directory rather than from the warehouse.
LANDED_PARTS = {
    "editions",
    "first_deliveries",
    "reissues",
    "landed",
    "clean",
    "delivered_files",
}


@dataclass(frozen=True)
class Selection:
    """Datasets for ``months`` (default: all). Other months' partitions and files are never read."""

    warehouse: Warehouse
    months: Sequence[Month] | None = None
    landing: Location | None = None
    zone_csv: Location | None = None

    def parts(self, names: Sequence[str]) -> list[Any]:
        """Return the values of the named properties."""
        return [getattr(self, name) for name in names]

    @property
    def rules(self) -> Rules:
        return self.warehouse.rules

    @property
    def zones(self) -> DataFrame:
        return self.warehouse.zones.read()

    @property
    def zone_history(self) -> DataFrame:
        return self.warehouse.zone_history.read()

    @property
    def trips_table(self) -> DataFrame:
        return self.warehouse.trips.read(self.months)

    @property
    def facts(self) -> DataFrame:
        return self.warehouse.facts.read(self.months)

    @property
    def summary(self) -> DataFrame:
        return self.warehouse.summary.read(self.months)

    @property
    def trips(self) -> DataFrame:
        """Plausible trips with labels and all charge columns, but without zone names.

        The table enforces no constraints, so the cleaning rules are reapplied to exclude rows
        made invalid by later edits.
        """
        clean_df = with_trip_metrics(
            self.trips_table.filter(all_conditions_met(self.rules.values()))
        )
        return with_tip_pct(with_labels(get_plausible_trips(clean_df, self.rules)))

    @property
    def named_trips(self) -> DataFrame:
        """Plausible trips enriched with pickup and dropoff zone names."""
        return with_zones(self.trips, self.zones)

    @property
    def revised_zones(self) -> DataFrame:
        """The revised zone lookup, read from ``zone_csv`` without loading it into the warehouse."""
        if self.zone_csv is None:
            raise ValueError("no CSV file with a revised zone lookup was given")
        return get_valid_zones(read_zone_csv(self.zone_csv))

    @property
    def editions(self) -> DataFrame:
        """Rows from all landed files, tagged with ``file_month`` and ``revision``."""
        return read_landed_files(self.landing, self._files())

    @property
    def first_deliveries(self) -> DataFrame:
        return self.editions.filter("revision IS NULL")

    @property
    def reissues(self) -> DataFrame:
        return self.editions.filter("revision IS NOT NULL")

    @property
    def landed(self) -> DataFrame:
        """Rows from the latest revision of each monthly file."""
        return read_landed_files(
            self.landing, get_latest_revisions(self._files()).values()
        )

    @property
    def clean(self) -> DataFrame:
        """Landed rows that pass cleaning, whether or not they are loaded into the trips table."""
        return clean_trips(self.landed, rules=self.rules)

    @property
    def delivered_files(self) -> list[DataFrame]:
        """One DataFrame per source schema in each month's latest file, with ``file_month``."""
        return [
            raw_df.withColumn("file_month", F.lit(str(month)))
            for month, file in get_latest_revisions(self._files()).items()
            for raw_df in read_raw_parts(self.landing, file)
        ]

    def _files(self) -> list[LandedFile]:
        if self.landing is None:
            raise ValueError("no landing folder was given")
        files = list_landed_files(self.landing)
        files = [
            file for file in files if self.months is None or file.month in self.months
        ]
        if not files:
            raise FileNotFoundError(
                f"{self.landing} holds no file of the selected months"
            )
        return files
