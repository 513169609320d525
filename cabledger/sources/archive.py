"""Access to an archive: a folder of Parquet tables containing all data delivered so far.

The predefined queries read from an archive, so any job or report can run over the full history
without a landing folder or an existing warehouse. See the README for its tables.
"""

from pyspark.sql import DataFrame, SparkSession

from cabledger.months import Month
from cabledger.operators.cleaning import clean_trips, get_plausible_trips
from cabledger.operators.conform import standardize_columns
from cabledger.operators.labelling import with_labels, with_zones
from cabledger.operators.marts import with_tip_pct
from cabledger.schema import LANDED_SCHEMA, TRIPS_SCHEMA, ZONES_SCHEMA, to_ddl
from cabledger.sources.files import Location, parquet_writer
from cabledger.sources.landing import LandedFile
from cabledger.sources.zone_csv import parse_zone_lines, get_valid_zones

# Tables with a fixed schema. For any other table, the schema is inferred from its files.
ARCHIVE_SCHEMAS = {
    "raw_trips": {"file_month": "string", **LANDED_SCHEMA},
    "reissued_trips": {"file_month": "string", "revision": "int", **LANDED_SCHEMA},
    "redelivered_trips": {"file_month": "string", "revision": "int", **LANDED_SCHEMA},
    "inspected_trips": {"file_month": "string", **LANDED_SCHEMA, "verdict": "string"},
    "loaded_trips": TRIPS_SCHEMA,
    "taxi_zones": {"LocationID": "bigint", "Borough": "string", "Zone": "string"},
    "zone_csv_lines": {"line_no": "bigint", "line_text": "string"},
}


def file_months(rows: DataFrame) -> list[Month]:
    """Return the distinct ``file_month`` values in ``rows``, sorted."""
    return sorted(
        Month.parse(row[0]) for row in rows.select("file_month").distinct().collect()
    )


class Archive:
    """Reader for the archive in ``folder``, as stored or at any pipeline stage up to the marts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read an archive table without transforming it."""
        reader = (
            self.spark.read.schema(to_ddl(ARCHIVE_SCHEMAS[name]))
            if name in ARCHIVE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def landed(self, name: str = "raw_trips") -> DataFrame:
        """Return all delivered rows with standardized column names and their ``file_month``."""
        return standardize_columns(self.table(name))

    def later_editions(self) -> DataFrame:
        """Return the raw rows of all reissued and redelivered files."""
        return self.table("reissued_trips").union(self.table("redelivered_trips"))

    def editions(self) -> DataFrame:
        """Union the initial deliveries, whose ``revision`` is null, with all later revisions."""
        revisions = standardize_columns(self.later_editions())
        return self.landed().unionByName(revisions, allowMissingColumns=True)

    def clean(self) -> DataFrame:
        """Return the cleaned rows for the trips table."""
        return clean_trips(self.landed())

    def trips(self, *endpoints: str) -> DataFrame:
        """Return plausible trips with the derived mart columns, joining zones only for ``endpoints``.

        Spark runs an outer join even if its columns are unused, so request only the endpoints needed.
        """
        trips = with_tip_pct(with_labels(get_plausible_trips(self.clean())))
        return with_zones(trips, self.zones(), endpoints) if endpoints else trips

    def zones(self) -> DataFrame:
        """Return the current zone lookup with the lookup table's column names."""
        return self.table("taxi_zones").toDF(*ZONES_SCHEMA)

    def revised_zones(self) -> DataFrame:
        """Return the next revision of the zone lookup."""
        return get_valid_zones(parse_zone_lines(self.table("zone_csv_lines")))

    def unpack_month(self, month: Month, landing: Location) -> None:
        """Restore a month's initial delivery to the landing folder under its original file name."""
        rows = (
            self.table("raw_trips").filter(f"file_month = '{month}'").drop("file_month")
        )
        parquet_writer(rows).save(str(landing / LandedFile(month).name))

    def unpack_zone_csv(self, folder: Location) -> Location:
        """Restore the source CSV of the next zone lookup revision and return its location."""
        csv_path = folder / "zone_lookup.csv"
        self.table("zone_csv_lines").orderBy("line_no").select("line_text").write.text(
            str(csv_path)
        )
        return csv_path
