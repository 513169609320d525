"""The zone lookup as it is published: a UTF-8 CSV file headed ``LocationID,Borough,Zone``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.schema import ZONES_SCHEMA, to_ddl
from cabledger.sources.files import Location

HEADER = ["LocationID", "Borough", "Zone"]

ID_FIELD_PATTERN = '(?:[0-9]{1,18}|"[0-9]{1,18}")'
TEXT_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Quotes inside quoted fields are escaped by doubling. Backslashes are literal characters.
CSV_OPTIONS = {"quote": '"', "escape": '"'}


def parse_zone_lines(lines_df: DataFrame, num_extra_fields: int = 0) -> DataFrame:
    """Parse each ``line_text`` into three typed fields and ``is_valid``, keeping ``line_no``.

    A valid line has a digits-only ID, a borough, a zone name and exactly ``num_extra_fields``
    trailing fields, which are dropped. Headers and blank lines are invalid. Empty fields become
    null, and all other text is preserved as is.
    """
    csv_schema = {
        **ZONES_SCHEMA,
        **{f"further_{i}": "string" for i in range(num_extra_fields)},
    }
    line_pattern = (
        rf"\A{ID_FIELD_PATTERN}(?:,{TEXT_FIELD_PATTERN}){{{len(csv_schema) - 1}}}\z"
    )
    return lines_df.withColumn(
        "fields", F.from_csv("line_text", to_ddl(csv_schema), CSV_OPTIONS)
    ).select(
        "line_no",
        *(f"fields.{name}" for name in ZONES_SCHEMA),
        F.col("line_text").rlike(line_pattern).alias("is_valid"),
    )


def read_zone_csv(csv_path: Location) -> DataFrame:
    """Parse the file line by line, since Spark's CSV reader drops blank lines and accepts ``+7``.

    If the header has extra columns after the first three, data lines must have them too.
    """
    if not csv_path.exists():
        raise FileNotFoundError(f"{csv_path} does not exist")
    lines_df = csv_path.spark.read.text(str(csv_path))
    first_row = lines_df.first()
    header_fields = first_row.value.replace('"', "").split(",") if first_row else []
    has_header = header_fields[: len(HEADER)] == HEADER
    file_split_columns = "_metadata.file_name", "_metadata.file_block_start"
    line_position = F.struct(*file_split_columns, F.monotonically_increasing_id())
    numbered_df = lines_df.select(
        line_position.alias("line_no"), F.col("value").alias("line_text")
    )
    return parse_zone_lines(
        numbered_df, len(header_fields) - len(HEADER) if has_header else 0
    )


def get_valid_zones(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed lines as zone lookup records."""
    return parsed_df.filter("is_valid").select(*ZONES_SCHEMA)


def deduplicate_zones(parsed_df: DataFrame) -> DataFrame:
    """Like :func:`get_valid_zones`, but keep only the last valid line for each location ID."""
    last_record = F.max_by(F.struct("borough", "zone_name"), "line_no").alias("last")
    return (
        parsed_df.filter("is_valid")
        .groupBy("location_id")
        .agg(last_record)
        .select("location_id", "last.*")
    )
