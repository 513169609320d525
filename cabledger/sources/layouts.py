"""Group Parquet files by schema, since Spark cannot read conflicting schemas in one scan.

By default Spark applies one file's schema to all of them: extra columns in other files are silently
dropped, and a type mismatch fails the job.
"""

from collections import defaultdict
from collections.abc import Sequence

from cabledger.session import map_concurrently
from cabledger.sources.files import Location


def group_paths_by_schema(
    sources: Sequence[Location], pattern: str = "*"
) -> list[list[str]]:
    """Group the file paths in ``sources`` by schema. A single-schema folder is listed as one path."""
    if not sources:
        return []
    source_schemas = map_concurrently(
        sources[0].spark, lambda source: source.parquet_schemas(pattern), sources
    )
    groups = defaultdict(list)
    for source, schemas in zip(sources, source_schemas):
        if len(set(schemas.values())) == 1:
            schemas = {str(source): next(iter(schemas.values()))}
        for path, schema in schemas.items():
            groups[schema].append(path)
    return [paths for _, paths in sorted(groups.items())]
