"""Reference SQL implementations of the queries, run by DuckDB against an archive's tables.

Each statement is stored next to its query's code as ``<query name>.sql``. It defines the expected
result, favouring simplicity over scalability, and the tests compare the Spark output against it.
"""

from pathlib import Path
from string import Template

from cabledger.functions.labels import CODE_LISTS

PACKAGE_DIR = Path(__file__).parent
SHARED_RELATIONS_PATH = PACKAGE_DIR / "shared_relations.sql"


def read_statement(path: Path) -> str:
    """Read a SQL statement from a file and prepend the shared CTEs."""
    shared_sql, query_sql = (
        file.read_text(encoding="utf-8") for file in (SHARED_RELATIONS_PATH, path)
    )
    labels_sql = ", ".join(
        f"{code_list.label_sql()} AS {code_list.label_column}"
        for code_list in CODE_LISTS
    )
    return f"{Template(shared_sql).substitute(labels=labels_sql)}SELECT * FROM (\n{query_sql})"


def load_statements() -> dict[str, str]:
    """Load all reference statements, keyed by query name."""
    return {
        path.stem: read_statement(path) for path in sorted(PACKAGE_DIR.glob("*/*.sql"))
    }
