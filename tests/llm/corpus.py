"""Helpers for building small test corpora. All texts, names, addresses and keys are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from cabledger.llm.stop_words import STOP_WORDS

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    *"count counts digest tag shared block slot position epoch row order rank size".split(),
    *"stream weight score label draw spans matches leaks verdicts text_key kept item_id".split(),
)


def generate_text(seed, num_words=80, language="en"):
    """Generate a text of random pseudo-words mixed with real stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(STOP_WORDS[language])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def make_documents(spark, texts, ids=None, sources=None):
    """Build a documents DataFrame with extra columns that expose name collisions in operators.

    By default, IDs are sequential from 0.
    """
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources or ["web"] * len(texts), pa.string()),
    }
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    return (
        spark.createDataFrame(pa.table(columns)).coalesce(3).withColumns(extra_columns)
    )


def labels(spark, label_col, values):
    columns = {
        "doc_id": pa.array(range(len(values)), pa.int64()),
        label_col: pa.array(values, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def run_sql(folder, table_name, query):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
        )
        return sorted(conn.sql(query).fetchall())
