"""Apply vectorized functions to a DataFrame's text column in size-bounded chunks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cabledger.llm.expressions import text_or_empty
from cabledger.sources.scratch import create_scratch_folder

PACKAGE_DIR = Path(__file__).parents[1]

# Small enough for the arrays built from one chunk to fit in the CPU cache.
CHUNK_BYTES = 128 * 1024

# Each Arrow batch sent to Python has three off-heap copies, so lower Spark's 64 MB default limit.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1024 * 1024

_prepared_sessions: WeakSet = WeakSet()
_prepare_lock = Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    with _prepare_lock:
        if sc in _prepared_sessions or not PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(PACKAGE_DIR.parent)), module.read_bytes()
                )
        zip_path = create_scratch_folder(spark) / f"{PACKAGE_DIR.name}-modules.zip"
        zip_path.write_bytes(buffer.getvalue())
        sc.addPyFile(str(zip_path))
        _prepared_sessions.add(sc)


def split_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into consecutive ``(start, end)`` ranges by cumulative size.

    A range may exceed ``limit``, but by less than the size of its last item.
    """
    if not len(sizes):
        return []
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return list(
        pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)])
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield small batch slices with their decoded texts. Long texts are never split or truncated."""
    for batch in batches:
        encoded = batch["text"].cast(pa.large_binary())
        for start, end in split_by_size(
            pc.binary_length(encoded).to_numpy() + 1, CHUNK_BYTES
        ):
            texts = [
                text.decode(errors="replace") for text in encoded[start:end].to_pylist()
            ]
            yield batch[start:end], texts


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Replace ``text`` with the ``schema`` columns that ``func`` computes from a list of texts.

    Any ``extra_columns`` are passed to ``func`` as Arrow arrays and are also replaced.
    """
    prepare_executors(df.sparkSession)
    passthrough_fields = [
        field for field in df.schema if field.name not in ("text", *extra_columns)
    ]
    new_fields = StructType.fromDDL(schema).fields
    output_schema = StructType(passthrough_fields + new_fields)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [to_arrow_type(field.dataType) for field in new_fields]
        for chunk, texts in iter_text_chunks(batches):
            outputs = func(texts, *(chunk[name] for name in extra_columns))
            columns = [
                *(chunk[field.name] for field in passthrough_fields),
                *map(pa.array, outputs, types),
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    return df.withColumn("text", text_or_empty()).mapInArrow(
        process_batches, output_schema
    )


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values``, using ``bounds`` as the offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
