"""DataFrame helpers shared by the corpus operators.

A *document* is a (``doc_id``, ``text``) pair, either of which may be null. Rows that match on both are duplicates of
one document and get the same result; rows that share only the id are different documents. Other columns pass through
unchanged, except that an operator's output columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.llm.arrays import CHUNK_BYTES, iter_chunk_slices
from candlemill.operators.joins import fits_broadcast

DOCUMENT_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Takes Arrow arrays and returns output columns of any type convertible to an Arrow array.
Kernel = Callable[..., Sequence[Any]]


def document_key() -> Column:
    """Return the join key that identifies a document. It is a struct, so joins match even if ``doc_id`` is null."""
    return (
        F.struct(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
        .cast(DOCUMENT_TYPE)
        .alias("document")
    )


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return each row's ``document`` key, with all columns packed into a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def uniform(*cols: Column | str) -> Column:
    """A number strictly between 0 and 1 that only the values decide, so a task that runs again draws it again."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def join_materialised(
    df: DataFrame, materialised: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialised table by broadcast if it fits, otherwise by a shuffle whose skewed keys Spark can split."""
    return df.join(
        F.broadcast(materialised) if fits_broadcast(materialised) else materialised,
        list(keys),
        how,
    )


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    input_cols: Sequence[Column | str],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns computed by ``kernel``, which must return one row per input row.

    Chunks are sized by the first input column. Only ``input_cols`` are serialised to the Python worker.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                chunk.to_struct_array()
                for chunk in _apply_kernel_in_chunks(
                    kernel, batch.flatten(), arrow_schema, chunk_bytes
                )
            )

    result_col = F.arrow_udf(compute, output_schema)(F.struct(*input_cols))
    passthrough_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.drop(*output_schema.names).columns
    ]
    # Wrap the UDF in a generator so it runs once. In a projection, Spark would copy it into every downstream filter.
    return df.select(*passthrough_cols, F.inline(F.array(result_col)))


def map_chunks(
    df: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``kernel`` to chunks sized by the first column of ``df``. The kernel may return any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_kernel_in_chunks(
                kernel, batch.columns, arrow_schema, chunk_bytes
            )

    return df.mapInArrow(compute, schema)


def _apply_kernel_in_chunks(
    kernel: Kernel, columns: Sequence[pa.Array], schema: pa.Schema, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for row_slice in iter_chunk_slices(columns[0], chunk_bytes):
        yield pa.record_batch(
            list(kernel(*(column[row_slice] for column in columns))), schema=schema
        )
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
