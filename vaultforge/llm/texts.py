"""Whole-text helpers: words, bounded Arrow slices, and written intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Python holds at most this many bytes of text at once (or one text, if longer).
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about SLICE_BYTES of text."""
    if not batch.num_rows:
        return
    column = batch.column(batch.schema.get_field_index(text))
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    run = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def byte_texts(batch: pa.RecordBatch, text: str) -> list[bytes | None]:
    """A string column as UTF-8 bytes.

    ``bytes.split()`` and ``bytes.lower()`` treat only ASCII, so they give the words
    between the characters x20 and x09 to x0D, and lower-case only A to Z.
    """
    return batch.column(batch.schema.get_field_index(text)).cast(pa.binary()).to_pylist()


def map_texts(
    docs: DataFrame,
    fields: Sequence[T.StructField],
    compute: Callable[[list[bytes | None]], Sequence],
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append columns computed from whole texts.

    ``compute`` gets a list of UTF-8 texts and returns one sequence per field.
    ``keep`` names the input columns to return (default: all). A kept column with
    the name of a new one is replaced.
    """
    new = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    source = docs.select(*kept, F.col(text).alias("__text"))
    schema = T.StructType([*(source.schema[c] for c in kept), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "__text"):
                made = compute(byte_texts(part, "__text"))
                columns = [part.column(i) for i in range(len(kept))]
                columns += [
                    pa.array(v, type=arrow.field(f.name).type) for v, f in zip(made, fields)
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)


def dealt_to_groups(docs: DataFrame, text: str, doc_id: str) -> tuple[DataFrame, int]:
    """Deal documents to groups (column ``__grp``) that hold about SLICE_BYTES of text each,
    and the number of groups. A plan that uses the result several times shuffles it once."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(least, total // SLICE_BYTES)
    number = F.pmod(F.xxhash64(doc_id, text), F.lit(groups)).cast("int")
    return docs.withColumn("__grp", number).repartition("__grp"), groups


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a fresh local one where none is set and
    the session runs in a single process."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or "cluster" in context.master:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="vaultforge-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage, so later steps neither repeat the work nor depend on the
    executors that did it.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
