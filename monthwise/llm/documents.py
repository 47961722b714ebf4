"""Reading the document tables and small helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\v\f\r"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/labels.parquet")


def without_blanks(text: Column) -> Column:
    """The text with every white-space character removed."""
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def held_out(doc_id: Column) -> Column:
    """A fixed third of the ids, kept from training: crc32 of the id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def lineage_cut(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` below the shared checkpoint folder and read it back."""
    from monthwise.operators.persist import materialize

    return materialize(spark, df, name)


def text_slices(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most_bytes`` of the column ``text``, or one row.

    Work on whole arrays takes many times the memory of the text; this bounds it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(sizes, dtype=np.int64), 0
        while begin < len(batch):
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + most_bytes, "right")))
            yield batch.take(pa.array(np.arange(begin, end)))  # a copy: not all text functions heed offsets
            begin = end
