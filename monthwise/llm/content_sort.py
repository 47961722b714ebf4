"""Exact duplicates by sorting contents.

Texts are equal when they are identical without their white space. Splitters
sampled from the data range-partition the contents, the sort inside each
partition puts equal contents side by side, and neighbours are compared in full.
The range key holds the beginning of the content and a share number drawn from
the doc_id, so a text with very many copies is sorted in up to ``SHARES`` parts;
the parts of a text then meet as one small row each, by the digest of its content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.llm.documents import lineage_cut, read_documents, without_blanks

#: Parts into which the copies of one text are dealt.
SHARES = 1024
#: Characters of a content that the splitters compare.
LEAD = 64

def _sorted_contents(docs: DataFrame) -> DataFrame:
    """Each row with its place among equal contents of its share."""
    text = F.coalesce("text", F.lit(""))
    content = without_blanks(text)
    rows = (docs.withColumn("_content", content).withColumn("_size", F.char_length(text))
            .withColumn("_lead", F.substring("_content", 1, LEAD))
            .withColumn("_share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))))
    same = Window.partitionBy("_lead", "_share", "_content")
    best = same.orderBy(F.desc("_size"), F.asc_nulls_last("doc_id"))
    return (rows.repartitionByRange("_lead", "_share")
            .withColumn("_place", F.row_number().over(best))
            .withColumn("_first_id", F.first("doc_id").over(best))
            .withColumn("_first_size", F.first("_size").over(best))
            .withColumn("_copies", F.count("*").over(same))
            .withColumn("text_sha256", F.sha2("_content", 256)))


def _kept_of_shares(firsts: DataFrame) -> DataFrame:
    """For each part of a text: the row that stays, whether it is in this part, and all copies."""
    parts = Window.partitionBy("text_sha256")
    best = parts.orderBy(F.desc("_first_size"), F.asc_nulls_last("_first_id"), "_share")
    return firsts.select(
        "text_sha256", "_share", F.first("_first_id").over(best).alias("keep_id"),
        (F.row_number().over(best) == 1).alias("_here"), F.sum("_copies").over(parts).alias("group_size"))


def group_copies(docs: DataFrame) -> DataFrame:
    """One row per document: keep_id, group_size, kept and the digest of its content.

    Of equal texts the longest original stays, then the smallest doc_id; of
    repeated rows with one doc_id just one is marked as kept. Null texts count as
    empty, and all empty texts are equal. A null doc_id comes after all others.
    """
    rows = lineage_cut(docs.sparkSession, _sorted_contents(docs.select("doc_id", "text")).select(
        "doc_id", "text_sha256", "_share", "_place", "_copies", "_first_id", "_first_size"), "sorted_contents")
    kept = _kept_of_shares(rows.where("_place = 1"))
    return rows.join(kept, ["text_sha256", "_share"]).select(
        "doc_id", "keep_id", "group_size", (F.col("_here") & (F.col("_place") == 1)).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns, whatever their names."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    firsts = lineage_cut(docs.sparkSession, _sorted_contents(rows).where("_place = 1").select(
        "_row", "text_sha256", "_share", "_copies", "_first_id", "_first_size"), "first_contents")
    kept = _kept_of_shares(firsts).where("_here").select("text_sha256", "_share")
    return firsts.join(kept, ["text_sha256", "_share"], "left_semi").select("_row.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return group_copies(read_documents(spark, base_dir))
