"""From raw documents to packed training sequences.

Every stage takes (spark, docs, base_dir) and returns the documents it keeps, with
their columns; the last returns token pieces with their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.llm import content_sort, identifiers, near_copies, packing, preference
from monthwise.llm.documents import lineage_cut, read_documents, read_labels
from monthwise.llm.tokens import tokenizer_file


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labels, scores below 0.5."""
    model = preference.train_on_labels(docs, read_labels(spark, base_dir))
    return docs.where(preference.quality_score(model) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of the documents that are equal without their white space."""
    return content_sort.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 on runs of five words."""
    return near_copies.drop_near_copies(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put a mark such as [EMAIL] in place of every personal identifier."""
    return identifiers.mask_identifiers(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of 4096 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packing.pack(lineage_cut(spark, pieces, "token_pieces"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal identifiers", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next starts."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        docs = lineage_cut(spark, stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
