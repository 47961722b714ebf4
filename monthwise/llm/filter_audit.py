"""How quality filters interact, for every order in which they can be applied.

What a filter removes depends on the filters before it. All of that follows from the
set of filters that a document fails, its mask. So each mask is mapped to one large
integer whose fields hold what a document with this mask adds to the outcomes of every
step of every order. Integers times their number of documents are added up within
each part of the corpus, and the sums are taken apart into fields again. A field is 64
bits wide, as wide as the counts, so none overflows into the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.llm.documents import BLANKS, read_documents, read_labels

#: Outcomes of a step that are counted in fields of their own.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _step_outcomes(n_filters: int) -> list[tuple[tuple[int, ...], int]]:
    """Every order of the filters with each of its steps."""
    return [(order, step) for order in permutations(range(n_filters)) for step in range(n_filters)]


def packed_outcomes(mask: int, good: bool, toxic: bool, n_filters: int) -> int:
    """What one document adds to all steps: a field for each step and outcome, the first one lowest."""
    fields = []
    for order, step in _step_outcomes(n_filters):
        fails = mask >> order[step] & 1
        before = any(mask >> f & 1 for f in order[:step])
        removed = fails and not before
        fields += [not fails and not before, removed, fails and before, mask == 1 << order[step], removed and good, removed and toxic]
    return int.from_bytes(np.array(fields, "<u8").tobytes(), "little")


def unpacked_sums(total: int, n_filters: int) -> np.ndarray:
    """The fields of a sum: one row per step, one column per outcome."""
    size = len(_step_outcomes(n_filters)) * len(OUTCOMES)
    return np.frombuffer(total.to_bytes(8 * size, "little"), "<i8").reshape(-1, len(OUTCOMES))


def step_counts(masks: DataFrame, letters: str) -> DataFrame:
    """Outcomes of all orders from rows (part, mask, good, toxic, n), summed within each part.

    Bit i of ``mask`` says that a document fails the filter ``letters[i]``. There are few
    different rows in a part, however many documents it has.
    """
    n = len(letters)

    def count(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(int(row.n) * packed_outcomes(row.mask, row.good, row.toxic, n) for row in part.itertuples())
        steps = pd.DataFrame(unpacked_sums(total, n), columns=list(OUTCOMES))
        steps.insert(0, "part", part["part"].iloc[0])
        steps.insert(1, "filter_order", ["".join(letters[f] for f in order) for order, _ in _step_outcomes(n)])
        steps.insert(2, "step", [step + 1 for _, step in _step_outcomes(n)])
        applied = np.array([order[step] for order, step in _step_outcomes(n)])
        return steps.assign(shapley=steps["removed"].groupby(applied).transform("sum"))

    fields = ", ".join(f"{outcome} long" for outcome in OUTCOMES)
    return masks.groupBy("part").applyInPandas(count, f"part string, filter_order string, step int, {fields}, shapley long")


def text_failures(text: Column) -> list[Column]:
    """Failures that show in the text alone: short, few distinct words, many capitals, markup signs."""
    blanks = F.translate(text, BLANKS[1:], " " * (len(BLANKS) - 1))
    words = F.array_remove(F.split(blanks, " "), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]", ""))
    return [F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            100 * capitals > 10 * F.char_length(text), text.rlike(r"[#$%&*|]")]


def failure_masks(docs: DataFrame, labels: DataFrame, failures: Sequence[Column]) -> DataFrame:
    """Number of documents by part (their lang), mask and labels.

    The last bit of the mask is for copies: another row with the same text has a smaller
    doc_id. Null texts count as empty, null languages as an empty one. Documents without
    labels are neither good nor toxic; of rows that repeat a doc_id or lack it, one counts
    as the original. Copies are counted together before they are shuffled.
    """
    bits = reduce(lambda a, b: a + b, [F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures)])
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), bits.alias("mask"),
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    groups = (rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
              .groupBy("digest", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")))
    same = Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", "good", "toxic")
    original = F.when(F.row_number().over(same) == 1, 1).otherwise(0)
    copy = F.struct((F.col("mask") + (1 << len(failures))).alias("mask"), (F.col("n") - F.col("original")).alias("n"))
    split = F.explode(F.array(F.struct("mask", F.col("original").cast("long").alias("n")), copy)).alias("_count")
    return (groups.withColumn("original", original).select("part", "good", "toxic", split)
            .groupBy("part", "_count.mask", "good", "toxic").agg(F.sum("_count.n").alias("n")).where("n > 0"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes of five filters on ``documents`` for each language, in all 120 orders.

    A: under 100 words. B: under 80 % distinct words. C: over 10 % capital letters.
    D: holds a markup sign. E: the text stands under a smaller doc_id, too.
    """
    docs = read_documents(spark, base_dir)
    masks = failure_masks(docs, read_labels(spark, base_dir), text_failures(F.coalesce("text", F.lit(""))))
    return step_counts(masks, "ABCDE")


#: The same counts in DuckDB SQL, document by document for every order.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
worded AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
failed AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, concat(
    CASE WHEN len(words) < 100 THEN 'A' END,
    CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
    CASE WHEN 100 * (length(text) - length(regexp_replace(text, '[A-Z]', '', 'g'))) > 10 * length(text) THEN 'C' END,
    CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
    CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END) AS failing
  FROM worded LEFT JOIN labels USING (doc_id)),
alike AS (SELECT part, good, toxic, failing, count(*) AS n FROM failed GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
steps AS (SELECT filter_order, unnest(range(1, 6))::INT AS step FROM orders),
judged AS (
  SELECT part, filter_order, step, filter_order[step] AS f, n, good, toxic, failing, contains(failing, f) AS now,
    translate(filter_order[:step - 1], failing, '') <> filter_order[:step - 1] AS gone
  FROM alike, steps),
counted AS (
  SELECT part, filter_order, step, f,
    coalesce(sum(n) FILTER (NOT now AND NOT gone), 0)::BIGINT AS kept,
    coalesce(sum(n) FILTER (now AND NOT gone), 0)::BIGINT AS removed,
    coalesce(sum(n) FILTER (now AND gone), 0)::BIGINT AS redundant,
    coalesce(sum(n) FILTER (failing = f), 0)::BIGINT AS unique_fails,
    coalesce(sum(n) FILTER (now AND NOT gone AND good), 0)::BIGINT AS good_lost,
    coalesce(sum(n) FILTER (now AND NOT gone AND toxic), 0)::BIGINT AS toxic_lost
  FROM judged GROUP BY ALL)
SELECT * EXCLUDE (f), sum(removed) OVER (PARTITION BY part, f)::BIGINT AS shapley FROM counted
"""
