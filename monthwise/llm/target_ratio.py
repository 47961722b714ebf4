"""Quality rules and a comparison with trusted text.

Words and pairs of neighbouring words are hashed into ``BUCKETS`` buckets. The
buckets' frequencies in trusted documents and in the whole corpus give each
n-gram a log-likelihood ratio; a document's score is the mean over its n-grams,
so long and short texts compare. Texts below ``LEAST_RATIO`` are rejected, as
are very short and very repetitive ones.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.documents import BLANKS, read_documents, read_labels

BUCKETS = 1 << 14
#: Mean log ratio a document needs; ordinary text lies a little above 0.
LEAST_RATIO = -0.2
FEWEST_WORDS = 50
#: Per cent of the words that may stand in repeated windows of three.
MOST_REPEATED = 50
#: Trusted ids up to this number are sent to every executor (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

_SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _neighbours(items: Column, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of each item with the next; element by element, so no step looks up a place."""
    pairs = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, 1, pairs), F.slice(items, 2, pairs), join)


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: words covered by windows of three that occur at least twice.

    Only texts with a repeated window sort theirs.
    """
    words = F.col("_words")
    last = F.greatest(F.size(words) - 2, F.lit(0))
    pairs = _neighbours(words, lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(F.slice(pairs, 1, last), F.slice(words, 3, last), lambda h, w: F.xxhash64(h, w))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # in the order of hashes, repeated windows are neighbours
    starts = F.sort_array(F.array_distinct(F.flatten(_neighbours(F.col("_ordered"), lambda x, y: F.when(
        x["h"] == y["h"], F.array(x["i"], y["i"])).otherwise(F.array().cast("array<int>"))))))
    # each start covers three words, or as many as there are before the next start
    covered = F.aggregate("_starts", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(3), i - a["last"])).cast("int").alias("n"), i.alias("last")), lambda a: a["n"])
    return (docs.withColumn("_windows", windows)
            .withColumn("_ordered", F.when(repeats, ordered)).withColumn("_starts", starts)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_windows", "_ordered", "_starts"))


def text_measures(docs: DataFrame) -> DataFrame:
    """Add _words and the plain measures of each text; null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    solid = text
    for blank in BLANKS:
        solid = F.replace(solid, F.lit(blank), F.lit(""))
    plain = text
    for symbol in _SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    measured = (docs.withColumn("_words", words_of(F.col("text")))
                .withColumn("n_words", F.size("_words").cast("long"))
                .withColumn("word_chars", F.char_length(solid).cast("long"))
                .withColumn("n_symbols", (F.char_length(text) - F.char_length(plain)).cast("long"))
                .withColumn("_lines", lines)
                .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
                .drop("_lines"))
    return _with_repeated_words(measured)


def _buckets(words: Column) -> Column:
    single = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    pairs = _neighbours(words, lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)).cast("int"))
    return F.concat(single, pairs)


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of every bucket, trusted documents against all, each count plus one."""
    trusted = trusted.select("doc_id", F.lit(1).alias("_trusted")).where("doc_id IS NOT NULL").distinct()
    if trusted.count() <= BROADCAST_IDS:
        trusted = F.broadcast(trusted)
    grams = (docs.select("doc_id", "text").join(trusted, "doc_id", "left")
             .withColumn("_words", words_of(F.col("text")))
             .select("_trusted", F.explode(_buckets(F.col("_words"))).alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.count("_trusted").alias("t"), F.count("*").alias("c"))
    target, corpus = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counts.collect():  # at most one row a bucket
        target[row["bucket"]] += row["t"]
        corpus[row["bucket"]] += row["c"]
    all_target, all_corpus = sum(target), sum(corpus)
    return [log(t / all_target) - log(c / all_corpus) for t, c in zip(target, corpus)]


def judge_texts(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """All columns of ``docs``, the measures, base_failed, ratio and kept.

    Trusted text is given by its doc_ids; without any, every ratio is close to 0
    and only the plain rules decide. A text without words has ratio 0.
    """
    ratios = F.split(F.lit(",".join(f"{r:.6f}" for r in bucket_ratios(docs, trusted))), ",").cast("array<double>")
    measured = text_measures(docs).withColumn("_buckets", _buckets(F.col("_words")))
    total = F.aggregate("_buckets", F.lit(0.0), lambda a, b: a + F.get(ratios, b))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("ratio", F.when(F.col("n_words") == 0, F.lit(0.0)).otherwise(total / F.size("_buckets")))
            .withColumn("kept", ~failed & (F.col("ratio") >= least_ratio))
            .drop("_words", "_buckets"))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all ``documents`` against those labelled as good."""
    trusted = read_labels(spark, base_dir).where("quality = 1")
    return judge_texts(read_documents(spark, base_dir).select("doc_id", "text"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")
