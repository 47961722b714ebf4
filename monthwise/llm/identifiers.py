"""Personal identifiers: fixed forms, and others found by the contexts they share.

E-mail addresses, IP addresses, card numbers and phone numbers of fixed forms
are the seeds. Every other word with a digit or an @, and every number written in
several groups, is a candidate. Seeds and candidates are instances; the nearest
word before or after one and its shape make a lexical pattern. A pattern is
trusted as far as the instances it brings are known identifiers of one kind, an
instance as far as its patterns are trusted. A few rounds over the graph of
patterns and instances settle the scores. Candidates that equal a seed or reach
``LEAST_TRUST`` become identifiers too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.documents import lineage_cut, read_documents

KINDS = ("email", "ip", "card", "phone")

# Possessive loops keep the search linear; the look-behinds start it where a run
# of fitting characters begins, or at the end of the match before.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
          r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: The candidates of the contextual search: words with a digit or an @, and numbers in groups.
_CODE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
_GROUPS = r"(?<![0-9])\(?[0-9]++(?:\)?[\x20.-]?\(?[0-9]++)++"

#: Digits that a phone number keeps at least when written without its first groups.
LOCAL_DIGITS = 7
#: Characters searched for the nearest word on each side.
CONTEXT = 64
ROUNDS = 3
#: Trust an instance needs, and known instances a pattern needs to be trusted at all.
LEAST_TRUST, LEAST_SEEDS = 0.9, 3

_SPANS = "array<struct<start:int,kind:int,end:int>>"
_MATCHES = "array<struct<start:int,end:int,hit:string,before:string,after:string>>"
_INSTANCES = "array<struct<start:int,end:int,instance:string,before:string,after:string,seed:int>>"
_STATE = f"struct<at:int,out:{_MATCHES}>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _with_matches(docs: DataFrame, name: str, pattern: str, possible: Column) -> DataFrame:
    """Add the matches of a pattern with their places in code points and the text around each.

    The text is split at the matches; the lengths of the parts give the places.
    """
    parts, hits = f"_{name}_parts", f"_{name}_hits"
    docs = (docs.withColumn(hits, F.when(possible, F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))))
            .withColumn(parts, F.when(F.size(hits) > 0, F.split("_text", pattern, -1))))

    def step(state: Column, i: Column) -> Column:
        start = state["at"] + F.char_length(F.get(parts, i))
        end = start + F.char_length(F.get(hits, i))
        found = F.struct(start.alias("start"), end.alias("end"), F.get(hits, i).alias("hit"),
                         F.right(F.get(parts, i), F.lit(CONTEXT)).alias("before"),
                         F.left(F.get(parts, i + 1), F.lit(CONTEXT)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(found)).alias("out")).cast(_STATE)

    numbers = F.when(F.size(hits) > 0, F.sequence(F.lit(0), F.size(hits) - 1))
    found = F.aggregate(numbers, F.struct(F.lit(0).alias("at"), F.array().alias("out")).cast(_STATE), step, lambda s: s["out"])
    return docs.withColumn(name, F.coalesce(found, F.array().cast(_MATCHES))).drop(parts, hits)


def _instance(x: Column, text: Column, seed: Column, start: Column | None = None) -> Column:
    start = x["start"] if start is None else start
    return F.struct(start.alias("start"), (start + F.char_length(text)).alias("end"), text.alias("instance"),
                    x["before"].alias("before"), x["after"].alias("after"), seed.alias("seed"))


def _fixed_forms(docs: DataFrame) -> DataFrame:
    """Add _base, the spans of the fixed forms in order, and _instances, these and all candidates beside them."""
    has_digit = F.col("_text").rlike("[0-9]")
    docs = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_digit", has_digit)
    has_at = F.contains("_text", F.lit("@"))
    docs = _with_matches(docs, "_email", _EMAIL, has_at)
    for name, pattern in (("_ip", _IP), ("_card", _CARD), ("_groups", _GROUPS)):
        docs = _with_matches(docs, name, pattern, F.col("_digit"))
    docs = _with_matches(docs, "_code", _CODE, F.col("_digit") | has_at)
    docs = _with_matches(docs, "_phone", _PHONE, F.contains("_text", F.lit("+")))
    valid = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: x["hit"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": lambda x: F.length(_digits(x["hit"])).between(12, 19) & F.call_function("luhn_check", _digits(x["hit"])),
        "phone": lambda x: F.length(_digits(x["hit"])).between(9, 15),
    }
    for kind in KINDS:
        docs = docs.withColumn(f"_{kind}", F.filter(f"_{kind}", valid[kind]))

    def spans_of(number: int, kind: str) -> Column:
        return F.transform(f"_{kind}", lambda x: F.struct(
            x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end")))

    def seeds_of(number: int, kind: str) -> Column:
        return F.transform(f"_{kind}", lambda x: _instance(x, x["hit"], F.lit(number))).cast(_INSTANCES)

    def local_numbers(x: Column) -> Column:
        """The phone number without its first groups, as it is written near its place."""
        groups = F.split(x["hit"], " +")
        tails = F.transform(F.sequence(F.lit(2), F.greatest(F.size(groups), F.lit(2))), lambda i: F.array_join(
            F.slice(groups, i, F.size(groups)), " "))
        fits = F.filter(tails, lambda t: (F.length(_digits(t)) >= LOCAL_DIGITS) & t.rlike("[0-9][^0-9]+[0-9]"))
        return F.transform(fits, lambda t: _instance(x, t, F.lit(KINDS.index("phone")))).cast(_INSTANCES)

    def core(x: Column) -> Column:
        """The word without the punctuation around it."""
        skipped = F.char_length(F.regexp_extract(x["hit"], r"^([^A-Za-z0-9+]*+)", 1))
        text = F.regexp_replace(x["hit"], r"^[^A-Za-z0-9+]++|(?<![^A-Za-z0-9])[^A-Za-z0-9]++$", "")
        return _instance(x, text, F.lit(None).cast("int"), x["start"] + skipped)

    spans = [spans_of(number, kind) for number, kind in enumerate(KINDS)]
    docs = docs.withColumn("_base", F.sort_array(F.concat(*spans)).cast(_SPANS))
    several = F.filter("_groups", lambda x: F.contains(x["hit"], F.lit(" ")) & (F.length(_digits(x["hit"])) <= 19))
    candidates = F.concat(F.transform("_code", core).cast(_INSTANCES), F.transform(
        several, lambda x: _instance(x, x["hit"], F.lit(None).cast("int"))).cast(_INSTANCES))
    beside = F.filter(candidates, lambda c: ~F.exists("_base", lambda b: (b["start"] < c["end"]) & (b["end"] > c["start"])))
    seeds = [seeds_of(number, kind) for number, kind in enumerate(KINDS)]
    return (docs.withColumn("_instances", F.concat(*seeds, F.flatten(F.transform("_phone", local_numbers)), beside))
            .drop("_email", "_ip", "_card", "_code", "_groups", "_phone", "_digit"))


def _candidates(scanned: DataFrame) -> DataFrame:
    """One row per instance in a text: place, instance, its patterns and the kind if it is a seed.

    Candidates of a shape that no seed has are left out: no pattern can bring them.
    """
    text = F.col("i.instance")
    shape = (F.when(F.contains(text, F.lit("@")), "@").when(text.rlike(r"^[0-9]++(?:\.[0-9]++){3}$"), "9.9.9.9")
             .otherwise(F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), "[A-Za-z]+", "a")))
    before = F.lower(F.regexp_extract("i.before", r"(?<!\p{L})(\p{L}++)\P{L}*+$", 1))
    after = F.lower(F.regexp_extract("i.after", r"^\P{L}*+(\p{L}++)", 1))
    rows = (scanned.select("doc_id", "_key", F.explode("_instances").alias("i"))
            .select("doc_id", "_key", "i.start", "i.end", "i.instance", "i.seed", shape.alias("shape"),
                    before.alias("before"), after.alias("after")))
    patterns = F.array(F.when(F.col("before") != "", F.concat_ws(" ", "before", F.lit("_"), "shape")),
                       F.when(F.col("after") != "", F.concat_ws(" ", F.lit("_"), "shape", "after")))
    shapes = rows.where("seed IS NOT NULL").select("shape").distinct()
    return rows.join(shapes, "shape", "left_semi").select(
        "doc_id", "_key", "start", "end", "instance", "seed", F.array_compact(patterns).alias("patterns"))


def trusted_instances(candidates: DataFrame) -> DataFrame:
    """Seeds and the instances that trusted patterns bring: instance, kind.

    Counts are combined before each shuffle, so common patterns stay small.
    """
    edges = candidates.select("instance", "seed", F.explode_outer("patterns").alias("pattern")).groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    edges = lineage_cut(candidates.sparkSession, edges, "pattern_edges")
    known = edges.where("seed IS NOT NULL").groupBy("instance").agg(F.max("seed").alias("kind")).withColumn("trust", F.lit(1.0))
    seeds = known.select("instance", F.lit(True).alias("is_seed"))
    for _ in range(ROUNDS):
        size = edges.groupBy("pattern").agg(F.count("*").alias("n"))
        support = (edges.join(known, "instance").groupBy("pattern", "kind")
                   .agg(F.sum("trust").alias("w"), F.count("*").alias("k")).where(F.col("k") >= LEAST_SEEDS))
        patterns = support.join(size, "pattern").select("pattern", "kind", (F.col("w") / (F.col("n") + 1)).alias("p"))
        # an instance is wrong only if all its patterns are
        brought = (edges.join(patterns, "pattern").groupBy("instance", "kind")
                   .agg((1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("p"), F.lit(1e-9)))))).alias("trust"))
                   .groupBy("instance").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"), F.max("trust").alias("trust")))
        found = brought.join(seeds, "instance", "left_anti").where(F.col("trust") >= LEAST_TRUST)
        known = lineage_cut(candidates.sparkSession, known.join(seeds, "instance", "left_semi").unionByName(found), "known_instances")
    return known.select("instance", "kind")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Spans of identifiers: doc_id, _key (hash of the text), base and spans.

    Each span is (start, kind, end) in code points, the end exclusive, kinds
    numbered as in ``KINDS``; ``base`` has the fixed forms only. Null texts count
    as empty. One row per input row.
    """
    scanned = lineage_cut(docs.sparkSession, _fixed_forms(docs.select("doc_id", "text"))
                          .select("doc_id", F.xxhash64("_text").alias("_key"), "_base", "_instances"), "fixed_forms")
    candidates = lineage_cut(docs.sparkSession, _candidates(scanned), "identifier_candidates")
    added = (candidates.where("seed IS NULL").join(trusted_instances(candidates), "instance")
             .select("doc_id", "_key", F.struct(
                 F.col("start"), F.col("kind"), F.col("end")).alias("span"))
             .groupBy(F.col("doc_id").alias("_id"), F.col("_key").alias("_hash"))
             .agg(F.collect_set("span").cast(_SPANS).alias("_added"))
             .withColumn("_added", F.filter("_added", lambda a: ~F.exists("_added", lambda b: (  # inside a longer one
                 b["start"] <= a["start"]) & (b["end"] >= a["end"]) & (b["end"] - b["start"] > a["end"] - a["start"])))))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_hash"))
    return scanned.join(added, same, "left").select(
        "doc_id", "_key", F.col("_base").alias("base"),
        F.sort_array(F.concat("_base", F.coalesce("_added", F.array().cast(_SPANS)))).alias("spans"))


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, with ``[EMAIL]``, ``[CARD]`` and so on in place of identifiers."""
    spans = (find_identifiers(docs).where(F.size("spans") > 0)
             .groupBy(F.col("doc_id").alias("_id"), "_key").agg(F.first("spans").alias("_spans")))
    # the row as one column, so that no name of it can clash with those here
    rows = docs.select(F.struct("*").alias("_row")).withColumn("_text_key", F.xxhash64(F.coalesce("_row.text", F.lit(""))))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    state = "struct<at:int,out:array<string>>"

    def step(done: Column, span: Column) -> Column:
        free = F.greatest(span["start"] - done["at"], F.lit(0))
        more = F.array(F.substring(F.col("_row.text"), done["at"] + 1, free), F.get(names, span["kind"]))
        return F.when(span["start"] < done["at"], F.struct(  # overlaps the span before: one mask for both
            F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out")).cast(state)).otherwise(
            F.struct(span["end"].alias("at"), F.concat(done["out"], more).alias("out")).cast(state))

    masked = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.array().alias("out")).cast(state), step,
                         lambda s: F.concat(F.array_join(s["out"], ""), F.substring(F.col("_row.text"), s["at"] + 1, F.lit(2**31 - 1))))
    return rows.join(spans, same, "left").select(*[
        F.when(F.col("_spans").isNull(), F.col("_row.text")).otherwise(masked).alias("text") if c == "text" else F.col(f"_row.`{c}`").alias(c)
        for c in docs.columns])


def _written(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers in all ``documents``."""
    found = find_identifiers(read_documents(spark, base_dir))
    kinds = F.col("base")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))
