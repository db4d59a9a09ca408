"""Personal data: fixed patterns, and contexts learned from what they find.

The fixed patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
These are the seeds: the two words before them are candidate contexts, and so is the last
word alone where it is a label, such as ``email:`` or ``tel=``. Contexts and the identifiers
seen in them form a graph, whose sides score each other in turn: a context is as good as
the identifiers it introduces, an identifier as good as its best context. What stands in a
context of high confidence is personal data too, in forms no pattern knows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.joins import one_row_per_id
from lakeworks.session import materialize, read_named

KINDS = ("email", "ip", "card", "phone")
#: Patterns whose repeats never give characters back, so that their time is linear in the
#: text. A match starts where its run of characters does, or where the last match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What every text with a valid match has somewhere. It is found far sooner than the match itself.
HINTS = {
    "email": r"@[A-Za-z0-9-]++\.",
    "ip": r"\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?+[0-9]){15}",
    "phone": r"\+[0-9]",
}
#: Any word with a digit or an at sign may be an identifier. A match goes from the end of the last one to the end of that word.
UP_TO_CANDIDATE = r"\G[^0-9@]*+[0-9@]\S*+"
LAST_WORD = r"(?s)^(?:.*\s)?(\S++)"
#: A name with a colon or equals sign at the end of the text before an identifier.
LABEL = r"(\p{L}[\p{L}0-9_-]*+[:=])\s*$"
#: The part of a candidate word up to its first and last label that is joined to a value, as in ``email=user@host``.
JOINED_LABELS = (r"^[^\s@]*?[:=](?=[\p{L}0-9+@])", r"^[^\s@]*[:=](?=[\p{L}0-9+@])")
CONTEXT_CHARS = 60
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.8
PASSES = 3


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check of card numbers: every second one from the right counts double."""
    values = F.transform(
        F.sequence(F.lit(0), F.length(digits) - 1),
        lambda i: F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2),
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _valid(kind: str) -> Column:
    found = F.col("found")
    if kind == "ip":
        part = lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255)
        return F.forall(F.split(found, r"\."), part)
    size = F.length(_digits(found))
    if kind == "card":
        return F.when(size.between(16, 19), _luhn(_digits(found))).otherwise(False)
    return size.between(8, 15) if kind == "phone" else F.lit(True)


def _placed(parts: DataFrame) -> DataFrame:
    """``doc_id, kind, start, end, found, before`` of every match, in code points of the text.

    ``parts`` has the matches of each text in the order ``nth``, with ``size`` and end
    ``before`` of the stretch since the last one, so running sums of the lengths give the
    places. A match that is itself a label, such as ``tel2:``, belongs to the text before
    the next one.
    """
    in_order = Window.partitionBy("doc_id", "kind").orderBy("nth")
    last = F.lag("found", 1, "").over(in_order)
    end = F.sum(F.col("size") + F.char_length("found")).over(in_order)
    placed = parts.select("doc_id", "kind", end.alias("end"), "found", "before", last.alias("last"))
    return placed.select(
        "doc_id",
        "kind",
        (F.col("end") - F.char_length("found")).alias("start"),
        "end",
        "found",
        F.concat(F.when(F.right("last", F.lit(1)).isin(":", "="), F.col("last")).otherwise(""), "before").alias("before"),
    )


def fixed_identifiers(docs: DataFrame) -> DataFrame:
    """What the fixed patterns find: leftmost matches that do not overlap, per kind, less those that fail its check.

    One pass over the texts tells which kinds each may hold; only these are searched for.
    """
    kinds = [F.when(F.col("text").rlike(HINTS[k]), F.struct(F.lit(k).alias("kind"), F.lit(PATTERNS[k]).alias("pattern"))) for k in KINDS]
    likely = docs.select("doc_id", "text", F.explode(F.array_compact(F.array(*kinds))).alias("of"))
    gaps = F.transform(
        F.split("text", F.col("of.pattern"), -1),
        lambda gap: F.struct(F.char_length(gap).alias("size"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before")),
    )
    # A text is the stretches between its matches and the matches in turn, and ends with a stretch.
    both = likely.select("doc_id", "of.kind", gaps.alias("gap"), F.regexp_extract_all("text", F.col("of.pattern"), F.lit(0)).alias("found"))
    parts = both.select("doc_id", "kind", F.posexplode(F.arrays_zip("gap", "found")).alias("nth", "part"))
    parts = parts.select("doc_id", "kind", "nth", "part.gap.size", "part.gap.before", "part.found").filter(F.col("found").isNotNull())
    valid = reduce(lambda other, kind: F.when(F.col("kind") == kind, _valid(kind)).otherwise(other), KINDS, F.lit(False))
    return _placed(parts).filter(valid)


def _candidates(docs: DataFrame) -> DataFrame:
    """Every word that may be an identifier, placed like these, of kind ``''``."""
    parts = docs.select("doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(UP_TO_CANDIDATE), F.lit(0))).alias("nth", "part"))
    parts = parts.withColumn("found", F.regexp_extract("part", LAST_WORD, 1))
    size = F.char_length("part") - F.char_length("found")
    before = F.right(F.left("part", size), F.lit(CONTEXT_CHARS))
    return _placed(parts.select("doc_id", F.lit("").alias("kind"), "nth", size.alias("size"), before.alias("before"), "found"))


def _with_contexts(found: DataFrame) -> DataFrame:
    """One row per ``context``, lower-cased, digits as 0: the two words before, and the last one if it is a label."""
    texts = F.array(*[F.regexp_extract(F.lower("before"), words, 1) for words in (r"(\S+\s+\S+)\s*$", LABEL)])
    plain = F.transform(texts, lambda words: F.regexp_replace(F.regexp_replace(words, "[0-9]", "0"), r"\s+", " "))
    return found.withColumn("context", F.explode(F.filter(plain, lambda words: words != ""))).drop("before")


def _unknown(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Candidate words that overlap no known identifier, without punctuation at their ends.

    A word that begins with labels comes whole, and as the value after the first and the last of them.
    """
    labels = F.array_distinct(F.array(F.lit(""), *[F.regexp_extract("found", label, 0) for label in JOINED_LABELS]))
    words = _candidates(docs).withColumn("label", F.explode(labels))
    value = F.substring("found", F.char_length("label") + 1, F.char_length("found"))
    core = F.regexp_extract(value, r"[\p{L}0-9+@](?:.*[\p{L}0-9])?", 0)
    start = F.col("start") + F.char_length("label") + F.char_length(F.regexp_extract(value, r"^[^\p{L}0-9+@]*", 0))
    words = words.select(
        "doc_id", "kind", start.alias("start"), (start + F.char_length(core)).alias("end"), core.alias("found"),
        F.concat("before", "label").alias("before"),
    )
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    is_known = F.col("kind") != ""
    last_end = F.max(F.when(is_known, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.first(F.when(is_known, F.col("start")), ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    placed = words.unionByName(known).withColumns({"last_end": last_end, "next_start": next_start})
    free = (F.coalesce("last_end", F.lit(0)) <= F.col("start")) & (F.coalesce("next_start", F.col("end")) >= F.col("end"))
    return placed.filter(~is_known & free & (F.col("found") != "")).drop("last_end", "next_start")


def _trusted_contexts(seeds: DataFrame, others: DataFrame) -> DataFrame:
    """``context, kind`` of the contexts that introduce identifiers of one kind with high confidence."""
    uses = seeds.select("context", "kind", "found").unionByName(others.select("context", "kind", "found"))
    edges = uses.groupBy("context", "kind", "found").agg(F.count(F.lit(1)).alias("n"))
    enough = (
        edges.filter(F.col("kind") != "").groupBy("context", "kind").agg(F.count(F.lit(1)).alias("seeds"))
        .filter(F.col("seeds") >= MIN_SEEDS).select("context", F.col("kind").alias("as_kind"))
    )
    # Only contexts with enough different seeds can be trusted; the rest of the graph is left out.
    graph = materialize(edges.join(enough, "context").withColumn("seed", (F.col("kind") == F.col("as_kind")).cast("double")))
    score = graph.select("context", "as_kind", "found", "n", "seed", F.col("seed").alias("score"))
    for _ in range(PASSES):
        contexts = score.groupBy("context", "as_kind").agg((F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("confidence"))
        best = score.join(contexts, ["context", "as_kind"]).groupBy("found", "as_kind").agg(F.max("confidence").alias("best"))
        score = graph.join(best, ["found", "as_kind"]).select(
            "context", "as_kind", "found", "n", "seed", F.greatest("seed", "best").alias("score")
        )
        score = materialize(score)
    contexts = score.groupBy("context", "as_kind").agg((F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("confidence"))
    return contexts.filter(F.col("confidence") >= MIN_CONFIDENCE).select("context", F.col("as_kind").alias("new_kind"))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id, kind, start, end, found, learned``: personal data of every text, places in code points.

    Rows with ``learned`` false come from the fixed patterns, the others from learned
    contexts; these never overlap the former. Null texts have none. Rows with a null id
    are left out. An id stands for one document: of several rows with the same id the one
    with the longest text is searched.
    """
    texts = one_row_per_id(docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text"))
    known = materialize(fixed_identifiers(texts))
    others = materialize(_with_contexts(_unknown(texts, known)))
    contexts = _trusted_contexts(_with_contexts(known), others)
    # Of a word found both whole and without its label, the whole word counts.
    learned = (
        others.join(contexts, "context").groupBy("doc_id", F.col("new_kind").alias("kind"), "end")
        .agg(F.min(F.struct("start", "found")).alias("first"))
        .select("doc_id", "kind", "first.start", "end", "first.found")
    )
    return known.drop("before").withColumn("learned", F.lit(False)).unionByName(learned.withColumn("learned", F.lit(True)))


def _listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` in the order of KINDS and then of start."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document of the table ``documents``."""
    docs = read_named(spark, root, "documents").select("doc_id", "text")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", "end", "kind")
    fixed = ~F.col("learned")
    by_document = find_identifiers(docs).groupBy(F.col("doc_id").alias("id")).agg(
        *[F.count_if(fixed & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS],
        _listed(F.collect_list(F.when(fixed, span))).alias("base"),
        _listed(F.collect_list(span)).alias("spans"),
    )
    joined = docs.select("doc_id").join(by_document, F.col("doc_id") == F.col("id"), "left")
    return joined.select(
        "doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0).cast("long")).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
