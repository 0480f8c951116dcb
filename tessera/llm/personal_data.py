"""Personal identifiers in texts: by pattern, and by the company they keep.

Regular expressions find e-mail addresses, IP addresses, card and phone numbers.
These seeds teach the words that introduce an identifier ("call me on").  Spark
scores the graph of such contexts and the identifiers behind them: contexts by
how many of their identifiers are known, identifiers by their contexts, round by
round.  A reliable context then gives away identifiers that no expression
matches, such as a phone number without its country code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import SPACES, read_documents, whole_row
from tessera.session import ensure_checkpoint_dir

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Possessive forms of the plain expressions: they match the same and never backtrack over a long text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Java looks single characters up in a table; with ``\s`` among them the class is several times slower.
_PLAIN = f"[^{SPACES}0-9@]"
#: Neighbouring tokens with a digit or an at sign: what could be an identifier.
CANDIDATE = rf"(?<!\S){_PLAIN}*+[0-9@]\S*+(?:[ ]{_PLAIN}*+[0-9@]\S*+)*+"
HIT = "struct<start:int,end:int,value:string,before:string>"
ROUNDS = 3
MAX_BROADCAST_CONTEXTS = 200_000


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.char_length(digits)
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": n.between(14, 19) & F.call_function("luhn_check", digits), "phone": n.between(10, 15)}[kind]


def _hits(pieces: Column) -> Column:
    """Place, value and preceding text of each match, from the texts between and of the matches."""
    def place(state: Column, i: Column) -> Column:
        before, value = F.get(pieces["between"], i), F.get(pieces["values"], i)
        start = state["at"] + F.char_length(before)
        end = start + F.char_length(value)
        hit = F.struct(start.alias("start"), end.alias("end"), value.alias("value"), F.right(before, F.lit(80)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["hits"], F.array(hit)).alias("hits"))

    none = F.array().cast(f"array<{HIT}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("hits"))
    found = F.aggregate(F.sequence(F.lit(0), F.size(pieces["values"]) - 1), start, place, lambda state: state["hits"])
    return F.when(pieces.isNotNull(), found).otherwise(none)


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``row``, ``base`` and ``candidates`` of every row of ``docs``.

    ``base`` holds ``(start, kind, end)`` of every valid match, where ``kind`` is
    a place in ``KINDS`` and places count code points.  ``candidates`` holds
    every possible identifier with the two words before it (``context``).
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(whole_row(docs))
    expressions = PATTERNS | {"candidate": CANDIDATE}
    # An address needs an at sign, and looking for one is much cheaper than the expression.
    possible = {"email": text.contains("@")}
    cut = rows.select("row", *[F.when(possible.get(name, F.lit(True)) & text.rlike(p), F.struct(
        F.split(text, p, -1).alias("between"), F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("values"))).alias(name)
        for name, p in expressions.items()])
    placed = cut.select("row", *[_hits(F.col(name)).alias(name) for name in expressions])

    def spans(k: int, kind: str) -> Column:
        return F.transform(F.filter(kind, lambda h: _is_valid(kind, h["value"])),
                           lambda h: F.struct(h["start"].alias("start"), F.lit(k).alias("kind"), h["end"].alias("end")))

    context = r"(\S+\s+\S+)\s+$"
    candidates = F.transform("candidate", lambda h: F.struct(
        h["start"].alias("start"), h["end"].alias("end"), h["value"].alias("value"),
        F.lower(F.regexp_extract(h["before"], context, 1)).alias("context")))
    return placed.select("row", F.array_sort(F.concat(*[spans(k, kind) for k, kind in enumerate(KINDS)])).alias("base"),
                         candidates.alias("candidates"))


def reliable_contexts(candidate: DataFrame, min_seeds: int, min_score: float) -> DataFrame:
    """``context`` and ``kind`` of the contexts that announce identifiers of one kind.

    ``candidate`` has ``context``, ``value`` and ``kind`` (null where no
    expression matched).  A context's score is the mean score of the distinct
    values behind it, a seed counting 1; a new value's score is the mean of its
    contexts'.  Only contexts with ``min_seeds`` distinct seeds take part.
    """
    edge = candidate.where("context != ''").groupBy("context", "value").agg(F.max("kind").alias("kind"))
    seeds = (edge.where("kind IS NOT NULL").groupBy("context", "kind").agg(F.count(F.lit(1)).alias("seeds"))
             .where(F.col("seeds") >= min_seeds).groupBy("context").agg(F.max_by("kind", "seeds").alias("for_kind")))
    graph = (edge.join(seeds, "context").select(
        "context", "value", "for_kind", F.when(F.col("kind").isNotNull(), (F.col("kind") == F.col("for_kind")).cast("double"))
        .alias("seed"))).checkpoint()
    value = graph.select("value", "for_kind", F.lit(0.0).alias("score")).distinct()
    for _ in range(ROUNDS):
        known = graph.join(value, ["value", "for_kind"]).withColumn("score", F.coalesce("seed", "score"))
        scored = known.groupBy("context", "for_kind").agg(F.avg("score").alias("context_score"))
        value = (graph.join(scored, ["context", "for_kind"]).groupBy("value", "for_kind")
                 .agg(F.avg("context_score").alias("score"))).checkpoint()
    return scored.where(F.col("context_score") >= min_score).select("context", F.col("for_kind").alias("kind"))


def identifiers(docs: DataFrame, min_seeds: int = 5, min_score: float = 0.7) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row; ``spans`` adds what reliable contexts give away.

    A context must also announce an identifier more often than not, wherever its
    words occur, so common phrases give nothing away.  Null texts have no spans.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    narrow = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    found = find_identifiers(narrow).select("row.doc_id", "row.version", "base", "candidates").checkpoint()
    candidate = found.select("doc_id", "version", "base", F.explode("candidates").alias("c")).select(
        "doc_id", "version", "c.*",
        F.get(F.filter("base", lambda s: (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start"))), F.lit(0))["kind"].alias("kind"))
    reliable = reliable_contexts(candidate, min_seeds, min_score).checkpoint()
    new = candidate.limit(0)
    if n_reliable := reliable.count():
        words = F.split(F.lower("text"), r"\s+")
        pairs = docs.select(words.alias("w")).select(F.explode_outer(
            F.transform("w", lambda w, i: F.concat_ws(" ", w, F.get("w", i + 1)))).alias("context"))
        plain = F.regexp_replace("context", r"\s+", " ")
        wanted = reliable.select(plain.alias("context")).distinct()
        if n_reliable <= MAX_BROADCAST_CONTEXTS:
            wanted = F.broadcast(wanted)
        common = pairs.join(wanted, "context").groupBy("context").agg(F.count(F.lit(1)).alias("n"))
        used = candidate.groupBy(plain.alias("plain")).agg(F.count(F.lit(1)).alias("used"))
        telling = (reliable.withColumn("plain", plain).join(used, "plain").join(common.withColumnRenamed("context", "plain"), "plain")
                   .where(F.col("used") > F.col("n") / 2).select("context", F.col("kind").alias("new_kind")))
        new = candidate.where("kind IS NULL").join(telling, "context").withColumn("kind", F.col("new_kind"))
    added = (new.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
             .withColumnsRenamed({"doc_id": "new_id", "version": "new_version"}))
    same = F.col("doc_id").eqNullSafe(F.col("new_id")) & F.col("version").eqNullSafe(F.col("new_version"))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return found.join(added, same, "left").select("doc_id", "base", spans.alias("spans"))


def _written(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def identifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: identifiers of each kind, and where they are."""
    found = identifiers(read_documents(spark, data_dir))

    def count(k: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")

    return found.select("doc_id", *map(count, range(len(KINDS))),
                        F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
