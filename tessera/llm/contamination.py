"""Finding benchmark items inside documents.

Documents and items are cut into windows of 8 or 16 words, by the size of the
item, and each window gets a SimHash fingerprint of its word pairs.  A
fingerprint is looked up by each of its four parts, so every one within three
bits is found.  A hit fixes where the item would start in the document, and the
item-sized passage there is compared with the item by weighted shingles.

An item-sized passage that is similar enough always holds an unchanged window,
because each changed word costs five shingles.

In an item too short for that, one changed word already costs too much, so short
items are looked up as a whole at every word of a document.  Scripts that put no
spaces between words are cut into characters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import read_documents
from tessera.sources.files import read_landed

STRIDE = 4  # words between the windows of a document
SIZES = {8: 13, 16: 22}  # words of a window, and of the shortest items that use it
SHORTEST = min(SIZES.values())
RADIUS = 3
PARTS, PART_BITS = RADIUS + 1, 14
SHINGLE = 5
ONES = 0x01010101010101  # seven counters of eight bits in a long
MAX_BROADCAST_ROWS = 500_000
# Thai and Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = (r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}"
            r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}&&[\p{L}]]")


def words_of(text: Column) -> Column:
    """Lower-case words without punctuation; in scripts without spaces, each letter with its marks is a word."""
    text = F.coalesce(text, F.lit(""))
    spaced = (F.when(F.octet_length(text) == F.char_length(text), text)
              .otherwise(F.regexp_replace(text, rf"{UNSPACED}\p{{M}}*", " $0 ")))
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}\p{M}]+\p{M}*"), "")


def _steps(last: Column, step: int = 1) -> Column:
    """0, ``step``, ... up to ``last``; empty if that is negative."""
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _add(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def fingerprints(df: DataFrame, stride: int) -> DataFrame:
    """Adds ``windows`` to a table with ``words``: ``(size, at, print)`` every ``stride`` words.

    Each of a fingerprint's 56 bits is the majority of that bit in the hashes of
    the window's word pairs.  Eight longs count all bits at once: long k holds
    the counts of bits k, k + 8, k + 16 and so on.  Four words are counted
    together, and windows add up those counts.
    """
    paired = df.withColumn("pairs", F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1))))

    def count(at: Column) -> Column:
        pairs = [F.get("pairs", at + j) for j in range(STRIDE)]
        return F.array(*[_add([F.shiftrightunsigned(p, k).bitwiseAND(F.lit(ONES)) for p in pairs]) for k in range(8)])

    counted = paired.withColumn("counts", F.transform(_steps(F.size("words") - 1 - STRIDE, stride), count))

    def window(size: int) -> Column:
        def fingerprint(i: Column) -> Column:
            parts = [F.get("counts", i + j // stride) for j in range(0, size, STRIDE)]
            majority = [F.shiftrightunsigned(_add([F.get(p, F.lit(k)) for p in parts]) + F.lit(ONES * (127 - size // 2)), 7)
                        .bitwiseAND(F.lit(ONES)) for k in range(8)]
            return F.struct(F.lit(size).alias("size"), (i * stride).alias("at"),
                            _add([F.shiftleft(m, k) for k, m in enumerate(majority)]).alias("print"))

        return F.transform(_steps(F.size("counts") - 1 - (size - STRIDE) // stride), fingerprint)

    return counted.withColumn("windows", F.concat(*[window(s) for s in SIZES])).drop("pairs", "counts")


def _parts(fingerprint: Column, size: Column) -> Column:
    """The parts of a fingerprint, each with its number and the size of the window in front."""
    return F.array(*[F.shiftrightunsigned(fingerprint, i * PART_BITS).bitwiseAND(F.lit((1 << PART_BITS) - 1))
                     + (size * PARTS + i) * (1 << PART_BITS) for i in range(PARTS)])


def _shingles(words: Column) -> Column:
    return F.array_distinct(F.transform(_steps(F.size(words) - SHINGLE), lambda i: F.xxhash64(F.slice(words, i + 1, SHINGLE))))


def named_items(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``words`` and ``item``, a hash of the words, which is the same for all ids of one text."""
    named = benchmark.where("item_id IS NOT NULL").select("item_id", words_of(F.col("text")).alias("words"))
    return named.where(F.size("words") > 0).withColumn("item", F.xxhash64("words"))


def weighted_items(named: DataFrame) -> DataFrame:
    """``item``, ``words`` and ``weights``: each shingle with 1 / the number of different texts that hold it."""
    items = named.where(F.size("words") >= SHORTEST).select("item", "words").dropDuplicates(["item"])
    shingle = items.select("item", "words", F.explode(_shingles(F.col("words"))).alias("shingle"))
    share = shingle.groupBy("shingle").agg((1 / F.count(F.lit(1))).alias("weight"))
    return shingle.join(share, "shingle").groupBy("item", "words").agg(
        F.collect_list(F.struct("shingle", "weight")).alias("weights"))


def short_leaks(texts: DataFrame, named: DataFrame) -> DataFrame:
    """``doc_id`` and ``item`` of the items of fewer than ``SHORTEST`` words that ``texts`` hold word for word."""
    items = named.where(F.size("words") < SHORTEST).select("item", F.size("words").alias("length")).distinct()
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    if not lengths:
        return texts.limit(0).crossJoin(items).select("doc_id", "item")

    def passages(length: int) -> Column:
        return F.transform(_steps(F.size("words") - length), lambda i: F.xxhash64(F.slice("words", i + 1, length)))

    found = texts.select("doc_id", F.explode(F.array_distinct(F.concat(*map(passages, lengths)))).alias("item"))
    return found.join(items, "item").select("doc_id", "item")


def leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and the best ``similarity`` of every item found in a document.

    The similarity of an item and the passage in its place is the weight of the
    shingles both have over the weight of all; a shingle that only the passage
    has weighs as much as the item's own do on average.  Items of fewer than
    ``SHORTEST`` words are found only word for word, with similarity 1.  Null
    texts and null ids are ignored.
    """
    named = named_items(benchmark)
    items = weighted_items(named)
    size = F.expr(f"CASE {' '.join(f'WHEN size(words) >= {n} THEN {s}' for s, n in reversed(SIZES.items()))} END")
    index = (fingerprints(items.select("item", "words", "weights"), 1)
             .select("item", "weights", F.size("words").alias("length"), size.alias("wanted"), F.inline_outer("windows"))
             .where("size = wanted"))
    index = index.select("item", "length", "size", F.col("at").alias("offset"), F.col("print").alias("item_print"),
                         F.explode(_parts(F.col("print"), F.col("size"))).alias("part"))
    index = index.drop("size")
    small = index.count() <= MAX_BROADCAST_ROWS

    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("copy"))
    texts = known.select("doc_id", "copy", words_of(F.col("text")).alias("words"))
    # Windows are shuffled to a large index, so they leave their document's words behind.
    document = ["doc_id", "words"] if small else ["doc_id", "copy"]
    window = fingerprints(texts, STRIDE).select(*document, F.inline_outer("windows"))
    window = window.select(*document, "at", "print", F.explode(_parts(F.col("print"), F.col("size"))).alias("part"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    hits = window.join(F.broadcast(index) if small else index, "part").where(near).select(
        *document, "item", "length", start.alias("start"))
    if not small:
        places = hits.distinct().groupBy(*document).agg(F.collect_list(F.struct("item", "length", "start")).alias("places"))
        hits = (known.join(places, document).select("doc_id", words_of(F.col("text")).alias("words"), "places")
                .select("doc_id", "words", F.inline("places")))
    passages = hits.select("doc_id", "item", F.slice("words", F.col("start") + 1, F.col("length")).alias("passage")).distinct()

    compared = (passages.select("doc_id", "item", _shingles(F.col("passage")).alias("found"))
                .join(items.select("item", "weights"), "item"))
    shared = F.filter("weights", lambda s: F.array_contains("found", s["shingle"]))
    both, all_of_item = (F.aggregate(x, F.lit(0.0), lambda total, s: total + s["weight"]) for x in (shared, F.col("weights")))
    similarity = both / (all_of_item * (1 + (F.size("found") - F.size(shared)) / F.size("weights")))
    found = compared.select("doc_id", "item", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)
    return (found.union(short_leaks(texts, named).withColumn("similarity", F.lit(1.0)))
            .join(named.select("item", "item_id").distinct(), "item").groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a landed document, with its similarity."""
    return leaks(read_documents(spark, data_dir), read_landed(spark, data_dir, "benchmark"))
