"""Readable quality rules, learned from labelled documents.

Every text is measured once: its length, symbols, capitals, repeated words and
lines.  Sequential covering then writes an ordered list of rules over these
measures.  Each rule is a conjunction of thresholds, grown condition by condition
on two thirds of the labelled documents and pruned on the rest; the documents it
covers leave, and the next rule is learned from those that remain.  The result is
one SQL expression that can be read, reviewed and applied anywhere.

Labelled documents are counted by Spark, in as many cells as there are different
combinations of measures; only counts per threshold reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import SPACES, read_documents
from tessera.session import ensure_checkpoint_dir
from tessera.sources.files import read_landed

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
THRESHOLDS = 24  # candidates per measure, at quantiles of the labelled documents
MAX_RULES, MAX_CONDITIONS = 12, 4
MIN_COVERED = 3  # documents of the growing part
#: Measures that rules may use, each independent of the length of a text.
MEASURES = {
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "capitals_per_character": "try_divide(n_capitals, word_chars)",
    "digits_per_character": "try_divide(n_digits, word_chars)",
    "marks_per_word": "try_divide(n_marks, n_words)",
    "echoes_per_word": "try_divide(n_echoes, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "words_per_line": "try_divide(n_words, n_lines)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every row's whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words in
    windows of three that the text holds at least twice), and the counts that the
    rules' measures need.  A null text counts as empty.  Windows are compared by
    64-bit hashes.
    """
    def without(text: str | Column, characters: str) -> Column:
        return F.char_length(F.translate(text, characters, ""))

    def count(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)).cast("long")

    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(SPACES))
    words = text.select(
        "*", F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"))
    counted = words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), without("text", SPACES).cast("long").alias("word_chars"),
        (F.char_length("text") - without("text", SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        count(r"\p{Lu}").alias("n_capitals"), count(r"\p{N}").alias("n_digits"), count(r"[!?;:,.]").alias("n_marks"),
        count(r"(?<!\S)(\S++)\s++(?=\1(?!\S))").alias("n_echoes"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = counted.withColumn("windows", F.when(F.col("n_words") >= 3, F.transform(
        F.arrays_zip(F.slice("hashes", 1, F.size("hashes") - 2).alias("a"), F.slice("hashes", 2, F.size("hashes") - 2).alias("b"),
                     F.slice("hashes", 3, F.size("hashes") - 2).alias("c")),
        lambda w: F.xxhash64(w["a"], w["b"], w["c"]))).otherwise(F.array().cast("array<bigint>"))).drop("hashes")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = windows.withColumn("placed", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))).drop("windows")
    # Sorted by hash, a repeated window stands next to its like.
    marked = placed.withColumn("keys", F.transform("placed", lambda p: p["w"])).withColumn("places", F.sort_array(F.filter(F.transform(
        "placed", lambda p, i: F.when((F.get("keys", i - 1) == p["w"]) | (F.get("keys", i + 1) == p["w"]), p["i"])),
        lambda place: place.isNotNull())))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate("places", start, lambda s, p: F.struct(
        (p + 3).alias("end"), (s["n"] + p + 3 - F.greatest(p, s["end"])).alias("n")), lambda s: s["n"])
    return marked.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("placed", "keys", "places")


@dataclass
class RuleList:
    """Ordered rules: the first whose conditions all hold decides, else ``default``."""

    rules: list[tuple[list[str], int]] = field(default_factory=list)
    default: int = 1

    def sql(self) -> str:
        """The rules as one SQL expression over the statistics of a text; it gives 1 for good and 0 for bad."""
        cases = "".join(f" WHEN {' AND '.join(conditions)} THEN {label}" for conditions, label in self.rules)
        return f"CASE{cases} ELSE {self.default} END" if cases else str(self.default)


def _cells(labelled: DataFrame, thresholds: list[list[float]]) -> DataFrame:
    """Labelled documents counted by label, part, and the number of thresholds that each measure exceeds."""
    def level(measure: str, cuts: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: F.col(measure) > cut)) if cuts else F.lit(0)

    levels = map(level, MEASURES, thresholds)
    pruning = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    return (labelled.select("label", pruning.alias("pruning"), F.array(*levels).alias("levels"))
            .groupBy("label", "pruning", "levels").agg(F.count(F.lit(1)).alias("n")))


def _holds(condition: tuple[int, int, bool]) -> Column:
    """Whether measure ``m`` exceeds its threshold ``t``, or does not."""
    m, t, above = condition
    level = F.get("levels", F.lit(m))
    return level > t if above else level <= t


def _all(conditions: list[tuple[int, int, bool]]) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & _holds(condition)
    return out


def _grow(cells: DataFrame, target: int) -> list[tuple[int, int, bool]]:
    """Add the condition that gains most information about ``target`` until none does."""
    rule: list[tuple[int, int, bool]] = []
    while len(rule) < MAX_CONDITIONS:
        level = cells.where(_all(rule)).select("n", (F.col("label") == target).alias("hit"), F.posexplode("levels").alias("m", "level"))
        counts: dict[int, dict[int, list[int]]] = {}
        for r in level.groupBy("m", "level", "hit").agg(F.sum("n").alias("n")).collect():
            counts.setdefault(r.m, {}).setdefault(r.level, [0, 0])[r.hit] += r.n
        if not counts:
            return rule
        misses, hits = (sum(c[k] for c in counts[0].values()) for k in (0, 1))
        if not misses or not hits:
            return rule
        best, chosen = 1e-9, None
        for m, levels in sorted(counts.items()):
            below = [0, 0]
            for t in sorted(levels)[:-1]:
                below = [below[k] + levels[t][k] for k in (0, 1)]
                for above, (n, p) in ((True, (misses - below[0], hits - below[1])), (False, below)):
                    gain = p * (log2(p / (p + n)) - log2(hits / (hits + misses))) if p else 0
                    if p + n >= MIN_COVERED and gain > best:
                        best, chosen = gain, (m, t, above)
        if chosen is None:
            return rule
        rule.append(chosen)
    return rule


def _prune(cells: DataFrame, rule: list[tuple[int, int, bool]], target: int) -> list[tuple[int, int, bool]]:
    """The beginning of ``rule`` that tells ``target`` best from the rest, none if it is mostly wrong."""
    worth = F.when(F.col("label") == target, F.col("n")).otherwise(-F.col("n"))
    sums = cells.agg(*[F.sum(F.when(_all(rule[:k]), x)).alias(f"{name}{k}") for k in range(1, len(rule) + 1)
                       for name, x in (("won", worth), ("n", F.col("n")))]).first()
    scores = [(sums[f"won{k}"] / sums[f"n{k}"] if sums[f"n{k}"] else -1.0, -k) for k in range(1, len(rule) + 1)]
    score, k = max(scores, default=(-1.0, 0))
    return rule[:-k] if score > 0 else []


def learn_rules(labelled: DataFrame) -> RuleList:
    """Rules that tell ``label`` 1 from 0, learned from rows of ``doc_id``, ``label`` and ``MEASURES``.

    Each rule is for the label that is rarer among the documents that are left.
    Null measures (texts without words) exceed no threshold.  Without labelled
    rows the list is empty and finds every text good.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    steps = [(i + 0.5) / THRESHOLDS for i in range(THRESHOLDS)]
    cuts = labelled.agg(*[F.percentile_approx(m, steps, 10_000).alias(m) for m in MEASURES]).first()
    thresholds = [sorted(set(cuts[m] or [])) for m in MEASURES]
    cells = _cells(labelled, thresholds).checkpoint()
    names, found = list(MEASURES), RuleList()
    while len(found.rules) < MAX_RULES:
        left = {r.label: r.n for r in cells.groupBy("label").agg(F.sum("n").alias("n")).collect()}
        if left:
            found.default = max(left, key=lambda label: (left[label], label))
        if len(left) < 2:
            break
        target = 1 - found.default
        rule = _prune(cells.where("pruning"), _grow(cells.where("NOT pruning"), target), target)
        if not rule:
            break
        written = [f"{names[m]} > {thresholds[m][t]!r}D" if above else f"NOT coalesce({names[m]} > {thresholds[m][t]!r}D, false)"
                   for m, t, above in rule]
        found.rules.append((written, target))
        cells = cells.where(~_all(rule))
    return found


def judge(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, RuleList]:
    """The statistics of every row of ``docs`` with ``base_failed`` and ``kept``, and the rules that decided.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); of several labels for
    one id the largest counts.  Texts of fewer than ``MIN_WORDS`` words, and those of
    which more than half repeats itself, fail without being judged by the rules.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = text_statistics(docs).checkpoint().withColumns({name: F.expr(measure) for name, measure in MEASURES.items()})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
             .groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").cast("int").alias("label")))
    rules = learn_rules(measured.where(~F.col("base_failed")).join(known, F.col("doc_id") == F.col("id")).select("doc_id", "label", *MEASURES))
    return measured.withColumn("kept", ~F.col("base_failed") & (F.expr(rules.sql()) == 1)), rules


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed document: its statistics and whether the learned rules keep it."""
    judged, _ = judge(read_documents(spark, data_dir), read_landed(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
