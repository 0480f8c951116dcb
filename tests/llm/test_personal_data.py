import hashlib
import random
import re

from pyspark.sql import functions as F

from tessera.llm import personal_data

SCHEMA = "doc_id long, text string, base string, spans string, kind int"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), k, m.end()) for k, kind in enumerate(PLAIN) for m in re.finditer(PLAIN[kind], text or "")
             if valid(kind, m[0])]
    return ",".join(f"{list(PLAIN)[k]}:{a}:{b}" for a, k, b in sorted(found))


def report(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)
    written = personal_data._written
    return {r[0]: (r[1], r[2]) for r in personal_data.identifiers(docs).select("doc_id", written("base"), written("spans")).collect()}


def test_base_spans_equal_the_plain_expressions(spark):
    """Made-up strings of the characters that identifiers are made of."""
    rng = random.Random(11)
    parts = ["a.b@c.de", "x@y", "@", ".", "+1 (555) 010-2030", "+", "192.168.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "0", "42", " ", "é", "\n", "-", "_", "%", "😀", "user_1@mail.example.com"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))) for i in range(600)]
    rows += [(1_000, None), (1_001, ""), (1_002, "1" * 2_000), (1_003, "a." * 1_000 + "@b.c"), (1_004, "1 " * 1_000)]
    long = {2_000: "1" * 200_000, 2_001: "a" * 200_000, 2_002: "1 " * 60_000}  # the plain expressions take too long here
    got = report(spark, rows + list(long.items()))
    assert all(got.pop(i) == ("", "") for i in long)
    assert {i: base for i, (base, _) in got.items()} == {i: expected(t) for i, t in rows}


def test_contexts_give_away_unseen_identifiers(spark):
    """Made-up phone numbers after the same words; those without a country code match no expression."""
    rows = [(i, f"Hello. Please phone me +1 555 010 {1000 + i} soon.") for i in range(30)]
    rows += [(100, "Hello. Please phone me 555-010-7777 soon."), (101, "We saw version 2.0 of the tool."),
             (102, "In the year 1999 of the era."), (None, "Please phone me 555-010-8888 soon.")]
    got = report(spark, rows)
    assert got[100] == ("", "phone:23:35")
    assert got[None] == ("", "phone:16:28")
    assert got[101] == got[102] == ("", "")
    assert all(got[i][0] == got[i][1] != "" for i in range(30))


def test_candidates_end_at_every_kind_of_space(spark):
    """Made-up strings; the classes that every letter is tested with name the spaces one by one, which is faster than ``\\s``."""
    assert not re.search(r"\[[^]]*\\s", personal_data.CANDIDATE)
    rng = random.Random(5)
    parts = [*" \t\n\x0b\f\r", " ", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "1", "42", "@", "a", "b.", "é", "😀", "-"]
    rows = [("".join(rng.choice(parts) for _ in range(rng.randint(0, 40))),) for _ in range(500)]
    plain = r"(?<!\S)[^\s0-9@]*[0-9@]\S*(?:[ ][^\s0-9@]*[0-9@]\S*)*"
    found = [F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (personal_data.CANDIDATE, plain)]
    got = spark.createDataFrame(rows, "text string").select(*found).collect()
    assert all(a == b for a, b in got) and sum(len(a) for a, _ in got) > 500


def test_only_texts_with_an_at_sign_are_searched_for_addresses(spark):
    """Made-up texts."""
    docs = spark.createDataFrame([(1, "Write to a.b@c.de now."), (2, "a.b at c.de"), (3, "@"), (4, None)], "doc_id int, text string")
    found = personal_data.find_identifiers(docs)
    assert re.search(r"Contains\([^@]*@\) AND [^@]*RLIKE", found._jdf.queryExecution().optimizedPlan().toString())
    assert {r.row.doc_id: [tuple(s) for s in r.base] for r in found.collect()} == {1: [(9, 0, 17)], 2: [], 3: [], 4: []}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert personal_data.identifiers(docs).count() == 0


def test_report_of_the_table(spark, sf0001):
    texts = dict(map(tuple, spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()))
    rows = personal_data.identifier_report(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(r.spans.split(","))
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len([s for s in r.spans.split(",") if s])
