import hashlib
import random
from collections import defaultdict

from tessera.llm import lines

SCHEMA = "doc_id long, text string, lang string, keep string, pos int"


def expected(rows, min_chars=40, min_docs=5):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        all_lines = (text or "").split("\n")
        left = [x for x in all_lines if doc_id is None or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        out.append((doc_id, len(all_lines), len(all_lines) - len(left), "\n".join(left)))
    return sorted(out, key=str)


def run(spark, rows):
    docs = spark.createDataFrame([(i, t, "en", "x", 1) for i, t in rows], SCHEMA)
    out = lines.drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "text").collect()
    return sorted(((r[0], r[1], r[2], r[3] or "") for r in out), key=str)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    shared = [f"{'Überschrift' if i % 2 else 'Notice'} {i} " + "words of a shared line " * 2 for i in range(12)]
    rows = []
    for i in range(150):
        body = [rng.choice(shared) if rng.random() < 0.5 else f"own line {i} {rng.random()}" * 2 for _ in range(rng.randint(1, 90))]
        body = [rng.choice([str.upper, str, lambda x: f"\t{x} "])(x) for x in body]
        rows.append((i, "\n".join(body)))
    rows += [(200, None), (201, ""), (202, "\n\n"), (None, shared[0]), (7, rows[7][1]), (8, shared[1])]
    assert run(spark, rows) == expected(rows)


def test_line_in_all_documents_stays_in_the_largest(spark):
    line = "the same forty characters or more in every text"
    rows = [(i, line if i % 3 else f"{line}\n{line}") for i in range(400)]
    got = run(spark, rows)
    assert got == expected(rows)
    assert [r[0] for r in got if r[3]] == [399]


def test_keeps_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb", "en", "x", 1)], SCHEMA)
    assert lines.clean_lines(docs).collect() == docs.collect()
    assert lines.clean_lines(docs.limit(0)).columns == docs.columns
    assert lines.clean_lines(docs.limit(0)).count() == 0


def test_report_covers_the_table(spark, sf0001):
    rows = lines.line_dedup_report(spark, sf0001).collect()
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = {d: (n, x, hashlib.sha256(t.encode()).hexdigest()) for d, n, x, t in expected([tuple(r) for r in texts])}
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in rows} == want
