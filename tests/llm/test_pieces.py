import hashlib
import random

import pyarrow as pa
import pytest

from tessera.llm import pieces


@pytest.fixture(scope="module")
def model():
    with open(pieces.default_model(), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd spacing, marks and characters outside the vocabulary."""
    rng = random.Random(1)
    odd = ["", " ", "  a  b ", "▁x▁", "\n\n a\n", "\t\x00\x01é✓😀 " * 3, "x" * 5000, " " * 100 + "b", "<s></s><0x41><unk>",
           "word " * 30_000, None]
    return odd + ["".join(rng.choice(" \n\tab▁é漢1.<>x") for _ in range(rng.randint(1, 40))) for _ in range(500)]


def test_equals_the_library(spark, model, texts):
    library = pieces.vocabulary(model).library
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, decoded string, ids array<int>")
    rows = pieces.tokenize(docs).orderBy("row.doc_id").collect()
    assert [r.row.text for r in rows] == texts
    want = library.encode([t or "" for t in texts])
    assert [r.ids for r in rows] == want
    assert [r.decoded for r in rows] == library.decode(want)
    assert pieces.tokenize(docs.limit(0)).count() == 0


def test_decodes_any_ids_like_the_library(model):
    vocabulary = pieces.vocabulary(model)
    rng = random.Random(2)
    ids = [[rng.randrange(32_000) for _ in range(20)] for _ in range(300)] + [[0], [1, 2], [200, 201], [35, 264], []]
    assert vocabulary.decode(pa.array([*ids, None])).to_pylist() == [*vocabulary.library.decode(ids), None]


def test_forgets_segments_without_changing_ids(model, texts, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_REMEMBERED", 10)
    fresh = pieces.MergeVocabulary(model)
    assert fresh.encode(pa.array(texts)) == pieces.vocabulary(model).encode(pa.array(texts))
    assert fresh.differing == 0


def test_new_segments_of_many_texts_are_compared_together(model, monkeypatch):
    vocabulary = pieces.MergeVocabulary(model)
    encode, calls = vocabulary.library.encode, []
    monkeypatch.setattr(vocabulary.library, "encode", lambda texts, **options: calls.append(texts) or encode(texts, **options))
    texts = [f"word{i} zq{i}x é{i}漢" for i in range(2_000)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode(texts)
    assert len(calls) < 10 and vocabulary.differing == 0


def test_uses_the_library_where_merging_differs(model, monkeypatch):
    vocabulary = pieces.MergeVocabulary(model)
    merge = vocabulary.merge
    monkeypatch.setattr(vocabulary, "merge", lambda segments: [b"" if s == "▁two" else ids for s, ids in zip(segments, merge(segments))])
    assert vocabulary.encode(pa.array(["one two three"])).to_pylist() == vocabulary.library.encode(["one two three"])
    assert vocabulary.differing == 1


def test_report_hashes_ids_and_text(spark, sf0001, model):
    library = pieces.vocabulary(model).library
    texts = dict(map(tuple, spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()))
    rows = pieces.token_report(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
