from hashlib import sha256

import pytest

from tessera.llm.merkle import landed_manifest, verify_documents

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, received string, root string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def fold_tree(nodes):
    """Root, and for each node the hashes before and after it in its run, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i // 16 * 16
            paths[leaf].append((nodes[first:i], nodes[i + 1:first + 16]))
            at[leaf] = i // 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def brute_force(rows):
    sources = {}
    for row in rows:
        leaf, received = (digest("".join(map(written, (*row[:4], text)))) for text in row[4:6])
        sources.setdefault(row[1], []).append((row[0], leaf, received))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [fold_tree([leaf for _, leaf, _ in sorted(sources[s])]) for s in order]
    root, above = fold_tree([subroot for subroot, _ in trees])
    out = []
    for source, (subroot, paths), outer in zip(order, trees, above, strict=True):
        for (doc_id, leaf, received), path in zip(sorted(sources[source]), paths, strict=True):
            path = path + outer
            folded = received
            for before, after in path:
                folded = digest("".join([*before, folded, *after]))
            proof = digest("".join(h for before, after in path for h in before + after))
            out.append((doc_id, leaf, subroot, root, proof, folded, folded == root))
    return sorted(out)


def made_up_rows(sizes):
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id += 7
            text = None if doc_id % 5 == 0 else f"Tëxt {doc_id}\n"
            received = text and text.lower() if doc_id % 3 == 0 else text
            rows.append((doc_id * 31 % 10007, source, None if doc_id % 4 else "en", doc_id if doc_id % 2 else None, text, received, "x"))
    return rows


@pytest.mark.parametrize("height", [1, 3])
@pytest.mark.parametrize("sizes", [
    {"one": 1}, {None: 1, "": 16, "é": 17, "z": 300, "Z": 2}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_tree_matches_brute_force(spark, height, sizes):
    rows = made_up_rows(sizes)
    found = verify_documents(spark.createDataFrame(rows, COLUMNS).repartition(5), "received", height)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows)


def test_repeated_and_null_ids(spark):
    rows = [(None, "s", "en", 1, "a", "a", ""), (5, "s", "en", 1, "b", "b", ""), (5, "s", "en", 1, "b", "c", ""), (None, None, None, None, None, None, None)]
    found = verify_documents(spark.createDataFrame(rows, COLUMNS), "received").collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, True), (0, True), (5, False), (5, True)]


def test_empty_table(spark):
    assert verify_documents(spark.createDataFrame([], COLUMNS)).count() == 0


def test_landed_documents_verify(spark, sf0001):
    found = landed_manifest(spark, sf0001)
    assert found.where("NOT verified").count() == 0 and found.select("root").distinct().count() == 1
