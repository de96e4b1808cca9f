"""The manifest against a plain Merkle tree. All documents are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pinsight.llm.merkle_manifest import FIELDS, build_manifest, verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, place int"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[: len(FIELDS)]])


def reduce_level(nodes, paths, arity):
    """One level up: the parents' digests; ``paths`` has a list of siblings for each leaf below a node."""
    runs = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
    for i, below in enumerate(paths):
        run = runs[i // arity]
        for path in below:
            path.append(run[: i % arity] + run[i % arity + 1 :])
    merged = [[p for below in paths[i : i + arity] for p in below] for i in range(0, len(nodes), arity)]
    return [digest(*run) for run in runs], merged


def plain_manifest(rows, arity=8):
    """For each document id: leaf, subroot, root and digest of the proof."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        groups.setdefault(row[2], []).append(row)
    found, subroots, below = {}, [], []
    for group in groups.values():
        nodes = [leaf_of(r) for r in group]
        paths = [[[]] for _ in group]
        for row, node, path in zip(group, nodes, paths):
            found[row[0]] = [node, path[0]]
        while len(nodes) > 1:
            nodes, paths = reduce_level(nodes, paths, arity)
        subroots.append(nodes[0])
        below.append([p for ps in paths for p in ps])
        for row in group:
            found[row[0]].insert(1, nodes[0])
    while len(subroots) > 1:
        subroots, below = reduce_level(subroots, below, arity)
    return {i: (leaf, top, subroots[0], digest(*[s for level in path for s in level])) for i, (leaf, top, path) in found.items()}


def documents(count, langs):
    text = lambda i: None if i % 11 == 3 else "" if i % 7 == 2 else f"Tëxt {i} " * (i % 5)
    return [(i * 4_001 - 70_000, None if i % 5 == 0 else "web", langs[i % len(langs)], i, text(i), 1, 2) for i in range(count)]


@pytest.mark.parametrize(("count", "langs"), [(1, ["en"]), (8, ["en"]), (9, [None]), (75, ["en", "de", None, "é", "z"]), (130, ["en", "en", "de"]), (12, list("abcdefghijkl"))])
def test_manifest_equals_a_plain_tree(spark, count, langs):
    rows = documents(count, langs)
    docs = spark.createDataFrame(rows, SCHEMA)
    checked = {r.doc_id: r for r in verify(docs, build_manifest(docs)).collect()}
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in checked.items()} == plain_manifest(rows)
    assert all(r.verified and r.folded_root == r.root for r in checked.values())


def test_changed_and_unknown_documents_fail(spark):
    rows = documents(40, ["en", "de"])
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    now = [(*r[:4], "other", *r[5:]) if r[3] == 6 else r for r in rows] + [(5, "web", "en", 1, "new", 1, 2), (-69_999, "web", "fr", 1, "new", 1, 2)]
    checked = {r.doc_id: r for r in verify(spark.createDataFrame(now, SCHEMA), manifest).collect()}
    changed = rows[6][0]
    assert {i for i, r in checked.items() if not r.verified} == {changed, 5, -69_999}
    assert checked[changed].leaf == leaf_of(rows[6]) and checked[changed].folded_root != checked[changed].root
    assert checked[5].root is None and checked[5].proof_sha256 is None


def test_repeated_rows_null_ids_and_empty_tables(spark):
    row = (3, "web", "en", 1, "text", 1, 2)
    rows = [row, row, (None, "web", "en", 1, "no id", 1, 2), (4, "web", "en", 1, "one", 1, 2), (4, "web", "en", 1, "another", 1, 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    checked = verify(docs, build_manifest(docs)).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in checked) == [(0, True), (3, True), (3, True), (4, False), (4, True)]
    nothing = docs.where(F.lit(False))
    assert verify(nothing, build_manifest(nothing)).count() == 0
