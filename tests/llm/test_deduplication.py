"""Near-duplicates and repeated passages against brute force. All texts are made up for the tests."""

import random

import numpy as np

import corpus_pipeline
from pinsight.llm import jaccard_join, shingles, substring_dedup
from pinsight.llm.fm_index import FMIndex


def documents(seed):
    """Random texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    text = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    passage, base = text(40), text(120)
    rows = [text(rng.randrange(1, 200)) for _ in range(40)]
    rows += [text(30) + passage + text(30) for _ in range(10)]
    for _ in range(25):
        near = list(base)
        for _ in range(rng.randrange(6)):
            near[rng.randrange(len(near))] = "edit"
        rows.append(near)
    rows += [["Same", "TEXT"], ["same", "text"], [], passage[:13], ["a"] * 30, ["a"] * 31]
    rng.shuffle(rows)
    return [(i, " ".join(words)) for i, words in enumerate(rows)] + [(len(rows), None), (len(rows) + 1, " \n")]


def test_components_equal_brute_force(spark, monkeypatch):
    rows = documents(1)
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "BRIDGES", 1)
    every = jaccard_join.BLOCK_SHINGLES
    # The second deals families into blocks of a few sets, the third nearly all shared shingles into parts.
    for block, sampled, frequent in ((every, 64, 100), (300, 64, 100), (every, 1, 3)):
        monkeypatch.setattr(shingles, "SAMPLED", sampled)
        monkeypatch.setattr(shingles, "FREQUENT", frequent)
        found = jaccard_join.near_duplicates(docs, block_shingles=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}


def test_removed_words_equal_brute_force(spark, monkeypatch):
    rows = documents(2)
    words = {i: (text or "").split() for i, text in rows}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j : j + 13]), i)
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, n_removed string")
    # The second deals frequent anchors window by window, the third also counts them in parts.
    for common, sampled, frequent in ((1000, 64, 100), (2, 64, 100), (1000, 1, 3)):
        monkeypatch.setattr(substring_dedup, "COMMON", common)
        monkeypatch.setattr(shingles, "SAMPLED", sampled)
        monkeypatch.setattr(shingles, "FREQUENT", frequent)
        found = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
        for i in words:
            gone = {k for j in range(len(words[i]) - 12) if first[tuple(words[i][j : j + 13])] < i for k in range(j, j + 13)}
            assert found[i].n_removed == len(gone)
            assert (found[i].text or "").split() == [w for k, w in enumerate(words[i]) if k not in gone]
        assert found[len(rows) - 2].text is None


def test_frequent_keys_are_those_of_many_texts(spark, monkeypatch):
    monkeypatch.setattr(shingles, "FREQUENT", 3)
    rows = spark.createDataFrame([(key, text) for key in range(1, 6) for text in range(key)] * 2, "key long, text long")
    frequent = shingles.frequent_keys(rows, "key", "text")
    assert frequent.tolist() == [3, 4, 5]
    parts = shingles.dealt(np.array([2, 3, 9, 3]), np.array([7, 7, 7, -8]), frequent)
    assert parts[0] == 2 and parts[2] == 9 and len(set(parts)) == 4
    assert (parts & (1 << shingles.KEY_BITS) - 1).tolist() == [2, 3, 9, 3]


def test_matching_statistics():
    rng = random.Random(3)
    runs = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(3, 12))] for _ in range(20)]
    index = FMIndex(runs)
    ends = np.concatenate([np.arange(1, len(r) + 1) + s for r, s in zip(runs, np.cumsum(index.lengths + 1) - index.lengths - 1)])
    length, low, high = index.matching_statistics(ends, 3)
    at = 0
    for run in runs:
        for end in range(1, len(run) + 1):
            part = run[max(0, end - 3) : end]
            count = sum(other[i : i + len(part)] == part for other in runs for i in range(len(other)))
            assert (length[at], high[at] - low[at]) == (len(part), count)
            at += 1


def test_pipeline_keeps_columns(spark, tmp_path):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) + "."
    rows = [(i, text(), "en", f"s{i % 3}", 480) for i in range(60)]
    rows += [(60 + i, rows[i][1], None, None, None) for i in range(5)] + [(70, None, "en", "s1", 0), (71, "short", "en", "s1", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()
    assert {r.doc_id for r in packed} <= set(range(60)) and len(packed) > 30
