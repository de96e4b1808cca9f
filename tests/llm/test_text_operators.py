"""Operators that judge or transform one text at a time. All texts are made up for the tests."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from pinsight.llm import fingerprints, language_id, license_scan, mixing, packing, quality_rules, url_filter, warc


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_quality_measures_and_verdicts(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", " \t\n", "a b c a b c x", good, "x |\nx |\n\ny", good + " # | *" * 20]
    docs = frame(spark, [(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert [rows[i].n_words for i in range(7)] == [0, 0, 0, 7, 60, 5, 120]
    assert (rows[3].n_repeat_words, rows[5].n_dup_lines, rows[5].n_symbols, rows[3].word_chars) == (6, 1, 2, 7)
    assert [i for i in rows if rows[i].kept] == [4]
    assert rows[0].base_failed and not rows[6].base_failed
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_cascade_order_changes_no_verdict():
    texts = [quality_rules.TextMeasures("a | b " * n) for n in range(1, 40)]
    cascade = quality_rules.Cascade(quality_rules.RULES, sample=5)
    expected = [any(rule.rejects(t) for rule in quality_rules.RULES) for t in texts]
    assert [cascade.rejecting(t) is not None for t in texts] == expected


def test_fingerprints_ignore_order_and_add_up(spark):
    texts = [("one two three\nfour five", "four five\none two three"), ("a b\nc d", "c d")]
    prints = frame(spark, texts, "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"),
        fingerprints.combine(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")), -1).alias("less"),
        fingerprints.fingerprint(F.lit("a b")).alias("rest"),
    ).collect()
    assert prints[0].a == prints[0].b
    assert prints[1].less == prints[1].rest


def test_likeness_of_long_repetitive_texts(spark):
    """One of 20,001 equal lines is edited, and a fifth of 40,000."""
    line = "one two three four\n"
    texts = [(1, line * 20_001, line * 20_000 + "five"), (2, line * 40_000, line * 32_000 + "".join(f"{i} a b c\n" for i in range(8_000)))]
    prints = frame(spark, texts, "id long, a string, b string").select("id", *[fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"])
    lanes = prints.select("id", *[fingerprints.lanes(F.col(c)).alias(c) for c in "ab"])
    found = dict(lanes.select("id", fingerprints.likeness(F.lit(False), F.col("a"), F.col("b"))).collect())
    assert found[1] > 0.99
    assert abs(found[2] - 2 * 0.8 / (1 + 0.8**2)) < 0.02


def test_edited_copy_takes_the_next_document(spark):
    texts = {3: "abcdefgh", 1: None, 7: "éüß" * 9, 5: "x", 4: "abcdefgh"}
    rows = fingerprints.compare_with_edited(frame(spark, list(texts.items()), "doc_id long, text string")).collect()
    order = sorted(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        following = texts[order[(order.index(row.doc_id) + 1) % len(order)]] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_next == 1.0 if row.doc_id == 3 else 0 <= row.near_next <= 1
    assert len(rows) == len(texts)


def test_url_rules_and_model(spark):
    urls = [None, "no scheme", "http://A.COM/en/1?x", "https://www.example.com/en/", "http://sub.example.com/en/2#t", "http://b.net/fr/1", "http://acom/x"]
    urls += [f"http://good{i}.com/de/{i}" for i in range(40)] + [f"http://bad{i}.net/es/{i}" for i in range(40)] + ["http://bad9.org/es/3", "http://good9.org/de/3"]
    pages = frame(spark, list(enumerate(urls)), "page_id long, url string")
    rows = [r for r in url_filter.filter_urls(pages).orderBy("page_id").collect()]
    assert [(r.host, r.path, r.rule) for r in rows[:7]] == [
        ("", "", None), ("", "", None), ("a.com", "/en/1", "com/"), ("www.example.com", "/en/", "www.example.com/en/"),
        ("sub.example.com", "/en/2", "example.com/en/"), ("b.net", "/fr/1", "net/fr/"), ("acom", "/x", None),
    ]
    assert [r.verdict for r in rows[:6]] == ["allow", "allow", "allow", "allow", "block", "block"]
    assert [r.verdict for r in rows[-2:]] == ["block", "allow"]
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_few_rejected_urls_teach_the_model(spark):
    few = [f"http://bad{i}.net/es/{i}" for i in range(40)] + ["http://bad9.org/es/3", "http://good9.org/de/3"]
    many = spark.range(60_000).select(F.format_string("http://good%d.com/de/%d", F.col("id") % 40, F.col("id") % 40).alias("url"))
    rows = url_filter.filter_urls(many.union(frame(spark, [(url,) for url in few], "url string"))).where("rule IS NULL").collect()
    assert {r.host: r.verdict for r in rows} == {"bad9.org": "block", "good9.org": "allow"}
    urls = [("ab.com/", "allow", 1_000_000), ("xy.net/", "block", 1)]
    known = {r.gram for r in url_filter.train(frame(spark, urls, "_text string, verdict string, _n long")).collect()}
    marked = [f"\x02{text}\x03" for text, _, _ in urls]
    assert known == {text[i : i + n] for text in marked for n in range(1, url_filter.ORDER + 1) for i in range(len(text) - n + 1)}


def test_license_phrases_and_suppression(spark):
    texts = [None, "CC BY cc-by", "Licensed under the Apache License, Version 2.0.", "All rights\nreserved", "success by all"]
    rows = license_scan.scan_licenses(frame(spark, list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in rows] == [
        (0, 0, None, None, ""), (4, 2, 0, 2, "cc-by"), (8, 0, None, None, "apache-2.0"), (3, 1, 0, 0, "reserved"), (3, 0, None, None, "")]


@pytest.mark.parametrize("text, label", [
    ("This file is subject to the MPL 2.0.", "mpl-2.0"), ("Governed by GPL v3", "gpl-3.0"), ("see the zlib/libpng", "zlib"), ("Read Apache 2.0!", "apache-2.0"),
])
def test_licences_named_without_the_word(text, label):
    assert license_scan.scan(text, license_scan.signatures())[5] == label


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "a  b \n c\t d ", " lead", "it's 42 <|endoftext|> é x", "long text, " * 900, "same", "same"]
    docs = frame(spark, list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, limits=packing.Limits(256, 4, 256)).collect()
    for doc_id, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = b"".join(r.token_ids for r in pieces)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == expected
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert len(pieces) <= 4 and sum(r.length for r in pieces) <= 256
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]


def test_packing_limits_loss_tokens(spark):
    docs = frame(spark, [(i, "answer " * 30, "question " * 50) for i in range(20)], "doc_id long, text string, prompt string")
    rows = packing.pack_documents(docs, limits=packing.Limits(256, 8, 64), prompt="prompt").groupBy("sequence_id").agg(F.sum("loss_tokens").alias("loss"), F.sum("length").alias("n")).collect()
    assert max(r.loss for r in rows) <= 64 and max(r.n for r in rows) <= 256
    assert sum(r.n for r in rows) == docs.count() * packing.pack_documents(docs.limit(1), prompt="prompt").first().doc_tokens


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"en": "the and with that thing there house water".split(), "de": "der und mit dass ding dort haus wasser schön".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(80) for lang in [("en", "de")[i % 2]]]
    rows += [(80, None, "en"), (81, "12 !?", "de"), (82, "the water and the house", None)]
    found = {r.doc_id: r for r in language_id.identify_languages(frame(spark, rows, "doc_id long, text string, lang string"), F.col("doc_id") % 4 == 2).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:80])
    assert [found[i].lang_pred for i in (80, 81, 82)] == ["und", "und", "en"]
    unlabelled = frame(spark, [(1, "text", None)], "doc_id long, text string, lang string")
    assert language_id.identify_languages(unlabelled, F.lit(False)).first().lang_pred == "und"


def test_language_without_frequent_four_grams(spark):
    rng = random.Random(3)
    varied = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(150_000))
    rows = [(1, "the water and the house " * 50, "en"), (2, varied, "zh"), (3, varied[70_000:70_200], "zh"), (4, "the house and the water", "en")]
    found = language_id.identify_languages(frame(spark, rows, "doc_id long, text string, lang string"), F.col("doc_id") > 2).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "en", 2: "zh", 3: "zh", 4: "en"}


def test_prepared_table_changes_no_result(monkeypatch):
    counts = {"a": language_id.grams("the water and the house"), "b": language_id.grams("das wasser und das haus")}
    whole = language_id.LanguageModels(counts).identify("the haus and water")
    monkeypatch.setattr(language_id, "PREPARED", 10)
    assert language_id.LanguageModels(counts).identify("the haus and water") == pytest.approx(whole)


def test_archives_round_trip(spark):
    page = "<p>päge</p>" * 20
    pages = [(1, "http://a/ b", page), (2, None, page), (3, "http://c/", None), (4, "http://d/", "short"), (5, "http://e/", "short"), (0, "http://f/", page + "x")]
    rows = {r.page_id: r for r in warc.archive_pages(frame(spark, pages, "page_id long, url string, html string")).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {2: 1}


@pytest.mark.parametrize("parts", [1, 5])
def test_mix_meets_targets(spark, parts):
    rng = random.Random(2)
    docs = [(i, "w " * rng.randrange(1, 200), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)] + [(600, None, "a")]
    rows = mixing.mix_sources(frame(spark, docs, "doc_id long, text string, source string").repartition(parts)).collect()
    by = {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        by.setdefault(r.source, []).append(r)
    total = sum(r.size for r in rows)
    assert abs(sum(of[0].target for of in by.values()) - 1.5 * total) < 1
    for of in by.values():
        assert of[0].source_size == sum(r.size for r in of) and of[0].target <= 2 * of[0].source_size
        assert abs(sum(r.taken for r in of) - of[0].target) <= 400
    assert hash(frozenset((r.doc_id, r.copies) for r in rows)) == test_mix_meets_targets.__dict__.setdefault("first", hash(frozenset((r.doc_id, r.copies) for r in rows)))
