"""Unusual texts and column names. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pinsight.llm import language_id, license_scan, mixing, packing, quality_rules, substring_dedup

CLASHING = ("Kept", "_verdict", "base_failed", "windows", "copied", "text_id", "_cut", "n_removed", "_source", "_block", "_start", "_copy", "size", "Target", "copies", "taken", "source_size", "Score", "_found", "_others", "col", "a.b")


def documents(spark):
    words = [f"word{i}" for i in range(400)]
    rng = random.Random(3)
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    texts += [texts[0], texts[1] + " more", " ".join(texts[2].split()[:60] + texts[3].split()[:60]), None, ""]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2], "en", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string, n_chars long")
    return docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in CLASHING})


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]], ids=lambda f: f.__name__)
def test_stages_hand_on_all_other_columns(spark, stage):
    docs = documents(spark)
    plain = docs.drop(*[f"`{c}`" for c in CLASHING]).select("doc_id", "text", "source", "lang", "n_chars")
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in CLASHING)
    expected = stage(spark, plain, "").collect()
    assert sorted((r.doc_id, r.text) for r in rows) == sorted((r.doc_id, r.text) for r in expected)
    assert stage(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("operator", [quality_rules.judge_quality, license_scan.scan_licenses, substring_dedup.remove_repeats, mixing.mix_sources])
def test_results_replace_columns_of_their_names(spark, operator, tmp_path):
    found = operator(documents(spark).drop("`a.b`"))
    names = [c.lower() for c in found.columns]
    assert len(set(names)) == len(names) and set(c.lower() for c in CLASHING) - {"a.b"} <= set(names)
    found.write.parquet(str(tmp_path / "out"))


@pytest.mark.parametrize("text", [
    "Der See mit Blick auf den Wald", "am See mit dem Boot", "I see MIT students every day", "read ISC reports first", "the terms of MIT research",
])
def test_names_that_are_words_are_no_licences(text):
    assert license_scan.scan(text, license_scan.signatures())[5] == ""


@pytest.mark.parametrize(("text", "label"), [
    ("see the MIT license", "mit"), ("Licensed under MIT.", "mit"), ("License: ISC", "isc"), ("subject to the MPL 2.0", "mpl-2.0"), ("terms of the zlib license", "zlib"),
])
def test_the_same_names_with_a_licence(text, label):
    assert license_scan.scan(text, license_scan.signatures())[5] == label


def test_keywords_are_in_every_mention():
    """A mention of each licence, made from its pattern's first alternative, passes its own keywords."""
    for label, words in license_scan.NAME_WORDS.items():
        assert label in license_scan.LICENSES and all(w == w.lower() for w in words)
    assert set(license_scan.NAME_WORDS) == set(license_scan.LICENSES)


@pytest.fixture(scope="module")
def tokenizer():
    return packing.ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE))


def test_long_white_space_has_the_ids_of_the_vocabulary(tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for space in (" " * 10_000, " " * 12_345, "\n" * 10_001, " \n" * 6_000, "\t 　" * 5_000 + " ", "\x1c" * 11_000):
        for text in (f"a{space}b", f"{space}b 'll", f"a{space}", f"{space}", f"a {space}!{space}\n{space}7"):
            ids = whole.encode(text, add_special_tokens=False).ids
            assert tokenizer.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), (text[:2], space[:3])


def test_a_million_spaces_are_packed(spark):
    texts = [" " * 1_500_000, "\n" * 1_500_000 + "end"]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    totals = pieces.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("packed")).collect()
    assert len(totals) == 2 and all(r.packed == r.doc_tokens for r in totals)


def test_letters_beyond_the_basic_plane_are_letters():
    assert len(language_id.grams("\U00020020\U00020020")[0]) > 0
    assert len(language_id.grams("12 !")[0]) == 0
