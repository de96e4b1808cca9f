"""URL filter: host and path rules, and a character language model for the rest.

URLs that a rule decides teach two variable-order Markov models, one of
accepted and one of rejected URLs. A URL that no rule fits is judged by the
difference of its log-likelihoods under the two, per character.

A model knows every n-gram of the URLs it learns from, so it grows with them
and is joined by n-gram. Only n-grams that make up at least one in
``COMMON_SHARE`` of the characters to score are broadcast, at most that many of
each length: they would all meet in a few tasks. Smoothing interpolates each
length with the next shorter one. The table holds what an n-gram adds to the
score of its own suffix. Known n-grams have known suffixes, so adding up every
n-gram that ends at a character gives the score of the longest one known there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinsight.config import work_root

ORDER = 5
COMMON_SHARE = 20_000
SMOOTHING = 5.0
HOLD_OUT = 5
CLASSES = ("allow", "block")
_FIRST, _LAST = "\x02", "\x03"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Verdict for a host with its subdomains and all paths with this beginning."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Struct of the longest fitting rule's ``rule`` text and ``verdict``, or NULL."""
    fits = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
            F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.text))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def n_grams(text: Column) -> Column:
    """Every n-gram of up to ORDER characters, with marks for both ends."""
    marked = F.concat(F.lit(_FIRST), text, F.lit(_LAST))
    of = lambda n: F.transform(F.sequence(F.lit(n), F.length(marked)), lambda end: F.substring(marked, end - (n - 1), F.lit(n)))
    # Any text has two characters with its marks; longer n-grams need as many.
    return F.flatten(F.array(*[F.when(F.length(marked) >= n, of(n)).otherwise(F.array().cast("array<string>")) for n in range(1, ORDER + 1)]))


def train(urls: DataFrame) -> DataFrame:
    """Model table of ``gram`` and ``gain`` from ``_text``, ``verdict`` and ``_n`` (how often)."""
    counted = (
        urls.select(F.explode(n_grams(F.col("_text"))).alias("gram"), "verdict", "_n")
        .groupBy("gram")
        .agg(*[F.coalesce(F.sum(F.when(F.col("verdict") == c, F.col("_n"))), F.lit(0)).alias(c) for c in CLASSES])
        .withColumn("size", F.length("gram"))
        .checkpoint()
    )
    letters = urls.agg(
        *[F.coalesce(F.sum(F.when(F.col("verdict") == c, F.col("_n") * (F.length("_text") + 2))), F.lit(0)).alias(f"all_{c}") for c in CLASSES]
    )

    def smoothed(c: str, context: Column, shorter: Column) -> Column:
        return (F.col(c) + SMOOTHING * shorter) / (context + SMOOTHING)

    ratio = F.ln(F.col("p_allow") / F.col("p_block"))
    level = (
        counted.where("size = 1")
        .crossJoin(F.broadcast(letters))  # a single row
        .withColumns({f"p_{c}": smoothed(c, F.col(f"all_{c}"), F.lit(1 / 128)) for c in CLASSES})
        .select("gram", "p_allow", "p_block", ratio.alias("score"), ratio.alias("gain"))
        .checkpoint()
    )
    levels = [level]
    for size in range(2, ORDER + 1):
        contexts = counted.where(F.col("size") == size - 1).select(F.col("gram").alias("_context"), *[F.col(c).alias(f"in_{c}") for c in CLASSES])
        suffixes = level.select(F.col("gram").alias("_suffix"), *[F.col(f"p_{c}").alias(f"short_{c}") for c in CLASSES], F.col("score").alias("_short"))
        level = (
            counted.where(F.col("size") == size)
            .withColumns({"_context": F.substring("gram", 1, size - 1), "_suffix": F.substring("gram", 2, size - 1)})
            .join(contexts, "_context")
            .join(suffixes, "_suffix")
            .withColumns({f"p_{c}": smoothed(c, F.col(f"in_{c}"), F.col(f"short_{c}")) for c in CLASSES})
            .select("gram", "p_allow", "p_block", ratio.alias("score"), (ratio - F.col("_short")).alias("gain"))
            .checkpoint()  # the next length and the result both read it
        )
        levels.append(level)
    return reduce(DataFrame.union, levels).select("gram", "gain")


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``_score``, the log-likelihood difference per character, to distinct ``_id`` and ``_text``.

    URLs without any known n-gram are left out.
    """
    grams = urls.select("_id", F.explode(n_grams(F.col("_text"))).alias("gram"))
    letters = urls.agg(F.sum(F.length("_text") + 2).alias("_letters"))
    used = (
        model.join(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("_uses")), "gram")
        .crossJoin(F.broadcast(letters))  # a single row
        .select("gram", "gain", (F.col("_uses") * COMMON_SHARE >= F.col("_letters")).alias("_common"))
        .checkpoint()
    )
    common, rare = (used.where(which).select("gram", "gain") for which in (F.col("_common"), ~F.col("_common")))
    others = grams.join(F.broadcast(common.select("gram")), "gram", "left_anti")
    gains = grams.join(F.broadcast(common), "gram").unionByName(others.join(rare, "gram"))
    sums = gains.groupBy("_id").agg(F.sum("gain").alias("_sum"))
    return urls.join(sums, "_id").withColumn("_score", F.col("_sum") / F.length("_text")).drop("_sum")


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """Judge the ``url`` of every page.

    Adds ``host``, ``path``, ``rule`` (NULL if none fits), ``verdict`` (allow
    or block) and ``score``, the model's log-likelihood difference per
    character (NULL where a rule decides); input columns of these names are
    replaced. The threshold is where held-out accepted and rejected URLs
    stand equally many standard deviations off their means. A URL without
    host and path, NULL among them, is allowed: there is nothing against it.
    So is every URL that no rule decides if the rules reject, or accept, none.
    """
    work_root(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    judged = (
        pages.withColumns({"host": host, "path": path})
        .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("_text", F.concat("host", "path"))
    )
    # The longest texts count in full; equal ones are scored once.
    urls = judged.groupBy("_text", F.col("_rule.verdict").alias("verdict")).agg(F.count(F.lit(1)).alias("_n"))
    urls = urls.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    held_out = F.pmod(F.xxhash64("_text"), F.lit(HOLD_OUT)) == 0
    model = train(urls.where(F.col("verdict").isNotNull() & ~held_out))
    scored = score(urls.where((F.col("_text") != "") & (F.col("verdict").isNull() | held_out)), model).checkpoint()
    mean, spread = {}, {}
    for c in CLASSES:
        of = F.when(F.col("verdict") == c, F.col("_score"))
        mean[c], spread[c] = F.avg(of), F.coalesce(F.stddev_pop(of), F.lit(0.0)) + 1e-6
    threshold = scored.agg(
        ((mean["allow"] * spread["block"] + mean["block"] * spread["allow"]) / (spread["allow"] + spread["block"])).alias("_threshold")
    )
    unruled = scored.where(F.col("verdict").isNull()).select("_text", "_score").crossJoin(F.broadcast(threshold))
    ruled = judged.where(F.col("_rule").isNotNull()).withColumns({"_score": F.lit(None).cast("double"), "_threshold": F.lit(None).cast("double")})
    rest = judged.where(F.col("_rule").isNull()).join(unruled, "_text", "left")
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "score")]
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("_score") < F.col("_threshold"), "block").otherwise("allow"))
    return ruled.unionByName(rest).select(
        *kept, "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), F.col("_score").alias("score")
    )
