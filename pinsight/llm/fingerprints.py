"""Homomorphic fingerprints of documents.

A text is a multiset of pieces: its paragraphs, long ones cut into runs of a
few words. Every piece hashes to a wide vector of bits and the fingerprint is
the sum of these vectors modulo a power of two. So it does not depend on the
order of the paragraphs, and a piece is inserted or deleted by adding or
subtracting its vector. As every bit is as often 0 as 1, the distance of two
sums also estimates how many pieces differ, which gives a likeness.

Lanes are 30 bits wide, more than any text has pieces, and two share a 60-bit
number. Sums over a block of pieces fit half the width, so there one addition
serves four lanes. When fingerprints are subtracted, a borrow between lanes is
part of the sum like any other bit: equal multisets keep equal sums, and to the
likeness it is a rounding error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_WORDS = 4
LANE_BITS = 30
LANES = 2
HASHES = 2
#: Lanes within a block of pieces: half as wide, twice as many.
BLOCK_BITS = LANE_BITS // 2
BLOCK = (1 << BLOCK_BITS) - 1
#: Up to PIECE_WORDS words of one line.
PIECE = r"[^\x20\x09-\x0D]+(?:[\x20\x09\x0B-\x0D]+[^\x20\x09-\x0D]+){0,%d}" % (PIECE_WORDS - 1)

_LOW_BITS = sum(1 << (BLOCK_BITS * lane) for lane in range(2 * LANES))
_EVEN_LANES = sum(BLOCK << (LANE_BITS * lane) for lane in range(LANES))
_MODULUS_MASK = (1 << (LANE_BITS * LANES)) - 1


def pieces(text: Column) -> Column:
    """The pieces of a text; none for NULL."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), F.array().cast("array<string>"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def vector_sum(hashes: Column) -> Column:
    """Packed sums over an array of 64-bit hashes: LANE_BITS numbers of LANES lanes."""

    def of_block(block: Column) -> Column:
        def one(shift: int) -> Column:
            return F.aggregate(block, F.lit(0).cast("bigint"), lambda total, h: total + F.shiftrightunsigned(h, shift).bitwiseAND(_LOW_BITS))

        narrow = F.array(*[one(shift) for shift in range(BLOCK_BITS)])
        return F.flatten(F.transform(narrow, lambda x: F.array(x.bitwiseAND(_EVEN_LANES), F.shiftright(x, BLOCK_BITS).bitwiseAND(_EVEN_LANES))))

    def of_all(known: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(known), F.lit(1)), F.lit(BLOCK))
        sums = F.transform(starts, lambda start: _with(F.slice(known, start, BLOCK), of_block))
        nothing = F.array_repeat(F.lit(0).cast("bigint"), LANE_BITS)
        return F.aggregate(sums, nothing, lambda total, block: combine(total, block))

    return _with(hashes, of_all)


def fingerprint(text: Column) -> Column:
    """array<bigint>: the number of pieces, then the packed sums of each hash.

    NULL, empty and white texts have the sum of nothing, all zeros.
    """

    def of(parts: Column) -> Column:
        hashed = lambda seed: F.transform(parts, lambda piece: F.xxhash64(F.lit(seed), piece))
        return F.concat(F.array(F.size(parts).cast("bigint")), *[vector_sum(hashed(seed)) for seed in range(HASHES)])

    return _with(pieces(text), of)


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint of the pieces of ``a`` and ``b`` together, or of ``a`` without those of ``b`` (sign -1)."""
    return F.zip_with(a, b, lambda x, y: (x + sign * y).bitwiseAND(_MODULUS_MASK))


def as_text(packed: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), LANE_BITS * LANES // 4, "0")), ""))


def lanes(packed: Column) -> Column:
    """The lanes of a fingerprint as signed sums of -1 and 1."""
    size, modulus = F.element_at(packed, 1), 1 << LANE_BITS

    def signed(x: Column, lane: int) -> Column:
        ones = F.shiftright(x, LANE_BITS * lane)
        return F.pmod(2 * ones.bitwiseAND(modulus - 1) - size + modulus // 2, F.lit(modulus)) - modulus // 2

    sums = F.slice(packed, 2, LANE_BITS * HASHES)
    return F.flatten(F.transform(sums, lambda x: F.array(*[signed(x, lane).cast("double") for lane in range(LANES)])))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(same: Column, a: Column, b: Column) -> Column:
    """Estimated share of pieces that two texts have in common, 0 to 1.

    ``a`` and ``b`` are lanes, ``same`` tells whether the fingerprints are equal.
    """
    norms = dot(a, a) + dot(b, b)
    return F.when(same, 1.0).when(norms == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * dot(a, b) / norms)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint``, an array of packed sums, to each document.

    ``docs`` has a ``text``; a column named ``fingerprint`` is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def _range_of(key: Column, starts: list[int]) -> Column:
    """Index of the last start that is not above the key, by binary search."""
    known = F.lit(starts)
    steps = F.lit([1 << i for i in reversed(range(len(starts).bit_length()))])
    step = lambda at, s: F.when((at + s < len(starts)) & (F.get(known, at + s) <= key), at + s).otherwise(at)
    return F.aggregate(steps, F.lit(0), step)


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` and ``next_fingerprint`` of the following document by ascending ``doc_id``, after the last those of the first.

    ``docs`` has ``doc_id`` (a bigint; NULL comes first), ``text`` and ``fingerprint``. Rows of
    one id follow each other by text. Documents are dealt into ranges of ids,
    a few for each shuffle partition, and the first document of each range
    also goes, as a guest, to the range before it.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ranges = min(4096, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    quantiles = [i / ranges for i in range(ranges)]
    found = docs.agg(F.min(key), F.percentile_approx(key, quantiles, 10 * ranges)).first()
    starts = sorted({found[0], *(found[1] or ())} - {None}) or [0]
    own = _range_of(F.col("_key"), starts)
    before = F.pmod(F.col("_own") - 1, F.lit(len(starts)))
    guests = F.when(F.get(F.lit(starts), F.col("_own")) == F.col("_key"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    dealt = (
        docs.withColumn("_key", key)
        .withColumn("_own", own)
        .withColumn("_guest", F.explode(guests))
        .withColumn("_range", F.when(F.col("_guest") == 1, before).otherwise(F.col("_own")))
    )
    order = Window.partitionBy("_range").orderBy("_guest", "_key", "text")
    return (
        dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in ("text", "fingerprint")})
        .where(F.col("_guest") == 0)
        .drop("_key", "_own", "_guest", "_range")
    )


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited copy and the next document, and compare them.

    ``docs`` has ``doc_id`` and ``text`` (NULL: empty). The edited copy has
    the last quarter of the characters replaced by the first as many of the
    next document, or all it has. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` as text, and
    ``near_edited`` and ``near_next``, the likeness to the edited copy and to
    the next document. Repeated rows follow each other; a single document
    follows itself.
    """
    texts = with_next(fingerprint_documents(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    known = F.col("fingerprint").alias("_own"), F.col("next_fingerprint").alias("_next")
    prints = texts.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("_edited"), *known).select(
        "doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"), "_own", "_next", fingerprint(F.col("_edited")).alias("_changed")
    )
    wide = prints.select("*", *[lanes(F.col(c)).alias(f"{c}_lanes") for c in ("_own", "_changed", "_next")])
    return wide.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("_own")).alias("fingerprint"),
        as_text(F.col("_changed")).alias("edited_fingerprint"),
        *[
            likeness(F.col("_own") == F.col(c), F.col("_own_lanes"), F.col(f"{c}_lanes")).alias(name)
            for c, name in (("_changed", "near_edited"), ("_next", "near_next"))
        ],
    )
