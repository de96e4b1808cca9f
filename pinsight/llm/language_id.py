"""Language identification with Kneser-Ney character models.

Texts are read as lower-case letters with one space for anything else. For
each language, Spark counts four-grams over all labelled documents; all of them
form its interpolated Kneser-Ney model. The models are broadcast and grow with
the distinct four-grams of the languages, not with the length of the texts. All
n-grams are 64-bit codes in sorted arrays. A text gets the
language with the lowest cross-entropy per character, and is rejected where
even that is higher than for nearly all labelled texts of the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pinsight.config import work_root

ORDER = 4
BITS = 16
DISCOUNT = 0.75
#: Log-probabilities worked out in advance, for the most frequent four-grams.
PREPARED = 4_000_000
UNKNOWN = "und"
#: Share of a language's own texts whose cross-entropy is accepted.
ACCEPTED = 0.999
#: A score weighs the evidence of so many characters at most, else it would always be 0 or 1.
EVIDENCE = 50
_SPACE = 32
_CHUNK = 1_000_000


@cache
def _folded() -> np.ndarray:
    """Symbol of every code point: its lower-case letter, or the space."""
    def symbol(c: str) -> int:
        code = ord(c.lower()[0])
        return code if code >> BITS == 0 else code & 0x7FFF | 0x8000  # never the space

    return np.fromiter((symbol(c) if c.isalpha() else _SPACE for c in map(chr, range(0x110000))), "u8", 0x110000)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct four-grams of a text, sorted, and their counts; none for a text without letters."""
    codes = []
    for at in range(0, len(text), _CHUNK):  # bounds the memory for very long texts
        raw = np.frombuffer(text[at : at + _CHUNK].encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = _folded()[raw]
        space = symbols == _SPACE
        symbols = symbols[~(space & np.concatenate([[True], space[:-1]]))]
        if not len(symbols) or len(symbols) == 1 and symbols[0] == _SPACE:
            continue
        symbols = np.concatenate([np.full(ORDER - 1, _SPACE, "u8"), symbols, np.full(int(symbols[-1] != _SPACE), _SPACE, "u8")])
        code = np.zeros(len(symbols) - ORDER + 1, "u8")
        for i in range(ORDER):
            code = code << np.uint64(BITS) | symbols[i : i + len(code)]
        codes.append(code)
    if not codes:
        return np.empty(0, "u8"), np.empty(0, "i8")
    return np.unique(np.concatenate(codes), return_counts=True)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([p[1] for p in parts])).astype("i8")


class KneserNey:
    """Interpolated Kneser-Ney model over four-gram codes and their counts."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.levels = []  # from four-grams to single symbols: codes, log-probabilities, contexts, log-weights
        for size in range(ORDER, 0, -1):
            contexts, where = np.unique(codes >> np.uint64(BITS), return_inverse=True)
            total = np.bincount(where, counts)
            kinds = np.bincount(where)
            self.levels.append((codes, counts, where, contexts, total, np.log(DISCOUNT * kinds / total)))
            # Shorter n-grams count the different symbols that stand before them.
            codes, counts = np.unique(codes & np.uint64((1 << BITS * (size - 1)) - 1), return_counts=True)
        for i in reversed(range(ORDER)):
            codes, counts, where, contexts, total, weight = self.levels[i]
            below = self.log_prob(codes & np.uint64((1 << BITS * (ORDER - i - 1)) - 1), i + 1)
            log = np.logaddexp(np.log(np.maximum(counts - DISCOUNT, 1e-12) / total[where]), weight[where] + below)
            self.levels[i] = (codes, log, contexts, weight)

    def log_prob(self, codes: np.ndarray, level: int = 0) -> np.ndarray:
        """Log-probability of each n-gram's last symbol after the ones before it."""
        if level == ORDER:
            return np.full(len(codes), -BITS * np.log(2))  # any symbol
        known, log, contexts, weight = self.levels[level]
        at, hit = find(known, codes)
        out = np.where(hit, log[at], 0.0)
        if not hit.all():
            missed = codes[~hit]
            above, seen = find(contexts, missed >> np.uint64(BITS))
            rest = self.log_prob(missed & np.uint64((1 << BITS * (ORDER - level - 1)) - 1), level + 1)
            out[~hit] = np.where(seen, weight[above], 0.0) + rest
        return out


def find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where codes stand in a sorted table, and whether they do."""
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return at, table[at] == codes


class LanguageModels:
    """Models of all languages, with a joint table of what each gives the most frequent four-grams."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.models = [KneserNey(*counts[language]) for language in self.languages]
        codes, total = _merged(list(counts.values()))
        frequent = np.argsort(-total, kind="stable")[: max(1, PREPARED // len(counts))]
        self.codes = np.sort(codes[frequent])
        self.table = np.stack([model.log_prob(self.codes) for model in self.models], axis=1)

    def identify(self, text: str | None) -> tuple[str, float, float | None]:
        """Language, score from 0 to 1 and cross-entropy per character of a text."""
        codes, counts = grams(text or "")
        if not len(codes):
            return UNKNOWN, 0.0, None
        at, hit = find(self.codes, codes)
        sums = counts[hit] @ self.table[at[hit]]
        if not hit.all():
            sums = sums + np.array([counts[~hit] @ model.log_prob(codes[~hit]) for model in self.models])
        n = counts.sum()
        entropy = -sums / n
        best = int(entropy.argmin())
        score = 1 / np.exp((entropy[best] - entropy) * min(n, EVIDENCE)).sum()
        return self.languages[best], float(score), float(entropy[best])


def train(docs: DataFrame) -> LanguageModels | None:
    """Learn a model for each ``lang`` from the whole ``text`` of all documents that have both.

    None without labelled text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                found = grams(text.as_py())
                if len(found[0]):
                    parts.setdefault(lang.as_py(), []).append(found)
                    held += len(found[0])
                if held > 2_000_000:
                    parts = {key: [_merged(value)] for key, value in parts.items()}
                    held = 0  # counts what came since: distinct four-grams level off
        for lang, found in parts.items():
            codes, counts = _merged(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes)), pa.array(codes.view("i8")), pa.array(counts)], names=["lang", "gram", "n"]
            )

    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counted = labelled.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    if not table.num_rows:
        return None
    langs = table["lang"].combine_chunks().dictionary_encode()
    which, codes, n = langs.indices.to_numpy(), table["gram"].to_numpy().view("u8"), table["n"].to_numpy()
    rows = np.split(np.lexsort((codes, which)), np.cumsum(np.bincount(which))[:-1])
    counts = {lang: (codes[own], n[own]) for lang, own in zip(langs.dictionary.to_pylist(), rows)}
    return LanguageModels(counts)


def predict(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``cross_entropy`` from nothing but the ``text``.

    A text that is NULL or has no letter is ``und`` with score 0 and no
    cross-entropy; so is every text if there are no models. Input columns of
    these names are replaced.
    """
    names = ["lang_pred", "score", "cross_entropy"]
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            rows = [known.identify(text.as_py()) if known else (UNKNOWN, 0.0, None) for text in texts]
            columns = zip(*rows) if rows else [()] * 3
            kinds = pa.string(), pa.float64(), pa.float64()
            yield pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    found = arrow_udf(run, "lang_pred string, score double, cross_entropy double").asNondeterministic()
    return docs.withColumn("_found", found(F.col("text"))).select(*[c for c in docs.columns if c not in names], "_found.*")


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predict every document's language with models learnt from those not held out.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. Returns ``doc_id``,
    ``held_out``, ``lang_pred``, ``score``, ``cross_entropy`` and
    ``accepted``: whether the cross-entropy is one that nearly all labelled
    texts of that language keep. Documents without language are not learnt
    from. Repeated rows are judged alike.
    """
    work_root(docs.sparkSession)
    held_out = F.coalesce(held_out, F.lit(False))
    marked = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    models = train(marked.where(~F.col("held_out")))
    judged = predict(marked, models).drop("text").checkpoint()
    limits = (
        judged.where(~F.col("held_out") & (F.col("lang") == F.col("lang_pred")))
        .groupBy("lang_pred")
        .agg(F.percentile_approx("cross_entropy", ACCEPTED, 10_000).alias("_limit"))
    )
    accepted = F.coalesce(F.col("cross_entropy") <= F.col("_limit"), F.lit(False))
    return judged.join(F.broadcast(limits), "lang_pred", "left").select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", accepted.alias("accepted")
    )
