"""Quality rules as a short-circuit cascade.

A rule looks at one text and may reject it; a text is kept if no rule does.
Each task first runs all rules on a sample of its texts and notes what each
costs and how much it rejects. From then on it tries the rules in the order of
rejections per second and stops at the first that rejects. The order changes
the cost only, never a verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pinsight.llm.columns import OTHERS, bring_back, set_aside

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"


class TextMeasures:
    """What rules ask about a text, each worked out when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that have a word."""
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in three-word windows that the text has twice or more."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        if len(set(windows)) == len(windows):
            return 0
        seen, covered, end = Counter(windows), 0, 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered

    @cached_property
    def n_letter_words(self) -> int:
        """Words with a letter; any byte outside ASCII counts as one."""
        return sum(not word.translate(None, LETTERS) == word for word in self.words)

    @cached_property
    def upper_share(self) -> float:
        """Capitals among the ASCII letters."""
        text = self.text.encode()
        upper = len(text) - len(text.translate(None, CAPITALS))
        lower = len(text) - len(text.translate(None, CAPITALS.lower()))
        return upper / max(1, upper + lower)


CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + CAPITALS.lower() + bytes(range(128, 256))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMeasures], bool]


BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 50),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)

RULES = (
    Rule("many_symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("odd_word_length", lambda t: not 2.5 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("few_letter_words", lambda t: 100 * t.n_letter_words < 80 * t.n_words),
    Rule("capitals", lambda t: t.upper_share > 0.5),
)


class Cascade:
    """Rules in the order of rejections per second, as measured on the first texts."""

    def __init__(self, rules: Sequence[Rule], sample: int = 200):
        self.rules, self.left = list(rules), sample
        self.cost = dict.fromkeys(self.rules, 1e-9)
        self.rejected = dict.fromkeys(self.rules, 0)

    def rejecting(self, text: TextMeasures) -> str | None:
        """Name of a rule that rejects the text, or None."""
        if self.left <= 0:
            return next((rule.name for rule in self.rules if rule.rejects(text)), None)
        found = [rule.name for rule in self.rules if self._measured(rule, text)]
        self.left -= 1
        if not self.left:
            self.rules.sort(key=lambda rule: -self.rejected[rule] / self.cost[rule])
        return found[0] if found else None

    def _measured(self, rule: Rule, text: TextMeasures) -> bool:
        fresh = TextMeasures(text.text)  # pays for all that the rule needs
        began = time.perf_counter()
        out = rule.rejects(fresh)
        self.cost[rule] += time.perf_counter() - began
        self.rejected[rule] += out
        return out


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _verdicts(rules: Sequence[Rule], base: Sequence[Rule], measures: bool, sample: int):
    """Column function from a text to its verdict, with its measures if wanted."""
    fields = [*[(m, pa.int64()) for m in (MEASURES if measures else ())], ("base_failed", pa.bool_()), ("kept", pa.bool_())]
    ddl = ", ".join(f"{name} {'bigint' if kind == pa.int64() else 'boolean'}" for name, kind in fields)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first, rest = Cascade(base, sample), Cascade(rules, sample)
        for texts in batches:
            rows = []
            for text in texts:
                t = TextMeasures(text.as_py())
                failed = first.rejecting(t) is not None
                kept = not failed and rest.rejecting(t) is None
                rows.append((*[getattr(t, m) for m in (MEASURES if measures else ())], failed, kept))
            columns = zip(*rows) if rows else [()] * len(fields)
            yield pa.StructArray.from_arrays(
                [pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], names=[n for n, _ in fields]
            )

    return arrow_udf(judge, ddl).asNondeterministic()  # else a filter on it runs it again


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base: Sequence[Rule] = BASE_RULES,
    measures: bool = True,
    sample: int = 200,
) -> DataFrame:
    """Add the verdict of the quality rules to each document.

    ``docs`` has a ``text``. Adds ``base_failed`` (a base rule rejects the
    text), ``kept`` (no rule does) and, with ``measures``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``;
    input columns of these names are replaced. NULL counts as an empty text,
    which the base rules reject. Every row is judged by itself, so repeated
    rows get equal verdicts and an empty table stays empty.
    """
    names = [*(MEASURES if measures else ()), "base_failed", "kept"]
    judged = set_aside(docs, "text").withColumn("_verdict", _verdicts(rules, base, measures, sample)(F.col("text")))
    return bring_back(judged.select("text", OTHERS, "_verdict.*"), docs.columns, *names)
