"""Find licence notices with ordered signature rules.

Texts are normalised to lower-case words and digits with one space between.
A rule is a regular expression over that form with a label, a priority and
keywords; it runs only on texts that hold all its keywords. Where detections
overlap, one that lies within another of the same or a higher priority is
suppressed. Three base phrases are always reported, wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pinsight.llm.columns import OTHERS, bring_back, set_aside

#: Phrases that are always reported, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_VERSION = r"(?: (?:version|v))?"
#: Label of each licence and how texts name it, in normalised form.
LICENSES = {
    "afl-3.0": rf"academic free license{_VERSION} 3(?: 0)?|afl 3(?: 0)?",
    "agpl-3.0": rf"(?:gnu )?affero general public license(?:{_VERSION} 3(?: 0)?)?|agpl(?: ?v?3(?: 0)?)?",
    "apache-1.1": rf"apache (?:software )?license{_VERSION} 1 1|apache 1 1",
    "apache-2.0": rf"apache (?:software )?license(?:{_VERSION} 2(?: 0)?)?|apache 2(?: 0)?",
    "artistic-2.0": rf"artistic license(?:{_VERSION} 2(?: 0)?)?|artistic 2(?: 0)?",
    "bsd-2-clause": r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)(?: license)?",
    "bsd-3-clause": r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)?",
    "bsd-4-clause": r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?",
    "bsl-1.0": rf"boost software license(?:{_VERSION} 1(?: 0)?)?|bsl 1 0",
    "busl-1.1": rf"business source license(?:{_VERSION} 1 1)?|busl 1 1",
    "cc0-1.0": r"cc0(?: 1 0)?(?: universal)?|creative commons zero(?: v?1 0)?(?: universal)?",
    "cc-by-3.0": r"(?:cc by|creative commons attribution)(?: license)? 3 0(?: unported)?",
    "cc-by-4.0": r"(?:cc by|creative commons attribution)(?: license)? 4 0(?: international)?",
    "cc-by-nc-4.0": r"(?:cc by nc|creative commons attribution non ?commercial) 4 0(?: international)?",
    "cc-by-nc-nd-4.0": r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s) 4 0(?: international)?",
    "cc-by-nc-sa-4.0": r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike) 4 0(?: international)?",
    "cc-by-nd-4.0": r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s) 4 0(?: international)?",
    "cc-by-sa-3.0": r"(?:cc by sa|creative commons attribution share ?alike) 3 0(?: unported)?",
    "cc-by-sa-4.0": r"(?:cc by sa|creative commons attribution share ?alike) 4 0(?: international)?",
    "cddl-1.0": rf"common development and distribution license(?:{_VERSION} 1 0)?|cddl(?: 1 0)?",
    "cecill-2.1": rf"cecill(?: free software)?(?: license)?(?:{_VERSION} 2 1)?",
    "epl-1.0": rf"eclipse public license{_VERSION} 1(?: 0)?|epl 1 0",
    "epl-2.0": rf"eclipse public license(?:{_VERSION} 2(?: 0)?)?|epl 2 0",
    "eupl-1.2": rf"european union public licen[cs]e(?:{_VERSION} 1 2)?|eupl(?: 1 2)?",
    "gfdl-1.3": rf"(?:gnu )?free documentation license(?:{_VERSION} 1 3)?|gfdl(?: 1 3)?",
    "gpl-2.0": rf"(?:gnu )?general public license{_VERSION} 2(?: 0)?|(?:gnu )?gpl ?v?2(?: 0)?",
    "gpl-3.0": rf"(?:gnu )?general public license{_VERSION} 3(?: 0)?|(?:gnu )?gpl ?v?3(?: 0)?",
    "isc": r"isc",
    "lgpl-2.1": rf"(?:gnu )?(?:lesser|library) general public license{_VERSION} 2(?: 1)?|lgpl ?v?2(?: 1)?",
    "lgpl-3.0": rf"(?:gnu )?lesser general public license{_VERSION} 3(?: 0)?|lgpl ?v?3(?: 0)?",
    "mit": r"mit|expat",
    "mpl-1.1": rf"mozilla public license{_VERSION} 1 1|mpl 1 1",
    "mpl-2.0": rf"mozilla public license(?:{_VERSION} 2(?: 0)?)?|mpl 2(?: 0)?",
    "ms-pl": r"microsoft public license|ms pl",
    "odbl-1.0": r"open (?:data commons open )?database license(?: v?1 0)?|odbl(?: 1 0)?",
    "ofl-1.1": rf"(?:sil )?open font license(?:{_VERSION} 1 1)?|ofl 1 1",
    "php-3.01": rf"php license(?:{_VERSION} 3 01)?",
    "psf-2.0": r"(?:python software foundation|psf) license(?: version 2)?",
    "unlicense": r"(?:the )?unlicense",
    "wtfpl": r"wtfpl|do what the fuck you want to public license",
    "zlib": r"zlib(?: libpng)?",
    "zpl-2.1": rf"zope public license(?:{_VERSION} 2 1)?|zpl 2 1",
}
#: Words that every mention of a licence has one of.
NAME_WORDS = {
    "afl-3.0": ("academic free", "afl"),
    "agpl-3.0": ("affero", "agpl"),
    "apache-1.1": ("apache",),
    "apache-2.0": ("apache",),
    "artistic-2.0": ("artistic",),
    "bsd-2-clause": ("bsd",),
    "bsd-3-clause": ("bsd",),
    "bsd-4-clause": ("bsd",),
    "bsl-1.0": ("boost", "bsl"),
    "busl-1.1": ("business source", "busl"),
    "cc0-1.0": ("cc0", "commons zero"),
    "cc-by-3.0": ("cc by", "commons attribution"),
    "cc-by-4.0": ("cc by", "commons attribution"),
    "cc-by-nc-4.0": ("cc by nc", "commons attribution non"),
    "cc-by-nc-nd-4.0": ("cc by nc nd", "commons attribution non"),
    "cc-by-nc-sa-4.0": ("cc by nc sa", "commons attribution non"),
    "cc-by-nd-4.0": ("cc by nd", "commons attribution no"),
    "cc-by-sa-3.0": ("cc by sa", "commons attribution share"),
    "cc-by-sa-4.0": ("cc by sa", "commons attribution share"),
    "cddl-1.0": ("common development", "cddl"),
    "cecill-2.1": ("cecill",),
    "epl-1.0": ("eclipse", "epl"),
    "epl-2.0": ("eclipse", "epl"),
    "eupl-1.2": ("european union public", "eupl"),
    "gfdl-1.3": ("free documentation", "gfdl"),
    "gpl-2.0": ("general public", "gpl"),
    "gpl-3.0": ("general public", "gpl"),
    "isc": (" isc ",),
    "lgpl-2.1": ("lesser general", "library general", "lgpl"),
    "lgpl-3.0": ("lesser general", "lgpl"),
    "mit": (" mit ", " expat "),
    "mpl-1.1": ("mozilla", "mpl"),
    "mpl-2.0": ("mozilla", "mpl"),
    "ms-pl": ("microsoft public", "ms pl"),
    "odbl-1.0": ("database license", "odbl"),
    "ofl-1.1": ("open font", "ofl"),
    "php-3.01": ("php",),
    "psf-2.0": ("python software", "psf"),
    "unlicense": ("unlicense",),
    "wtfpl": ("wtfpl", "what the fuck"),
    "zlib": ("zlib",),
    "zpl-2.1": ("zope", "zpl"),
}
#: Licences whose names are words or institutions too. Where only the name would tell, "license" must follow.
AMBIGUOUS = ("isc", "mit", "psf-2.0")
#: Openings that point to a licence by its name alone.
POINTERS = ("subject to", "governed by", "see", "read")
#: How a text applies a licence: pattern around its name, priority, confidence, keywords that every match holds.
#: ``{named}`` is the name with "license" behind it, which only ambiguous names need.
PHRASINGS = (
    (r"spdx license identifier (?:{name})", 5, 1.0, ("spdx",)),
    (r"(?:licensed|distributed|released|published|available|covered|provided) under (?:the )?(?:terms of )?(?:the )?(?:{name})(?: license)?", 4, 0.95, ("under",)),
    (r"(?:terms|conditions) (?:and conditions )?of (?:the )?{named}", 3, 0.85, ("of",)),
    *((rf"{pointer} (?:the )?{{named}}", 3, 0.7, (pointer,)) for pointer in POINTERS),
    (r"(?:a|an|the|our|this) (?:{name}) licensed? (?:work|project|software|code|library|file|document|page|text)", 3, 0.8, ("license",)),
    (r"(?:{name}) license", 2, 0.6, ("license",)),
    (r"license (?:is )?(?:{name})", 2, 0.7, ("license",)),
)
#: Notices that name no licence: label, pattern, priority, confidence, keywords.
NOTICES = (
    ("copyright", r"copyright (?:c )?(?:by )?(?:19|20)\d\d", 2, 0.6, ("copyright",)),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", 5, 1.0, ("permission", "hereby")),
    ("bsd", r"redistribution and use in source and binary forms", 5, 0.9, ("redistribution", "binary")),
    ("public-domain", r"(?:dedicated to|released into|placed in) the public domain", 4, 0.9, ("public", "domain")),
    ("proprietary", r"(?:confidential and proprietary|proprietary and confidential)", 4, 0.8, ("proprietary",)),
    ("no-warranty", r"provided as is without warranty", 1, 0.4, ("warranty",)),
    ("cc", r"licensed under a creative commons", 3, 0.6, ("creative", "commons")),
)

_SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_CAPITALS = bytes(range(0x41, 0x5B))
_NORMAL = bytes.maketrans(_SEPARATORS + _CAPITALS, b" " * len(_SEPARATORS) + _CAPITALS.lower())


@dataclass(frozen=True)
class Signature:
    """A regular expression over normalised text and what it detects."""

    label: str
    pattern: str
    priority: int
    confidence: float
    keywords: tuple[str, ...] = ()
    names: tuple[str, ...] = ("",)

    @cached_property
    def compiled(self) -> re.Pattern[bytes]:
        return re.compile(f"(?<= )(?:{self.pattern})(?= )".encode())

    @cached_property
    def needed(self) -> tuple[tuple[bytes, ...], ...]:
        """Every match holds one text of each group."""
        return tuple(tuple(text.encode() for text in group) for group in (self.names, *[(word,) for word in self.keywords]))


def _named(label: str) -> str:
    """Pattern of a licence's name where nothing else tells that it is one."""
    return f"(?:{LICENSES[label]}) license" if label in AMBIGUOUS else f"(?:{LICENSES[label]})(?: license)?"


def signatures() -> tuple[Signature, ...]:
    """All rules, the highest priority first: each phrasing for each licence, then the notices."""
    found = [
        Signature(label, phrasing.format(name=name, named=_named(label)), priority, confidence, keywords, NAME_WORDS[label])
        for label, name in LICENSES.items()
        for phrasing, priority, confidence, keywords in PHRASINGS
    ]
    found += [Signature(*notice) for notice in NOTICES]
    return tuple(sorted(found, key=lambda rule: -rule.priority))


#: Any text that a rule can match holds one of these.
GATE = re.compile(
    "licen[cs]e|spdx|copyright|permission|redistribution|public domain|proprietary|warranty| under | terms of | conditions of "
    f"| (?:{'|'.join(POINTERS)}) (?:the )?(?:{'|'.join(map(_named, LICENSES))}) ".encode()
)


@dataclass(frozen=True)
class Detection:
    label: str
    start: int
    end: int
    priority: int
    confidence: float


def normalised(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_NORMAL).split()


def phrase_starts(joined: bytes, phrase: str) -> list[int]:
    """Word positions at which a phrase stands in words joined, and framed, by spaces."""
    wanted, found, at, word = f" {phrase} ".encode(), [], 0, 0
    while (stands := joined.find(wanted, at)) >= 0:
        word += joined.count(b" ", at, stands)
        found.append(word)
        at, word = stands + 1, word + 1
    return found


def detect(joined: bytes, rules: Sequence[Signature]) -> list[Detection]:
    """Detections that no other one of at least their priority contains."""
    if not GATE.search(joined):
        return []
    present: dict[bytes, bool] = {}

    def has(word: bytes) -> bool:
        if word not in present:
            present[word] = word in joined
        return present[word]

    found = [
        Detection(rule.label, m.start(), m.end(), rule.priority, rule.confidence)
        for rule in rules
        if all(any(map(has, group)) for group in rule.needed)
        for m in rule.compiled.finditer(joined)
    ]
    # Whatever contains a detection comes before it; of equal places, the highest priority first.
    found.sort(key=lambda d: (d.start, -d.end, -d.priority, d.label))
    out: list[Detection] = []
    reach: dict[int, int] = {}  # how far the detections of each priority go
    for d in found:
        if all(end < d.end for priority, end in reach.items() if priority >= d.priority):
            out.append(d)
        reach[d.priority] = max(reach.get(d.priority, 0), d.end)
    return out


_FIELDS = (
    ("n_words", pa.int64(), "bigint"),
    ("n_base", pa.int64(), "bigint"),
    ("first_word", pa.int64(), "bigint"),
    ("last_word", pa.int64(), "bigint"),
    ("base_labels", pa.string(), "string"),
    ("labels", pa.string(), "string"),
    ("score", pa.float64(), "double"),
)


def scan(text: str | None, rules: Sequence[Signature]) -> tuple:
    """One text's row of results, in the order of ``scan_licenses``' columns."""
    words = normalised(text)
    joined = b" " + b" ".join(words) + b" "
    starts = {label: phrase_starts(joined, phrase) for phrase, label in BASE_PHRASES.items()}
    places = [start for found in starts.values() for start in found]
    base = {label for label, found in starts.items() if found}
    detected = detect(joined, rules)
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | {d.label for d in detected})),
        max([0.5 * bool(base), *(d.confidence for d in detected)]),
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the licence notices found in the whole ``text`` of every document.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often
    base phrases stand in the text and their first and last position in words
    (NULL without any); ``base_labels`` and ``labels``, comma-joined; and
    ``score``, the confidence of the surest detection. Input columns of these
    names are replaced. NULL counts as an empty text, without labels.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = signatures()
        for texts in batches:
            rows = [scan(text.as_py(), rules) for text in texts]
            columns = zip(*rows) if rows else [()] * len(_FIELDS)
            yield pa.StructArray.from_arrays([pa.array(c, f[1]) for c, f in zip(columns, _FIELDS)], names=[f[0] for f in _FIELDS])

    found = arrow_udf(run, ", ".join(f"{name} {kind}" for name, _, kind in _FIELDS)).asNondeterministic()
    names = [f[0] for f in _FIELDS]
    scanned = set_aside(docs, "text").withColumn("_found", found(F.col("text")))
    return bring_back(scanned.select("text", OTHERS, "_found.*"), docs.columns, *names)
