"""Short licence notices in whole texts, exact and with small edits.

A notice of which at most ``k`` letters may be changed, added or missing
contains, when cut into ``k + 1`` pieces, at least one piece unchanged. One
automaton over the pieces of all notices finds these seeds in a single pass;
only around a seed does a bounded-error expression check the whole notice and
give its span. Texts without a seed are never looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves when their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Longer notices, matched with up to the given number of edited letters.
NOTICES = [
    ("gnu general public license", "gpl", 3),
    ("gnu lesser general public license", "lgpl", 3),
    ("licensed under the apache license", "apache", 3),
    ("creative commons attribution", "cc-by", 3),
    ("released under the mit license", "mit", 3),
    ("permission is hereby granted free of charge", "mit", 4),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("mozilla public license", "mpl", 2),
    ("all rights reserved", "proprietary", 2),
]

SPAN = "struct<label:string,first_word:long,words:long,edits:int>"
SCHEMA = f"id {{id_type}}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<{SPAN}>"

# ASCII letters in lower case, digits and all bytes of other letters; the rest parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass
class Scanner:
    """The seed automaton and the expressions; built once per task."""

    notices: list[tuple[str, str, int]]

    def __post_init__(self):
        import ahocorasick
        import regex

        self.seeds = ahocorasick.Automaton()
        self.checks = []
        found: dict[str, list[tuple[int, int]]] = {}
        for k, (notice, _, edits) in enumerate(self.notices):
            self.checks.append(regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={edits}}}"))
            cuts = [round(i * len(notice) / (edits + 1)) for i in range(edits + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                found.setdefault(notice[a:b], []).append((k, a))
        for piece, places in found.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()

    def edited(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """``(notice, start, end, edits)`` of each place of ``text`` where a notice stands with its allowed edits."""
        windows: dict[int, list[list[int]]] = {}
        for end, (size, places) in self.seeds.iter(text):
            for k, before in places:
                edits, length = self.notices[k][2], len(self.notices[k][0])
                start = end + 1 - size - before
                window = [max(0, start - edits), start + length + edits]
                known = windows.setdefault(k, [])
                if known and window[0] <= known[-1][1]:
                    known[-1][1] = max(known[-1][1], window[1])
                else:
                    known.append(window)
        for k, places in windows.items():
            for start, end in places:
                # The best match of a window comes first; others may stand before it as well as behind it.
                parts = [(start, min(end, len(text)))]
                while parts:
                    a, b = parts.pop()
                    if b - a >= len(self.notices[k][0]) - self.notices[k][2] and (m := self.checks[k].search(text, a, b)):
                        yield k, m.start(), m.end(), sum(m.fuzzy_counts)
                        parts += [(a, m.start()), (m.end(), b)]


def _places(text: bytes, phrase: bytes) -> list[int]:
    """Every start of ``phrase`` between word borders; ``text`` begins and ends with a space."""
    found, at = [], text.find(b" " + phrase + b" ")
    while at >= 0:
        found.append(at + 1)
        at = text.find(b" " + phrase + b" ", at + 1)
    return found


def scan(text: str | None, scanner: Scanner) -> dict:
    words = (text or "").encode().translate(WORD_BYTES).split()
    joined = b" " + b" ".join(words) + b" "
    base = {p: _places(joined, p.encode()) for p in PHRASES}
    # Every word follows a space, so the spaces before a place give its word's number.
    spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts = (np.searchsorted(spaces, sorted(at for places in base.values() for at in places)) - 1).tolist()
    labels = {PHRASES[p] for p, places in base.items() if places}
    spans = []
    plain = joined.decode()
    if len(plain) < len(joined):
        spaces = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), dtype=np.uint32) == 32)
    for k, start, end, edits in scanner.edited(plain):
        found = plain[start:end]
        first = int(np.searchsorted(spaces, start + len(found) - len(found.lstrip()))) - 1
        spans.append({"label": scanner.notices[k][1], "first_word": first, "words": len(found.split()), "edits": edits})
    closest = max((1 - s["edits"] / 10 for s in spans), default=0.0)
    every = labels | {s["label"] for s in spans}
    return {
        "n_words": len(words),
        "n_base": len(starts),
        "first_word": starts[0] if starts else None,
        "last_word": starts[-1] if starts else None,
        "base_labels": ",".join(sorted(labels)),
        "labels": ",".join(sorted(every)),
        "score": 1.0 if labels else closest,
        "spans": sorted(spans, key=lambda s: (s["first_word"], s["label"])),
    }


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str, int]] = NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the licences that its text names.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case. ``n_base`` counts the places of the plain phrases, with
    ``first_word`` and ``last_word`` their first and last start (null without
    any) and ``base_labels`` their licences. ``labels`` adds the licences of
    notices found with edits, whose places are in ``spans``. ``score`` is 1 for
    a plain phrase, less for each edited letter, and 0 without any notice. A
    null text counts as empty. Repeated rows are scanned each; an empty table
    gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def scanned(batches):
        scanner = Scanner(notices)
        kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
        kinds["spans"] = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("edits", pa.int32())]))
        for batch in batches:
            found = [scan(t.as_py(), scanner) for t in batch.column(1)]
            columns = [batch.column(0), *(pa.array([x[name] for x in found], kind) for name, kind in kinds.items())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *kinds])

    return rows.mapInArrow(scanned, SCHEMA.format(id_type=rows.schema["id"].dataType.simpleString())).withColumnRenamed("id", id_column)
