"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, digits, URL schemes and context
keywords. Parsers then inspect only the text around those anchors. No shuffle is required.
"""

from collections import defaultdict
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.batches import with_arrow_columns
from meterworks.llm.documents import sanitize_text, rewrite_text
from meterworks.llm.pii.parsers import PII_KINDS

Span = tuple[str, int, int]


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``pii`` array of (``kind``, ``start``, ``end``) spans, in ``PII_KINDS`` order.

    Offsets are in code points, with an exclusive end. Spans of the same kind are leftmost,
    non-overlapping matches, and a candidate that fails validation is not rescanned for a shorter
    match. Spans of different kinds may overlap; if several kinds match the same span, the first
    kind takes precedence. Null or empty text yields no spans.
    """
    scanner = PiiScanner()

    def scan_batch(texts: pa.Array) -> list[list[list[Span]]]:
        return [[scanner.spans(text) for text in texts.to_pylist()]]

    schema = "pii array<struct<kind: string, start: int, end: int>>"
    return with_arrow_columns(docs, sanitize_text(), scan_batch, schema)


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace PII with a placeholder for its kind, such as ``[EMAIL]``, and update ``n_chars``.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the
    longest. No rows are dropped. Documents without PII, including null texts, are unchanged.
    """
    scanner = PiiScanner()

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        return [[_redact(text, scanner.spans(text)) for text in texts.to_pylist()]]

    def add_redacted_column(texts: DataFrame) -> DataFrame:
        return with_arrow_columns(
            texts, sanitize_text(), redact_batch, "redacted string"
        )

    return rewrite_text(docs, add_redacted_column, F.col("redacted"))


class PiiScanner:
    """PII scanner backed by an Aho-Corasick automaton that maps anchors to candidate kinds."""

    def __init__(self) -> None:
        kinds_by_anchor = defaultdict(list)
        for name, kind in PII_KINDS.items():
            for anchor in kind.anchors:
                kinds_by_anchor[anchor].append(name)
        self._anchors = ahocorasick.Automaton()
        for anchor, names in kinds_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), names))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans found in the text."""
        cursors = dict.fromkeys(PII_KINDS, 0)
        spans_by_kind = {name: [] for name in PII_KINDS}
        # Lowercasing bytes only affects ASCII letters, so offsets are preserved.
        for last, (length, names) in self._anchors.iter(text.encode().lower().decode()):
            anchor_start = last + 1 - length
            for name in names:
                if anchor_start >= cursors[name]:
                    start, cursors[name] = PII_KINDS[name].parse(
                        text, anchor_start, last + 1, cursors[name]
                    )
                    if start is not None:
                        spans_by_kind[name].append((name, start, cursors[name]))
        unique_spans: dict[tuple[int, int], Span] = {}
        for span in chain.from_iterable(spans_by_kind.values()):
            unique_spans.setdefault(span[1:], span)
        return list(unique_spans.values())


def _redact(text: str, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if spans else None
