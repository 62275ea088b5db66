"""Secret scanning that links the parts of multipart credentials.

Strong patterns (assignments to secret names, access key ids, long hexadecimal
strings) are reported wherever they stand.  Weaker candidates, a mixed string
that could be a key or a host that could be where it is used, mean nothing
alone.  An access identifier and a secret within one scope make a credential, and
an endpoint near both is reported as a further part of it.  Parts meet by an
interval join on their offsets that asks only whether a partner exists, so a text
full of candidates costs no more than its length.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.rows import documents

#: Strong patterns: kind, pattern, the group that is measured, its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]{14,}"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
#: Weak candidates: user names or key ids, keys of mixed characters, and hosts.
IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|client_?id|access_?key(?:_?id)?|account)["']?\x20*[:=]\x20*["']?([\w.@-]{4,})""",
                        re.IGNORECASE | re.ASCII)
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"(?:[a-z][a-z0-9+]{1,15}://[^\s\"'<>]{4,}|(?<![^\W_])(?:host|endpoint|server)[\"']?\x20*[:=]\x20*[\"']?[\w.:-]{4,})",
                      re.IGNORECASE | re.ASCII)

#: Characters between two parts of one credential at most.
SCOPE = 400

Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    """Matches of the strong patterns; each pattern's matches don't overlap, and
    a match that is too short is dropped, not tried again."""
    return [(kind, m.start(), m.end()) for kind, pattern, group, least in PATTERNS
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def _mixed(token: str) -> bool:
    """Digits, capitals and small letters together, as random keys have."""
    return any(c.isdigit() for c in token) and token.lower() != token != token.upper()


def linked_spans(text: str, strong: list[Span], scope: int = SCOPE) -> list[Span]:
    """The weak candidates that belong to a credential: ``identifier`` and
    ``key`` spans with the other in ``scope``, and ``endpoint`` spans with both.

    One string is not both parts, as in ``access_key: <key>``, unless an endpoint
    is in ``scope`` too.
    """
    identifiers = [("identifier", m.start(), m.end()) for m in IDENTIFIER.finditer(text)]
    if not identifiers and all(s[0] != "access" for s in strong):
        return []
    endpoints = [("endpoint", m.start(), m.end()) for m in ENDPOINT.finditer(text)]
    keys = [("key", m.start(), m.end()) for m in SECRET.finditer(text) if _mixed(m[0])]
    taken = sorted((a, b) for _, a, b in strong)
    reach = list(accumulate((b for _, b in taken), max))
    parts = {
        "identifier": identifiers + [s for s in strong if s[0] == "access"],
        "key": keys + [s for s in strong if s[0] != "access"],
        "endpoint": endpoints,
    }
    starts = {part: sorted(s[1] for s in spans) for part, spans in parts.items()}
    ends = {part: sorted(s[2] for s in spans) for part, spans in parts.items()}

    def meets(span: Span, part: str) -> bool:
        at = bisect_left(starts[part], span[1] - scope)
        return at < len(starts[part]) and starts[part][at] <= span[2] + scope

    def meets_apart(span: Span, part: str) -> bool:
        after, before = bisect_left(starts[part], span[2]), bisect_right(ends[part], span[1])
        return (after < len(starts[part]) and starts[part][after] <= span[2] + scope
                or before > 0 and ends[part][before - 1] >= span[1] - scope)

    def belongs(span: Span) -> bool:
        if span[0] == "endpoint":
            return meets(span, "identifier") and meets(span, "key")
        other = "key" if span[0] == "identifier" else "identifier"
        return meets_apart(span, other) or meets(span, other) and meets(span, "endpoint")

    def reported(span: Span) -> bool:
        at = bisect_left(taken, (span[2],))
        return at > 0 and reach[at - 1] > span[1]

    return [s for s in identifiers + keys + endpoints if not reported(s) and belongs(s)]


def scan(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id, spans`` per row of ``docs``: an array of ``kind, start, end,
    linked``, in characters from 0, the end exclusive, by start.

    ``linked`` marks weak candidates that belong to a credential.  NULL and
    empty texts have no spans; every row is scanned by itself.
    """
    kinds = [p[0] for p in PATTERNS] + ["identifier", "key", "endpoint"]
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("linked", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                strong = strong_spans(text or "")
                weak = linked_spans(text or "", strong, scope)
                found.append([{"kind": k, "start": a, "end": b, "linked": i >= len(strong)} for i, (k, a, b) in sorted(
                    enumerate(strong + weak), key=lambda s: (s[1][1], kinds.index(s[1][0])))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind string, start int, end int, linked boolean>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the documents table, counted and as ``kind:start:end`` lists."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("spans", lambda s: ~s["linked"])
    return scan(documents(spark, folder)).select(
        "doc_id", *[count(kind) for kind, *_ in PATTERNS], F.sha2(joined(strong), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
