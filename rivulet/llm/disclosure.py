"""Sanitisation of personal data and of the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  Removing them is not enough where the words around them, such as a
name, point to the same person.  How strongly a term reveals an entity is
estimated from the whole corpus as their pointwise mutual information, as a share
of the information in the entity itself: 1 means that the term occurs only near
it.  Terms over a threshold are reported like the entities they disclose.  Copies
of a text count once, so the estimate doesn't change with their number.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.rows import documents, row_key, stored

KINDS = ("email", "ip", "card", "phone", "term")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: An address starts where its first number does.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")

#: Words on either side of an entity that count as near it.
NEAR = 8

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """From sign to sign, so that long runs without one are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def entities(text: str) -> list[Span]:
    """``kind, start, end`` of the personal data in a text, by kind and start.
    Matches of a kind don't overlap; one that fails its check is dropped."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def entity_name(text: str, span: Span) -> str:
    """The same for each way to write an entity."""
    kind, a, b = span
    return f"{kind} {text[a:b].lower() if kind == 'email' else _digits(text[a:b]) if kind != 'ip' else text[a:b]}"


def free_words(text: str, found: list[Span]) -> Iterator[re.Match]:
    """The words of a text that lie in none of the entities ``found``."""
    parts, at = [], 0
    for _, a, b in sorted(found, key=lambda s: s[1]):
        if b > at:
            parts += [text[at:a], "0" * (b - max(a, at))]
            at = b
    return WORD.finditer("".join(parts) + text[at:])


def surroundings(text: str, found: list[Span]) -> dict[tuple[str, str], set[int]]:
    """By ``entity, term``, where the words near each entity start, leaving out
    words inside entities."""
    near = defaultdict(set)
    words = list(free_words(text, found)) if found else []
    starts = [m.start() for m in words]
    for span in found:
        entity = entity_name(text, span)
        before, after = bisect_left(starts, span[1]), bisect_left(starts, span[2])
        for m in words[max(0, before - NEAR):before] + words[after:after + NEAR]:
            near[entity, m[0].lower()].add(m.start())
    return near


def word_places(text: str) -> dict[str, list[tuple[int, int]]]:
    """Where each word of a text stands, leaving out words inside entities."""
    places = defaultdict(list)
    for m in free_words(text, entities(text)):
        places[m[0].lower()].append(m.span())
    return places


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, spans, entities, near`` per row of ``docs``: the
    personal data found by form, its names, and how often each word is near it."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    near = pa.struct([("entity", pa.string()), ("term", pa.string()), ("n", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, names, words = [], [], []
            for text in batch["text"].to_pylist():
                found = entities(text or "")
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
                names.append(sorted({entity_name(text, s) for s in found}))
                words.append([{"entity": e, "term": t, "n": len(starts)}
                              for (e, t), starts in surroundings(text or "", found).items()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], pa.array(spans, pa.list_(span)), pa.array(names, pa.list_(pa.string())),
                 pa.array(words, pa.list_(near))], ["doc_id", "row_key", "spans", "entities", "near"])

    return docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text").mapInArrow(find, (
        "doc_id long, row_key struct<id: long, text: long>, spans array<struct<kind string, start int, end int>>, "
        "entities array<string>, near array<struct<entity string, term string, n int>>"))


def word_counts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``term, everywhere``: how often each word occurs in the distinct texts."""
    copies = stored(found.groupBy(F.col("row_key.text").alias("copied")).agg(F.count(F.lit(1)).alias("copies")).filter(
        "copies > 1"), "copied_texts")
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+"))
    # Only copied texts are counted apart, so that their counts can be divided.
    counts = docs.select("text", row_key()["text"].alias("copied")).join(copies, "copied", "left").select(
        F.when(F.col("copies").isNotNull(), F.col("copied")).alias("copied"), F.coalesce("copies", F.lit(1)).alias("copies"),
        words.alias("term")).filter("term <> ''").groupBy("copied", "copies", "term").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("term").agg(F.sum(F.expr("n div copies")).alias("everywhere"))


def disclosing_terms(docs: DataFrame, found: DataFrame, threshold: float, texts: int) -> DataFrame:
    """``entity, term, disclosure`` of the terms that reveal an entity.

    ``found`` is the scan of ``docs``.  A term must occur near the entity in
    ``texts`` different texts at least: copies of one text prove nothing.
    """
    corpus = stored(word_counts(docs, found), "term_counts")
    total = corpus.agg(F.sum("everywhere")).first()[0] or 1
    near = found.select(F.col("row_key.text").alias("text"), F.explode("near").alias("near")).groupBy(
        "near.entity", "near.term", "text").agg(F.max("near.n").alias("n"))
    pairs = near.groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("texts"))
    around = near.groupBy("entity").agg(F.sum("n").alias("around"))
    # information(term; entity) / information(entity), with both taken over word positions
    disclosure = 1 + F.ln(F.least(F.lit(1.0), F.col("together") / F.col("everywhere"))) / F.ln(
        F.greatest(F.lit(2.0), F.lit(float(total)) / F.col("around")))
    return pairs.filter(F.col("texts") >= texts).join(around, "entity").join(corpus, "term").select(
        "entity", "term", disclosure.alias("disclosure")).filter(F.col("disclosure") >= threshold)


def term_spans(docs: DataFrame, found: DataFrame, terms: DataFrame) -> DataFrame:
    """``row_key, terms`` of the documents that hold an entity and, anywhere in
    them, a term that discloses it."""
    held = stored(found.select("row_key", F.explode("entities").alias("entity")).join(
        terms, "entity", "left_semi").distinct(), "disclosed_entities")
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"].to_pylist()):
                words = word_places(text)
                spans = [[{"kind": "term", "start": a, "end": b} for a, b in found] for found in words.values()]
                yield pa.RecordBatch.from_arrays(
                    [batch["row_key"].take(pa.array([i] * len(words), pa.int32())), pa.array(words, pa.string()),
                     pa.array(spans, pa.list_(span))], ["row_key", "term", "spans"])

    words = docs.select(row_key().alias("row_key"), "text").join(held, "row_key", "left_semi").mapInArrow(
        places, "row_key struct<id: long, text: long>, term string, spans array<struct<kind string, start int, end int>>")
    return words.join(terms, "term").join(held, ["row_key", "entity"], "left_semi").groupBy("row_key").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("terms"))


def find_disclosures(docs: DataFrame, threshold: float = 0.9, texts: int = 3) -> DataFrame:
    """``doc_id, row_key, spans`` per row of ``docs``: all that must go, as
    ``kind, start, end`` in characters from 0, the end exclusive, by kind
    (``KINDS``) and start.

    Disclosing terms are reported wherever they stand in a document that holds
    their entity, near it or not.  Documents without the entity are not covered:
    there the term has nothing to disclose, and may mean someone else.  NULL and
    empty texts have no spans; rows equal in id and text have the same.
    """
    found = stored(scan(docs), "personal_data")
    terms = stored(disclosing_terms(docs, found, threshold, texts), "disclosing_terms")
    extra = term_spans(docs, found, terms)
    return found.join(extra, "row_key", "left").select(
        "doc_id", "row_key", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", "terms")).alias("spans"))


def sanitised(docs: DataFrame, threshold: float = 0.9, texts: int = 3) -> DataFrame:
    """``docs`` with personal data generalised to its kind, as in ``<email>``,
    and the terms that disclose it removed."""

    @F.udf("string")
    def clean(text, spans):
        if text is None or not spans:
            return text
        parts, at = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
            if start >= at:
                parts += [text[at:start], "" if kind == "term" else f"<{kind}>"]
            at = max(at, end)
        return "".join(parts) + text[at:]

    spans = find_disclosures(docs, threshold, texts).filter("size(spans) > 0").groupBy("row_key").agg(
        F.first("spans").alias("spans"))
    joined = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key")).join(spans, "row_key", "left")
    return joined.select(F.col("doc").withField("text", clean("doc.text", "spans")).alias("doc")).select("doc.*")


def document_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the documents table, counted and as ``kind:start:end`` lists."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_disclosures(documents(spark, folder)).select(
        "doc_id", *[count(kind) for kind in KINDS[:-1]],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
