"""Quality rules as a table of thresholds, compiled into one projection.

Each rule bounds a ratio of counts that Spark's built-in functions take from
the text.  No rule needs another row, so documents are judged where they lie:
nothing is shuffled and no user function runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.rows import BLANKS, documents

#: Frequent function words by language, in lower case.
STOP_WORDS = {
    "en": "the of and to in is that for it as was with on be at by this from are or an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an",
    "fr": "de la le et les des en un une du que est pour qui dans par plus pas au sur ne se",
    "es": "de la que el en y a los del se las por un para con no una su al lo es",
}

SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``low <= over / under <= high`` must hold where ``under`` is ``least`` or
    more; a ratio of fewer says little."""

    name: str
    over: str
    under: str
    low: float = float("-inf")
    high: float = float("inf")
    least: int = 1


RULES = (
    Rule("word_length", "word_chars", "n_words", low=2, high=20),
    Rule("symbols", "n_symbols", "n_words", high=0.3),
    Rule("stop_words", "n_stop_words", "n_words", low=0.04, least=40),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs again in the
    text, the first occurrence included."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, i: F.coalesce(F.least(F.get(starts, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def again(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, i: F.coalesce(F.get(ordered, i + 1)["hash"] == w["hash"], F.lit(False))
                        | F.coalesce(F.get(ordered, i - 1)["hash"] == w["hash"], F.lit(False)))
        return _let(F.sort_array(F.transform(same, lambda w: w["start"])), covered)

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(F.sort_array(placed), again)).otherwise(0)

    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    windows = _let(F.transform(words, lambda w: F.xxhash64(w)),
                   lambda hashes: F.transform(starts, lambda s: F.xxhash64(*[F.get(hashes, s + k) for k in range(WINDOW)])))
    return _let(windows, count)


def measures(text: Column) -> Column:
    """A struct of the counts that the rules use, for one text (NULL: empty)."""
    stop_words = sorted({w for words in STOP_WORDS.values() for w in words.split()})

    def of(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
        words = F.array_remove(F.split(text, f"[{BLANKS}]+"), "")
        return _let(words, lambda words: _let(lines, lambda lines: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, f"[{BLANKS}]+", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(stop_words))).cast("long").alias("n_stop_words"))))

    return _let(F.coalesce(text, F.lit("")), of)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` as the column ``doc`` with ``measured``, ``base_failed``, the
    names of the ``broken`` rules and ``kept``.

    A text with fewer than ten words, or with more than a fifth of its words in
    repeated passages, fails whatever the rules say; so do NULL and empty texts.
    The stop-word rule is applied only to documents marked as a language with a
    list.  Every row is judged by itself, so repeated rows fare alike.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")

    def verdict(measured: Column) -> Column:
        def broken(rule: Rule) -> Column:
            under = measured[rule.under]
            bad = (under >= rule.least) & ~F.try_divide(measured[rule.over], under).between(rule.low, rule.high)
            if rule.over == "n_stop_words":
                bad &= F.coalesce(lang.isin(list(STOP_WORDS)), F.lit(False))
            return F.when(bad, rule.name)

        failed = (measured["n_words"] < 10) | (100 * measured["n_repeat_words"] > 20 * measured["n_words"])
        names = F.array_compact(F.array(*[broken(r) for r in rules]))
        return F.struct(measured.alias("measured"), failed.alias("base_failed"), names.alias("broken"),
                        (~failed & (F.size(names) == 0)).alias("kept"))

    # One expression holds all of a text's work, so that a filter on the verdict does it once.
    judged = docs.select(F.struct("*").alias("doc"), _let(measures(F.col("text")), verdict).alias("verdict"))
    return judged.select("doc", "verdict.*")


def passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects."""
    return judge(docs, rules).filter("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(documents(spark, folder)).select(
        "doc.doc_id", *[f"measured.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "measured.n_lines", "measured.n_stop_words", "broken")
