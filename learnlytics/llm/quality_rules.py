"""Document quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy is only a bit mask over the ledger:
trying another policy, or asking what each rule of it costs, needs no further
look at the texts.

Everything is a built-in expression on the document's own row. There is no
shuffle, so neither a hot source nor a group of copies can burden one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
#: Words from which on windows are sorted with their full hash.
LONG_TEXT = 100_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words of the array lie in a window of ``size`` words that occurs
    twice or more in it.

    Windows are compared by 64-bit hash. Only where two agree, each hash gives
    up its top bits for its position, so that sorting plain longs makes equal
    windows neighbours. The positions of the repeated ones, back in order,
    each count the words up to the next position, ``size`` at most. Long texts
    would need too many of those bits; there, hash and position are sorted as a pair.
    """
    shift = lambda how, x, n: F.call_function(how, x, n)
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))

    def long_starts(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.cast("long").alias("at"))))
        same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
        again = let(ordered, lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k + 1)) | same(x, F.get(s, k - 1))))
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    def short_starts(h: Column, bits: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: shift("shiftleft", x, bits).bitwiseOR(i.cast("long"))))
        same = lambda a, b: F.coalesce(shift("shiftright", a, bits) == shift("shiftright", b, bits), F.lit(False))
        again = let(ordered, lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k + 1)) | same(x, F.get(s, k - 1))))
        low = shift("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.sort_array(F.transform(again, lambda x: x.bitwiseAND(low)))

    def covered(h: Column, bits: Column) -> Column:
        starts = F.when(F.size(h) > LONG_TEXT, long_starts(h)).otherwise(short_starts(h, bits))
        steps = let(starts, lambda p: F.zip_with(p, F.slice(p, 2, F.greatest(F.size(p), F.lit(1))),
                                                 lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    width = F.length(F.bin(F.size(words))).cast("int")
    found = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), let(width, lambda b: covered(h, b))).otherwise(0))
    return F.when(F.size(words) > size, found).otherwise(0).cast("long")


def measure(text: Column) -> Column:
    """The measurements of one text as a struct of longs (a null text is empty).

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, markup
    and currency signs; ``n_lines``, lines with a word; ``n_dup_lines``, those
    equal to an earlier line; ``n_repeat_words``, words in repeated windows of
    three words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    return let(words, lambda w: let(lines, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words"))))


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; ``fails`` gives true for a failing document."""

    name: str
    fails: Callable[[Column], Column]


#: Bit i of ``failed`` belongs to rule i. Append new rules; never reorder, or stored ledgers change meaning.
RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_text", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
)

#: Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    "base-1": ("too_few_words", "repeated_text"),
    "clean-1": tuple(r.name for r in RULES),
}


def mask_of(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bit mask of the named rules."""
    known = [r.name for r in rules]
    return sum(1 << known.index(n) for n in names)


def ledger(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``measured`` (a struct, see ``measure``) and ``failed`` (a
    long with one bit per rule). Columns of ``docs`` with these names are
    replaced. A null or empty text has zeros and fails ``too_few_words``."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("measured", "failed")]
    measured = docs.select(*kept, measure(F.col(f"`{text}`")).alias("measured"))
    bits = lambda m: sum((F.when(r.fails(m), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, r in enumerate(rules)),
                         F.lit(0).cast("long"))
    return measured.withColumn("failed", let(F.col("measured"), bits))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes the named policy."""
    return F.col(failed).bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy costs: ``rule``, ``n_failed`` documents that fail
    it, and ``n_only`` that it alone rejects, so that dropping it would bring
    them back. One aggregate over the ledger's distinct bit patterns."""
    mask = mask_of(POLICIES[policy], rules)
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    each = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask_of((n,), rules)).cast("long").alias("bit")) for n in POLICIES[policy]])
    pairs = patterns.select("bits", "n", F.explode(each).alias("r"))
    return pairs.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"))
