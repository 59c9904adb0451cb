"""Text quality by a table of thresholds, compiled into one projection of built-in functions.

Each rule bounds a ratio of two counts. A ratio is compared by multiplication, so
a document without words or lines divides by nothing, and bounds are met exactly.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``low * per <= count <= high * per``; a bound that is None doesn't hold anything back."""

    name: str
    count: str
    per: str | None
    low: float | None
    high: float | None


#: What every text must meet before the rules below are asked.
BASE_RULES = (
    Rule("few words", "n_words", None, 50, None),
    Rule("repeated phrases", "n_repeat_words", "n_words", None, 0.5),
)

#: Limits known from the filters of public web corpora.
RULES = (
    Rule("word length", "word_chars", "n_words", 3, 10),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("shouted marks", "n_marks", "n_words", None, 0.3),
    Rule("letters", "n_letters", "word_chars", 0.6, None),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 0.5),
    Rule("listed lines", "n_bullet_lines", "n_lines", None, 0.9),
    Rule("cut lines", "n_cut_lines", "n_lines", None, 0.3),
    Rule("stop words", "n_stop_words", None, 2, None),
)

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = """
the be to of and that have with in is it for
der die das und ist nicht mit von zu den ein eine
de la le les et des est une dans que pour en
el los las y una por con para del se un
""".split()

_SPACE = r"\x20\x09-\x0D"
_SPACES = " \t\n\x0b\x0c\r"


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _matching(lines: Column, pattern: str) -> Column:
    return F.size(F.filter(lines, lambda line: line.rlike(pattern)))


def _words_in_repeats(words: Column, window: int) -> Column:
    """How many of ``words`` lie in a run of ``window`` words that stands in the array at least twice.

    Sorting puts equal runs side by side, so the work grows with n log n whatever repeats.
    """
    starts = F.when(F.size(words) >= window, F.sequence(F.lit(0), F.size(words) - window)).otherwise(F.array().cast("array<int>"))
    # Words hold no space, so runs are equal just where their joined words are.
    joined = lambda i: F.concat_ws(" ", *[F.get(words, i + k) for k in range(window)])
    runs = F.sort_array(F.transform(starts, lambda i: F.struct(joined(i).alias("run"), i.alias("at"))))

    def beside(runs: Column) -> Column:
        same = lambda run, k: F.coalesce(run["run"] == F.get(runs, k)["run"], F.lit(False))
        return F.filter(runs, lambda run, k: same(run, k - 1) | same(run, k + 1))

    # Each run adds the words that the one before it doesn't reach.
    at = F.sort_array(F.transform(_named(runs, beside), lambda run: run["at"]))
    begin = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
    add = lambda done, i: F.struct((done["n"] + F.least(F.lit(window), i - done["last"])).alias("n"), i.alias("last"))
    return F.aggregate(at, begin, add, lambda done: done["n"])


def _named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, as the only element of an array."""
    return F.transform(F.array(value), use)[0]


def quality_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, counts) for each row of ``docs`` (doc_id, text), over the whole text; a null text is an empty one.

    Words are runs of characters other than ASCII white space; lines are parts
    between line feeds that have a word.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select(
        "doc_id",
        text.alias("text"),
        F.filter(F.split(text, f"[{_SPACE}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias("lines"),
    )
    text, words, lines = F.col("text"), F.col("words"), F.col("lines")
    solid = F.length(_without(text, _SPACES))
    counts = {
        "n_words": F.size(words),
        "word_chars": solid,
        "n_symbols": F.length(text) - F.length(_without(text, "#*$%&|<>")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _words_in_repeats(words, 3),
        "n_marks": F.length(text) - F.length(_without(text, "!?")),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_lines": F.size(lines),
        "n_bullet_lines": _matching(lines, rf"^[{_SPACE}]*[-*•‣◦]"),
        "n_cut_lines": _matching(lines, rf"(\.\.\.|…)[{_SPACE}]*$"),
        "n_stop_words": F.size(F.array_intersect(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), F.array(*map(F.lit, STOP_WORDS)))),
    }
    return parts.select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()])


def _breaks(rule: Rule) -> Column:
    count, per = F.col(rule.count), F.col(rule.per) if rule.per else F.lit(1)
    low = count < per * F.lit(rule.low) if rule.low is not None else F.lit(False)
    return low | (count > per * F.lit(rule.high)) if rule.high is not None else low


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """The measures of each row of ``docs`` (doc_id, text), whether base rules fail, whether it should be kept, and what it breaks.

    Rows stay apart whatever repeats. A text that is null, empty or without words fails the base rules.
    """
    fails = lambda rules: reduce(or_, map(_breaks, rules), F.lit(False))
    broken = F.array_compact(F.array(*[F.when(_breaks(rule), F.lit(rule.name)) for rule in base + rules]))
    return quality_measures(docs).select("*", fails(base).alias("base_failed"), (~fails(base + rules)).alias("kept"), broken.alias("broken_rules"))
