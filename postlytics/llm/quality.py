"""Text quality rules whose cutoffs are certified on labelled documents.

Every text gets a few counts and, from them, a few measures of junk, which one score
joins.  The score may reject texts only above a cutoff for which the labelled good documents
prove, by an exact binomial bound, that few good ones are lost.  Everything is plain Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
#: Share of good documents that may be rejected above a cutoff, and the chance that any cutoff breaks this.
RISK = 0.02
ERROR = 0.05
#: Shares that ordinary prose seldom reaches, fixed beforehand; a text's junk score is the highest multiple of them.
USUAL = {"symbols": 0.05, "capitals": 0.1, "lines": 0.5, "repeats": 0.5}
#: A share up to this is never a sign of junk.
LEAST = 0.04
#: Cutoffs tried for the junk score, from one that no text exceeds down to the lowest score above 0.
CUTOFFS = tuple(round(20 * 0.9 ** i, 3) for i in range(53))
#: Documents are judged within their own length class: up to so many words.
LENGTHS = (200, 1_000)

#: The cutoff of each length class.
Cutoffs = dict[int, float]


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _bind(ordered, lambda o: F.transform(
            F.filter(o, lambda x, i: F.coalesce(x["h"] == F.get(o, i - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(o, i + 1)["h"], F.lit(False))), lambda x: x["i"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(F.sort_array(twice), start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(_bind(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def text_counts(text: Column) -> Column:
    """Counts of a whole text; null and empty texts have 0 of everything.

    ``n_words`` runs of anything but white space, ``word_chars`` characters in them, ``n_symbols``,
    ``n_capitals``, ``n_lines`` lines with a word, ``n_dup_lines`` of them equal to an earlier one,
    ``n_repeat_words`` words in repeated 3-word windows.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    split = _bind(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeat")))
    by_line = _bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return _bind(F.struct(split.alias("w"), by_line.alias("l")), lambda x: F.struct(
        x["w"]["n"].cast("long").alias("n_words"),
        (F.length(text) - _without(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        _without(text, SYMBOLS).cast("long").alias("n_symbols"),
        _without(text, CAPITALS).cast("long").alias("n_capitals"),
        x["l"]["n"].cast("long").alias("n_lines"),
        x["l"]["dup"].cast("long").alias("n_dup_lines"),
        x["w"]["repeat"].cast("long").alias("n_repeat_words")))


def base_failed(counts: Column) -> Column:
    """Too short, or more than half of the words repeated."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def measures(counts: Column) -> dict[str, Column]:
    """Shares that are high in junk."""
    def share(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    return {"symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "word_chars"),
            "lines": share("n_dup_lines", "n_lines"), "repeats": share("n_repeat_words", "n_words")}


def junk_score(counts: Column) -> Column:
    """The measure that is highest for its kind, as a multiple of its usual share; 0 where none is a sign of junk."""
    return F.greatest(*[F.when(value > LEAST, value / USUAL[name]).otherwise(0.0) for name, value in measures(counts).items()])


def length_class(counts: Column) -> Column:
    return sum((F.when(counts["n_words"] > n, 1).otherwise(0) for n in LENGTHS), F.lit(0))


def lower_tail(n: Column, k: Column, p: float) -> Column:
    """The exact chance of at most ``k`` hits in ``n`` trials of probability ``p``; 1 where ``k`` isn't below ``n * p``."""
    first = F.struct((n * F.log1p(F.lit(-p))).alias("log"), F.exp(n * F.log1p(F.lit(-p))).alias("sum"))

    def add(a: Column, i: Column) -> Column:
        term = a["log"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p)))
        return F.struct(term.alias("log"), (a["sum"] + F.exp(term)).alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n * p, 1.0).otherwise(F.aggregate(terms, first, add, lambda a: a["sum"]))


def certify_cutoffs(counted: DataFrame, good: Column, counts: str = "counts", risk: float = RISK, error: float = ERROR,
                    cutoffs: tuple[float, ...] = CUTOFFS) -> Cutoffs:
    """The lowest certified cutoff of the junk score for each length class, from labelled documents.

    A cutoff is certified when, if it did reject ``risk`` of the good documents, so few rejections
    among the labelled ones would have a chance below ``error / tests``, with a test for each class and
    one for all together.  Cutoffs are tried from the loosest down to the first failure, so their number
    costs nothing.  About 220 good documents suffice.  A class with fewer gets the cutoff certified on all
    classes together: it loses few of all good documents, which proves nothing for that class alone.
    Where all together are too few, only the base rules reject.  Only documents that pass them count.
    """
    together = len(LENGTHS) + 1
    scored = counted.where(good & ~base_failed(F.col(counts))).select(
        length_class(F.col(counts)).alias("length"), F.explode(F.array(junk_score(F.col(counts)))).alias("score"))
    # more good documents are lost with every lower cutoff, so the lowest that passes is the last before a failure
    found = (scored.select(F.explode(F.array("length", F.lit(together))).alias("length"), "score")
             .groupBy("length", "score").agg(F.count("*").alias("docs"))
             .select("length", "docs", F.inline(F.array(*[F.struct(F.lit(c).alias("cutoff"), (F.col("score") > c).cast("long").alias("lost"))
                                                          for c in cutoffs])))
             .groupBy("length", "cutoff").agg(F.sum("docs").alias("n"), F.sum(F.col("docs") * F.col("lost")).alias("k"))
             .where(lower_tail(F.col("n"), F.col("k"), risk) <= error / (together + 1))
             .groupBy("length").agg(F.min("cutoff").alias("cutoff")))
    certified = {r["length"]: r["cutoff"] for r in found.collect()}  # a row per class at most, and one for all
    return {n: certified.get(n, certified[together]) for n in range(together)} if together in certified else {}


def accepted(counts: Column, cutoffs: Cutoffs) -> Column:
    """True for texts that pass the base rules and the cutoff of their length class."""
    rejected = base_failed(counts)
    for length, cutoff in sorted(cutoffs.items()):
        rejected |= (length_class(counts) == length) & (junk_score(counts) > cutoff)
    return ~rejected
