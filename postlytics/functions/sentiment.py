"""Lexicon sentiment: sentence splitting, per-sentence labels, post score.

A sentence is a maximal run of characters other than '.', '!', '?' and
newline that holds a non-white-space character.  Its words are the runs of
``[a-z']`` in the lower-cased sentence; each adds its lexicon weight, negated
when the word just before it is a negator.  The sentence total, clamped to
[-2, 2], is its label.  A post's score sums its labels and clamps once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTENCE_PATTERN = r"[^.!?\n]+"
WORD_PATTERN = r"[a-z']+"
# A sentence must hold a character other than ASCII white space.
NON_BLANK = r"[^ \t\n\x0B\f\r]"
# Words and sentence boundaries, for the single-pass post score.
SCORE_TOKEN_PATTERN = r"[a-z']+|[.!?\n]"
# Words that flip the sign of the weight of the word right after them.
NEGATORS = ("not", "no", "never")
LABEL_MIN, LABEL_MAX = -2, 2

# Hand labels as written by raters, and the score each one stands for.
LABEL_SCORES = [
    ("very negative", -2), ("negative", -1), ("neutral", 0), ("positive", 1), ("very positive", 2),
]


def clamp(value: Column, low: int = LABEL_MIN, high: int = LABEL_MAX) -> Column:
    """Clamp to [low, high]; null counts as 0 (``greatest`` ignores nulls)."""
    return F.greatest(F.lit(low), F.least(F.lit(high), F.coalesce(value, F.lit(0)))).cast("int")


def sentences(text: Column) -> Column:
    """Array of the text's sentences, unchanged, in text order."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE_PATTERN), 0)
    return F.filter(runs, lambda s: s.rlike(NON_BLANK))


def word_weight(word: Column, lexicon: Column) -> Column:
    """Weight of ``word`` in a lexicon laid out by word hash; 0 for an unknown word."""
    bucket = F.get(lexicon, F.pmod(F.hash(word), F.size(lexicon)))
    return F.coalesce(F.try_element_at(bucket, word), F.lit(0))


def sentence_label(sentence: Column, lexicon: Column) -> Column:
    """Clamped lexicon total of one sentence."""
    words = F.regexp_extract_all(F.lower(sentence), F.lit(WORD_PATTERN), 0)
    negators = F.array(*[F.lit(w) for w in NEGATORS])

    def weight(word: Column, i: Column) -> Column:
        base = word_weight(word, lexicon)
        flipped = F.coalesce(F.array_contains(negators, F.get(words, i - 1)), F.lit(False))
        return F.when(flipped, -base).otherwise(base)

    total = F.aggregate(F.transform(words, weight), F.lit(0), lambda acc, x: acc + x)
    return clamp(total)


def post_score(text: Column, lexicon: Column) -> Column:
    """Sum of sentence labels clamped once to [-2, 2]; 0 without sentences.

    One pass over a single token array of words and sentence boundaries of
    the lower-cased text.  Words never contain a boundary character, so this
    equals splitting into sentences first.  The state carries the open
    sentence's total, the post total so far and whether the previous word of
    the sentence negates the next one.
    """
    token_list = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(SCORE_TOKEN_PATTERN), 0)
    negators = F.array(*[F.lit(w) for w in NEGATORS])
    start = F.struct(F.lit(0).alias("s"), F.lit(0).alias("p"), F.lit(False).alias("neg"))

    def step(acc: Column, tok: Column) -> Column:
        boundary = tok.isin(".", "!", "?", "\n")
        weight = word_weight(tok, lexicon)
        signed = F.when(acc["neg"], -weight).otherwise(weight)
        return F.struct(
            F.when(boundary, F.lit(0)).otherwise(acc["s"] + signed).alias("s"),
            F.when(boundary, acc["p"] + clamp(acc["s"])).otherwise(acc["p"]).alias("p"),
            F.when(boundary, F.lit(False)).otherwise(F.array_contains(negators, tok)).alias("neg"))

    total = F.aggregate(token_list, start, step, lambda acc: acc["p"] + clamp(acc["s"]))
    return clamp(total)


def label_score(label: Column) -> Column:
    """Score of a hand label (trimmed, case-insensitive); null when unknown."""
    normalized = F.lower(F.trim(label))
    expr = None
    for name, score in LABEL_SCORES:
        expr = (F.when(normalized == name, F.lit(score)) if expr is None
                else expr.when(normalized == name, F.lit(score)))
    return expr.cast("int")
