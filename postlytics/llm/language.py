"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
gets a zstandard raw-content dictionary cut from a bounded sample of its
documents; a whole text is compressed with every dictionary, block by block, and
the smallest total names the language.  Where the runner-up comes close, the
text counts as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.arrays import frugal

#: Documents per language from which a dictionary is cut, and the most characters taken from each.
SAMPLE_DOCS = 300
SAMPLE_CHARS = 400
#: Texts are compressed in blocks of so many bytes, so that a long text keeps leaning on the dictionary.
BLOCK_BYTES = 8_192
#: At this level zstandard looks for the longest match, which short texts need; lower ones are near chance on them.
LEVEL = 5
#: A text is rejected when the best dictionary saves less than this share against the runner-up.
MIN_MARGIN = 0.002
UNKNOWN = "und"

Dictionaries = tuple[tuple[str, bytes], ...]


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> Dictionaries:
    """One dictionary per language, from at most ``sample_docs`` documents of each.

    Rows without text or language teach nothing.  Texts of more than 100 characters come first, since they teach more;
    a language that has too few of them is learnt from short ones too.  Among these, the documents are those with the smallest
    hashes of ``key``, so the choice depends on neither order nor partitioning.  Labels may be wrong:
    each half of the sample judges the other, and documents that look like another language are left out, unless
    none would be left of theirs.
    """
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy("_short", "_hash", "_part"))
    sample = (labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
              .select(F.col(lang).alias("_lang"), (F.length(text) <= 100).alias("_short"), F.xxhash64(key).alias("_hash"),
                      F.substring(text, 1, sample_chars).alias("_part"))
              .withColumn("_rank", rank).where(F.col("_rank") <= sample_docs))
    rows = sorted((r["_lang"], r["_rank"], r["_part"]) for r in sample.collect())
    halves = [[(name, part) for name, rank, part in rows if rank % 2 == half] for half in (0, 1)]
    agreed = [x for own, other in (halves, halves[::-1]) for x in own if not other or classify(x[1], _join(other))[0] == x[0]]
    known = {x[0] for x in agreed}
    return _join(agreed + [(name, part) for name, _, part in rows if name not in known])


def _join(parts: list[tuple[str, str]]) -> Dictionaries:
    texts: dict[str, list[str]] = {}
    for name, part in parts:
        texts.setdefault(name, []).append(part.lower())
    return tuple((name, "\n".join(found).encode()) for name, found in sorted(texts.items()))


@lru_cache(maxsize=2)
def _compressors(dictionaries: Dictionaries) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for name, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        made.append((name, zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)))
    return made


def classify(text: str, dictionaries: Dictionaries) -> tuple[str, float]:
    """The language whose dictionary compresses ``text`` best, and the share saved against the runner-up."""
    data = text.lower().encode()
    blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), name) for name, c in _compressors(dictionaries))
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], (sizes[1][0] - sizes[0][0]) / sizes[1][0]


def detect_language(text: Column, dictionaries: Dictionaries, min_margin: float = MIN_MARGIN) -> Column:
    """``struct<lang, score, rejected>`` of a whole text.

    ``score`` is the margin against the second-best language, from 0 to 1.  A null text, or one
    without a letter, is ``und``, scores 0 and is rejected; so is every text when no language was learnt.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    @frugal
    def smallest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found = [(UNKNOWN, 0.0) if not t.is_valid or not dictionaries else classify(t.as_py(), dictionaries) for t in column]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=["lang", "score"])

    found = smallest(F.when(text.rlike(r"\p{L}"), text))
    return F.transform(F.array(found), lambda x: F.struct(
        x["lang"].alias("lang"), x["score"].alias("score"),
        ((x["lang"] == UNKNOWN) | (x["score"] < min_margin)).alias("rejected")))[0]
