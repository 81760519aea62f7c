"""How far the sources of a language differ in the words they use.

The terms of a language are those that enough of its documents use. They are found by refining
prefixes level by level: terms up to the level's length are counted whole, longer ones by their first
bytes, and only terms whose prefix was common enough at one level are looked at in the next. Rare
terms, which are most of all terms in a large corpus, drop out before they are ever moved.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealgrid.llm.common import attach, cut

LEAST_DOCUMENTS = 30
FIRST_LEVEL = 8  # bytes; each further level is twice as long
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000  # what the shares of all terms add up to
# Upper-case ASCII letters become lower-case ones, all other ASCII characters but letters become spaces.
LETTERS = bytes(
    ord(chr(b).lower()) if chr(b) in string.ascii_letters else 32 if b < 128 else b for b in range(256)
)
BLOCK_BITS = 32_768  # the size of Spark's bitmap functions
FILTER_BITS = 2_048 * BLOCK_BITS  # 8 MB, sent to every task
HELD_TERMS = 500_000  # counts that a task holds before it passes them on
CELLS = 100_000  # sources x terms that are compared at a time


def _place(language: str, prefix: bytes) -> int:
    return zlib.crc32(prefix, zlib.crc32(language.encode())) % FILTER_BITS


def _count(docs: DataFrame, shorter: int, longer: int, common: bytes | None) -> DataFrame:
    """Documents and uses per language, source and term of more than `shorter` and up to `longer` bytes.

    Longer terms are counted by their first `longer` bytes, for the whole language, and have no source.
    `common` marks the prefixes of `shorter` bytes that are frequent enough; others are passed over.
    """
    find = re.compile(rb"[^ ]{%d,}" % (shorter + 1)).findall if shorter else bytes.split
    marks = docs.sparkSession.sparkContext.broadcast(common)

    def is_marked(language: str, prefix: bytes) -> bool:
        at = _place(language, prefix)
        return bool(marks.value[at >> 3] >> (at & 7) & 1)

    def rows(documents: dict, uses: dict) -> pa.RecordBatch:
        found = [(*group, term, n, uses[group][term]) for group, terms in documents.items() for term, n in terms.items()]
        columns = list(zip(*found)) or [()] * 5
        kinds = {"lang": pa.string(), "source": pa.string(), "term": pa.binary(), "documents": pa.int64(), "uses": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, uses = defaultdict(Counter), defaultdict(Counter)
        is_common = lru_cache(HELD_TERMS)(is_marked)
        for batch in batches:
            for language, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = find(text.encode("utf-8", "surrogatepass").translate(LETTERS))
                if shorter:
                    terms = [term for term in terms if is_common(language, term[:shorter])]
                whole = [term for term in terms if len(term) <= longer]
                uses[language, source].update(whole)
                documents[language, source].update(set(whole))
                documents[language, None].update({term[:longer] for term in terms if len(term) > longer})
            if sum(map(len, documents.values())) > HELD_TERMS:
                yield rows(documents, uses)
                documents.clear()
                uses.clear()
        yield rows(documents, uses)

    counts = docs.mapInArrow(count, "lang string, source string, term binary, documents long, uses long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("uses"))


def _marked(prefixes: DataFrame) -> bytes:
    """The places of all `prefixes` in one bitmap of fixed size. A shared place only lets a rare term pass once more."""
    place = F.crc32(F.concat(F.encode("lang", "UTF-8"), "term")) % FILTER_BITS
    blocks = prefixes.select(F.floor(place / BLOCK_BITS).cast("int").alias("block"), (place % BLOCK_BITS).alias("bit"))
    marks = bytearray(FILTER_BITS // 8)
    for row in blocks.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():  # at most FILTER_BITS
        marks[row["block"] * BLOCK_BITS // 8 : (row["block"] + 1) * BLOCK_BITS // 8] = row["bits"]
    return bytes(marks)


def common_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """`uses` of every term by each source of a language in which at least `least` documents hold the term.

    `docs` has the columns `lang`, `source` and `text`, none of them null. Terms are runs of letters
    and characters outside ASCII, with A-Z in lower case, encoded in UTF-8.
    """
    levels = []
    shorter, longer, common = 0, FIRST_LEVEL, None
    while True:
        counts = cut(_count(docs, shorter, longer, common))
        terms = counts.where("source IS NOT NULL")
        frequent = terms.groupBy("lang", "term").agg(F.sum("documents").alias("n")).where(F.col("n") >= least)
        levels.append(attach(terms, cut(frequent.drop("n")), ["lang", "term"], "left_semi").select("lang", "source", "term", "uses"))
        prefixes = counts.where(F.col("source").isNull() & (F.col("documents") >= least))
        if prefixes.isEmpty():
            return cut(reduce(DataFrame.union, levels))
        shorter, longer, common = longer, 2 * longer, _marked(prefixes)


def _share(uses: str, all_uses: str) -> F.Column:
    """The smoothed share of a term in units of a billionth, rounded up; exact for counts of any size."""
    return F.expr(f"1 + ({UNIT} * (CAST({uses} AS DECIMAL(20, 0)) + {SMOOTHING})) div ({all_uses} + {SMOOTHING} * n_terms)")


def _distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Sum over all terms of the differences in share, for each pair of sources of a language.

    Terms are dealt into blocks, in which every source has a row of shares; its `absent` share fills
    the terms it never uses. A block holds at most `CELLS` shares, unless a language has more sources.
    """
    blocks = F.ceil(F.col("n_terms") * F.col("n_sources") / CELLS)
    rows = sources.select("lang", "source", F.explode(F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)) - 1)).alias("block"), F.lit(None).alias("term"), F.col("absent").alias("share"))
    dealt = shares.select("lang", "source", F.pmod(F.xxhash64("term"), blocks).alias("block"), "term", "share")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        absent = block[block["term"].isna()].set_index("source")["share"]
        used = block[block["term"].notna()]
        terms, names = pd.factorize(used["term"])
        table = np.repeat(absent.to_numpy(np.int64)[:, None], len(names), 1)
        table[absent.index.get_indexer(used["source"]), terms] = used["share"]
        parts = [
            pd.DataFrame({"lang": block["lang"].iloc[0], "source": source, "item": absent.index, "value": np.abs(table - row).sum(1)})
            for source, row in zip(absent.index, table)
        ]
        return pd.concat(parts)

    apart = rows.union(dealt).groupBy("lang", "block").applyInPandas(compare, "lang string, source string, item string, value long")
    return apart.where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """What sets each source of a language apart: `lang`, `source`, `part`, `item`, `value` and `rank`.

    Part `pair` ranks the other sources of the language by how much their shares of all common terms
    differ; part `term` ranks the `top` terms that the source uses more than its language does. Null
    texts, languages and sources count as empty ones, repeated rows as often as they occur. A
    language without common terms has pairs of value 0. Other columns of `docs` are ignored.
    """
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = common_terms(filled, least)
    by_language = cut(terms.groupBy("lang", "term").agg(F.sum("uses").alias("language_uses")))
    languages = by_language.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("language_uses").alias("all_language_uses"))
    by_source = terms.groupBy("lang", "source").agg(F.sum("uses").alias("all_uses"))
    sources = filled.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(languages, "lang", "left")
    sources = sources.fillna(0, ["n_terms", "all_uses", "all_language_uses"])
    sources = sources.withColumn("absent", F.when(F.col("n_terms") > 0, _share("0", "all_uses")).otherwise(F.lit(0)))
    sources = cut(sources.withColumn("n_sources", F.count(F.lit(1)).over(Window.partitionBy("lang"))))

    shares = attach(terms, sources, ["lang", "source"], "inner").withColumn("share", _share("uses", "all_uses"))
    pairs = _distances(shares, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    higher = attach(shares, by_language, ["lang", "term"], "inner").withColumn("value", F.col("share") - _share("language_uses", "all_language_uses"))
    words = higher.where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.decode("term", "UTF-8").alias("item"), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = lambda part: part.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).union(ranked(words).where(F.col("rank") <= top))
