"""Quality rules: a table of thresholds compiled into one projection over the text column.

Every measure is a Spark expression inside the row, so the operator is a single pass over the scan
with no shuffle, whatever the size or skew of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealgrid.llm.common import WORD, let, words

WINDOW = 5
SYMBOLS = "[#*$%&|<>]+"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# The most frequent function words of English, German, French and Spanish, the only languages judged by them.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by this are at from".split(),
    *"der die und den von zu das mit sich des für auf ist im dem nicht ein eine als".split(),
    *"de la le et les en un du une que est pour qui dans par sur au pas avec".split(),
    *"el y los se del las por con no una su para es al lo".split(),
)


class Rule(NamedTuple):
    """Bounds of one measure, both inclusive; they hold for texts of at least `from_words` words, in `languages` if given."""

    measure: str
    low: float
    high: float
    from_words: int = 0
    languages: tuple[str, ...] = ()


RULES = (
    Rule("mean_word_chars", 1.5, 20.0),
    Rule("symbols_per_word", 0.0, 0.3),
    Rule("exclamations_per_word", 0.0, 0.3),
    Rule("stop_word_share", 0.03, 1.0, from_words=25, languages=STOP_WORD_LANGUAGES),
    Rule("repeated_line_share", 0.0, 0.4),
    Rule("ellipsis_line_share", 0.0, 0.5),
)


def _removed(text: Column, rest: Column) -> Column:
    """Characters of `text` that `rest` lacks."""
    return (F.char_length(text) - F.char_length(rest)).cast("long")


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more, each word counted once."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = let(
        ordered,
        lambda o: F.filter(
            o,
            lambda x, k: F.coalesce(x["h"] == F.get(o, k + 1)["h"], F.lit(False))
            | ((k > 0) & F.coalesce(x["h"] == F.get(o, F.greatest(k - 1, F.lit(0)))["h"], F.lit(False))),
        ),
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    gaps = let(
        starts,
        lambda s: F.transform(
            s, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW))).cast("long")
        ),
    )
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)


def _repeated_words(found: Column) -> Column:
    hashes = F.transform(found, lambda w: F.xxhash64(w))
    windows = let(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]),
        ),
    )
    counted = let(
        windows,
        lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("long")).otherwise(_covered(g)),
    )
    return F.when(F.size(found) > WINDOW, counted).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """All measures of a text as one struct.

    Words are runs of characters other than ASCII white space; a null text is an empty one, whose
    counts and shares are all 0. Repeated words are those in five-word windows found twice or more
    in the text, compared by 64-bit hashes.
    """

    def of(t: Column, found: Column, lines: Column) -> Column:
        n = F.size(found).cast("long")
        chars = F.char_length(F.array_join(found, "")).cast("long")
        n_lines = F.size(lines).cast("long")
        repeated_lines = n_lines - F.size(F.array_distinct(lines))
        symbols = _removed(t, F.regexp_replace(t, SYMBOLS, ""))
        stop_words = F.size(F.filter(found, lambda w: w.isin(*STOP_WORDS)))
        return F.struct(
            n.alias("n_words"),
            chars.alias("word_chars"),
            symbols.alias("n_symbols"),
            repeated_lines.alias("n_dup_lines"),
            _repeated_words(found).alias("n_repeat_words"),
            _share(chars, n).alias("mean_word_chars"),
            _share(symbols, n).alias("symbols_per_word"),
            _share(_removed(t, F.replace(t, F.lit("!"), F.lit(""))), n).alias("exclamations_per_word"),
            _share(stop_words, n).alias("stop_word_share"),
            _share(repeated_lines, n_lines).alias("repeated_line_share"),
            _share(F.size(F.filter(lines, lambda x: x.endswith("..."))), n_lines).alias("ellipsis_line_share"),
        )

    def with_lines(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD))
        return let(words(t), lambda found: let(lines, lambda kept: of(t, found, kept)))

    return let(F.coalesce(text, F.lit("")), with_lines)


def base_failed(m: Column) -> Column:
    """Too short, or more than a fifth of the words repeated."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def passes(m: Column, language: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a struct of measures is within every bound of the table that holds for its length and language."""
    verdict = ~base_failed(m)
    for rule in rules:
        exempt = m["n_words"] < rule.from_words
        if rule.languages:
            exempt = exempt | ~F.coalesce(language.isin(*rule.languages), F.lit(False))
        verdict = verdict & (m[rule.measure].between(rule.low, rule.high) | exempt)
    return verdict


def _language(docs: DataFrame, lang_col: str) -> Column:
    return F.col(lang_col) if lang_col in docs.columns else F.lit(None).cast("string")


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: its id, every measure, `base_failed` and `kept`.

    Stop words are judged only in the languages whose stop words the table knows; texts of other or
    unknown languages, or of tables without a language column, may have any share of them. Repeated rows
    are judged alike; an id may be null; other columns of `docs` are ignored.
    """
    measured = docs.select(F.col(id_col), measures(F.col(text_col)).alias("m"), _language(docs, lang_col).alias("language"))
    kept = passes(F.col("m"), F.col("language"))
    return measured.select(id_col, "m.*", base_failed(F.col("m")).alias("base_failed"), kept.alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of `docs` whose text passes, with their own columns; languages as in `score_documents`."""
    return docs.where(let(measures(F.col(text_col)), lambda m: passes(m, _language(docs, lang_col))))
