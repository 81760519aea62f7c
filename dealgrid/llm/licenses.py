"""Licence scan: a positional index of rare words finds licence texts inside documents.

The index holds names, notices and whole texts of licences by their rarest words, with the position of
each. Rarity is counted over all documents. The words of a document that the index knows vote for the
place where each licence text would start. Where several agree, the text's mandatory phrase must stand
there, word for word, and enough of the text around it. The documents are read twice, each on its
own; only the counts of licence words are moved.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealgrid.llm.common import map_texts

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
TEXT_DIR = Path(__file__).parent / "licence_texts"
PASSAGE, RARE_WORDS = 20, 8  # so many words of each passage are indexed, so parts of a licence text are found too
VOTES = 3  # indexed words that must agree on where a licence text starts
DRIFT = 20  # words that edits may have added to a licence text or taken from it
LEAST_SHARE = 0.3  # of a licence text, by rarity of its words

# Phrases that name a licence wherever they stand.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


class Template(NamedTuple):
    label: str
    text: str
    mandatory: str


# Names, notices and opening clauses of common licences, each with the phrase that must be present.
NOTICES = (
    Template("mit", "Released under the MIT License.", "mit license"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
        "to deal in the software without restriction",
    ),
    Template("apache", "Apache License, Version 2.0", "apache license version 2"),
    Template("gpl", "GNU General Public License", "gnu general public license"),
    Template("lgpl", "Lesser General Public License", "lesser general public license"),
    Template("agpl", "Affero General Public License", "affero general public license"),
    Template("bsd", "Redistribution and use in source and binary forms", "redistribution and use in source and binary forms"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "distribute this software for any purpose with or without fee",
    ),
    Template("mpl", "Mozilla Public License", "mozilla public license"),
    Template("boost", "Boost Software License", "boost software license"),
    Template("ofl", "SIL Open Font License", "sil open font license"),
    Template("cc-by-nc", "CC BY-NC", "cc by nc"),
    Template("cc-by-sa", "CC BY-SA", "cc by sa"),
    Template("cc-by", "CC BY 4.0", "cc by 4"),
    Template("cc-by", "Creative Commons Attribution 4.0", "creative commons attribution 4"),
)
# Label, file and mandatory phrase of whole texts. No phrase is from an opening clause, which copies often lack.
WHOLE_TEXTS = (
    ("mit", "MIT", "in no event shall the authors or copyright holders be liable for any claim"),
    ("apache", "Apache-2.0", "redistribution you may reproduce and distribute copies of the work or derivative works thereof"),
    ("gpl", "GPL-2", "you may copy and distribute verbatim copies of the program s source code"),
    ("gpl", "GPL-3", "you may convey a covered work in object code form"),
    ("lgpl", "LGPL-2.1", "a program that contains no derivative of any portion of the library"),
    ("lgpl", "LGPL-3", "you may convey a combined work under terms of your choice"),
    ("bsd", "BSD-3", "out of the use of this software even if advised of the possibility of such damage"),
    ("isc", "ISC", "disclaim all warranties with regard to this software"),
    ("mpl", "MPL-2.0", "each contributor hereby grants you a world wide royalty free non exclusive license"),
    ("boost", "BSL-1.0", "in no event shall the copyright holders or anyone distributing the software be liable"),
    ("ofl", "OFL-1.1", "neither the font software nor any of its individual components"),
)


def templates() -> tuple[Template, ...]:
    """Notices and whole texts of all known licences."""
    whole = (Template(label, (TEXT_DIR / f"{name}.txt").read_text(encoding="utf-8"), phrase) for label, name, phrase in WHOLE_TEXTS)
    return (*NOTICES, *whole)


def split(text: str | None) -> list[bytes]:
    """Words of ASCII letters and digits and of all characters outside ASCII, A-Z in lower case."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class _Entry(NamedTuple):
    label: str
    codes: np.ndarray  # of its words
    rarity: np.ndarray  # of its words
    phrase: np.ndarray
    phrase_at: int


class Match(NamedTuple):
    """A licence text found in place: the words it spans and the share of it that is there."""

    label: str
    start: int
    end: int
    share: float
    weight: float  # how much rare text matched


def _positions(codes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where `phrase` stands in `codes`."""
    ends = len(codes) - len(phrase) + 1
    same = np.ones(max(ends, 0), bool)
    for k, code in enumerate(phrase):
        same &= codes[k : k + len(same)] == code
    return np.flatnonzero(same)


class Index:
    """The rarest words of each passage of each template, with the template and position of each.

    `counts` says how many of `documents` documents hold a word. The templates count as documents too.
    """

    def __init__(self, known: tuple[Template, ...], counts: Mapping[bytes, int] | None = None, documents: int = 0):
        texts = [split(t.text) for t in known]
        spread = Counter(word for text in texts for word in set(text))
        total = documents + len(texts)
        self.rarity = {word: math.log(1 + total / (n + (counts or {}).get(word, 0))) for word, n in spread.items()}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.codes = {word: code for code, word in enumerate(self.rarity)}
        coded = lambda words: np.array([self.codes[w] for w in words])
        self.entries = []
        for t, (template, text) in enumerate(zip(known, texts, strict=True)):
            phrase = split(template.mandatory)
            at = next(i for i in range(len(text)) if text[i : i + len(phrase)] == phrase)
            self.entries.append(_Entry(template.label, coded(text), np.array([self.rarity[w] for w in text]), coded(phrase), at))
            for start in range(0, len(text), PASSAGE):
                passage = range(start, min(start + PASSAGE, len(text)))
                for position in sorted(passage, key=lambda i: (-self.rarity[text[i]], -len(text[i]), i))[:RARE_WORDS]:
                    self.postings[text[position]].append((t, position))
        self.phrases = [(split(phrase), label) for phrase, label in PHRASES.items()]
        self.known = frozenset(self.postings) | {phrase[0] for phrase, _ in self.phrases}

    def matches(self, words: list[bytes], places: dict[bytes, list[int]]) -> Iterator[Match]:
        """The places where enough of a template stands around its mandatory phrase."""
        votes = Counter((t, at - position) for word, found in places.items() for t, position in self.postings.get(word, ()) for at in found)
        starts: dict[int, list[int]] = defaultdict(list)
        for (t, start), n in votes.items():
            if n >= min(VOTES, len(self.entries[t].codes)):
                starts[t].append(start)
        codes = np.array([self.codes.get(word, -1) for word in words]) if starts else None
        for t, agreed in starts.items():
            entry, agreed = self.entries[t], np.sort(agreed)
            for start in _positions(codes, entry.phrase) - entry.phrase_at:
                near = agreed[np.searchsorted(agreed, start - DRIFT) : np.searchsorted(agreed, start + DRIFT, "right")]
                if not len(near):
                    continue
                inside = np.zeros(len(entry.codes), bool)
                for s in {int(start), *near.tolist()}:
                    first, last = max(0, -s), min(len(entry.codes), len(words) - s)
                    inside[first:last] |= codes[s + first : s + last] == entry.codes[first:last]
                weight = float(entry.rarity[inside].sum())
                share = weight / float(entry.rarity.sum())
                if share >= LEAST_SHARE:
                    yield Match(entry.label, max(0, int(start)), min(len(words), int(start) + len(inside)), share, weight)

    def labels(self, words: list[bytes], places: dict[bytes, list[int]]) -> dict[str, float]:
        """Labels of the licences found, each with the best share of its text.

        Where templates overlap, the words belong to the one that matches most: a licence that another one
        names or quotes is no licence of the document.
        """
        found = sorted(self.matches(words, places), key=lambda m: (-m.weight, m.label, m.start))
        names = sorted({m.label for m in found})
        owner = np.full(len(words) if found else 0, -1)
        best: dict[str, float] = {}
        for match in found:
            span, own = owner[match.start : match.end], names.index(match.label)
            if 2 * np.count_nonzero((span >= 0) & (span != own)) > len(span):
                continue
            span[span < 0] = own
            best[match.label] = max(best.get(match.label, 0.0), match.share)
        return best


def scan(text: str | None, index: Index | None = None) -> tuple:
    """Word count, phrase count, first and last phrase position, phrase labels, all labels and score."""
    index = index or Index(templates())
    words = split(text)
    places: dict[bytes, list[int]] = defaultdict(list)
    if not index.known.isdisjoint(words):
        for i, word in enumerate(words):
            if word in index.known:
                places[word].append(i)
    named = [(i, label) for phrase, label in index.phrases for i in places.get(phrase[0], ()) if words[i : i + len(phrase)] == phrase]
    found = index.labels(words, places)
    at = [i for i, _ in named]
    base = {label for _, label in named}
    return (
        len(words), len(named), min(at, default=None), max(at, default=None),
        ",".join(sorted(base)), ",".join(sorted(base | found.keys())), min(1.0, max(found.values(), default=0.0)),
    )


def learn(docs: DataFrame, text_col: str = "text") -> Index:
    """The index of all known licences, with the rarity that their words have in `docs`."""
    known = templates()
    vocabulary = frozenset(word for template in known for word in split(template.text))

    def count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(vocabulary.intersection(split(text)))
                counts[b""] += 1  # no word is empty: this counts the documents
        yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count_batches, "word binary, n long")
    rows = counted.groupBy("word").agg(F.sum("n").alias("n")).collect()  # bounded by the words of the licence texts
    counts = {bytes(row["word"]): row["n"] for row in rows}
    return Index(known, counts, counts.get(b"", 0))


COLUMNS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and the licences its text names or contains.

    `n_base`, `first_word` and `last_word` count and place the naming phrases, by word from 0;
    `base_labels` are the licences they name and `labels` those with all that the index found, sorted
    and joined by commas; `score` is the best share of a licence text found in place. A null text is an empty one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    index = learn(docs, text_col)
    names = [column.split()[0] for column in COLUMNS.split(", ")]

    def scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([scan(text, index) for text in batch["text"]], columns=names)
            found[["first_word", "last_word"]] = found[["first_word", "last_word"]].astype("Int64")
            found.insert(0, "id", batch["id"].array)
            yield found

    return map_texts(texts, scan_batches, COLUMNS).withColumnRenamed("id", id_col)
