"""How text filters interact: what each one removes alone, after others, and in every possible order.

A document's failed filters are a set of five bits, so all orders are worked out from the number of
documents per set. Copies are found in compressed tries of whole texts: every task first merges the
copies it reads, then texts are dealt out by ranges of their first bytes, so that equal texts meet in one
trie, whose terminals hold the smallest id.
"""

from __future__ import annotations

import bisect
import itertools
import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealgrid.llm.common import attach, cut

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
FILTERS = "ABCDE"  # few words, few distinct words, many capitals, symbols, copies of a text with a smaller id
COPY = 16  # the bit of the last filter
HEAD = 6  # bytes of a text that its range is chosen by; as numbers they stay exact in a double
TRIE_BYTES = 32_000_000  # text that one trie holds before the next is begun


def failures(text: bytes, n_chars: int) -> int:
    """The bits of the filters, but the one for copies, that a text in UTF-8 fails."""
    words = text.split()
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITAL_PERCENT * n_chars) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


class Trie:
    """A compressed trie of texts. A terminal holds the smallest id seen with its text."""

    __slots__ = ("branches", "id", "rows", "failed")

    def __init__(self) -> None:
        self.branches: dict[int, tuple[bytes, Trie]] = {}
        self.id = None
        self.rows: Counter = Counter()  # with that id, by language
        self.failed = 0

    def terminal(self, text: bytes) -> Trie:
        """The node at which `text` ends, made if there is none."""
        node, at = self, 0
        while at < len(text):
            edge, child = node.branches.get(text[at], (b"", None))
            if child is None:
                child = Trie()
                node.branches[text[at]] = text[at:], child
                return child
            if not text.startswith(edge, at):
                shared = _shared(edge, text[at : at + len(edge)])
                middle = Trie()
                middle.branches[edge[shared]] = edge[shared:], child
                edge, child = edge[:shared], middle
                node.branches[text[at]] = edge, child
            node, at = child, at + len(edge)
        return node

    def terminals(self) -> Iterator[tuple[bytes, Trie]]:
        """All texts with the nodes at which they end."""
        todo = [(b"", self)]
        while todo:
            text, node = todo.pop()
            if node.rows:
                yield text, node
            todo += [(text + edge, child) for edge, child in node.branches.values()]


def _shared(one: bytes, other: bytes) -> int:
    """Length of the longest common prefix."""
    size = min(len(one), len(other))
    differing = np.flatnonzero(np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size))
    return int(differing[0]) if len(differing) else size


class _Merged:
    """Rows that lost to a copy with a smaller id, and the trie of the rows that have not."""

    def __init__(self) -> None:
        self.trie, self.size, self.out = Trie(), 0, []

    def add(self, row_id, language: str, rows: int, text: bytes, failed: int | None, n_chars: int = 0) -> None:
        node = self.trie.terminal(text)
        if not node.rows:
            node.failed = failures(text, n_chars) if failed is None else failed
            self.size += len(text)
        elif node.id != row_id and (node.id is None or row_id is not None and row_id < node.id):
            self.lose(node)
        elif node.id != row_id:
            self.out.append((row_id, language, rows, node.failed | COPY, None))
            return
        node.id = row_id
        node.rows[language] += rows

    def lose(self, node: Trie) -> None:
        self.out += [(node.id, language, n, node.failed | COPY, None) for language, n in node.rows.items()]
        node.rows.clear()

    def finish(self, with_text: bool) -> None:
        """Give out the rows whose ids are the smallest, and begin a new trie."""
        for text, node in self.trie.terminals():
            self.out += [(node.id, language, n, node.failed, text if with_text else None) for language, n in node.rows.items()]
        self.trie, self.size = Trie(), 0


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _range_bounds(texts: DataFrame, n: int) -> list[int]:
    """First bytes, as numbers, that split `texts` into `n` ranges of about the same size."""
    if n == 1:
        return []
    head = F.conv(F.rpad(F.hex(F.substring(F.encode("text", "UTF-8"), 1, HEAD)), 2 * HEAD, "0"), 16, 10).cast("long")
    return texts.select(F.percentile_approx(head, [i / n for i in range(1, n)])).first()[0] or []


def failed_filters(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """`id`, `lang` and `failed`, the bits of the filters that the document fails, with the number of such `rows`.

    Null texts and languages count as empty ones. Rows that repeat an id and text are no copies of each
    other; a row without an id is a copy of any row with one. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(texts, n)
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, lang string, rows long, failed int, text binary"

    def place(row_id, text: bytes | None) -> tuple[int, int]:
        """The range of a text, and a hash of it. A head that fills several ranges has its texts spread over them."""
        if text is None:
            return zlib.crc32(str(row_id).encode()) % n, 0
        start, code = int.from_bytes(text[:HEAD].ljust(HEAD, b"\0"), "big"), zlib.crc32(text)
        first, last = bisect.bisect_left(bounds, start), bisect.bisect_right(bounds, start)
        return first + code % (last - first + 1), code

    def merge_read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = _Merged()
            for row_id, language, text in zip(*(column.to_pylist() for column in batch.columns)):
                merged.add(row_id, language, 1, text.encode("utf-8", "surrogatepass"), None, len(text))
            merged.finish(with_text=True)
            yield _batch([(*row, *place(row[0], row[-1])) for row in merged.out], _schema(batch, ["place", "code"]))

    def merge_dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged, last, schema = _Merged(), None, None
        for batch in batches:
            schema = _schema(batch)
            for row_id, language, rows, failed, text, _, code in zip(*(column.to_pylist() for column in batch.columns)):
                if text is None:
                    merged.out.append((row_id, language, rows, failed, None))
                    continue
                if merged.size > trie_bytes and code != last:  # equal texts come one after another
                    merged.finish(with_text=False)
                merged.add(row_id, language, rows, text, failed)
                last = code
            yield _batch(merged.out, schema)
            merged.out.clear()
        merged.finish(with_text=False)
        if schema:
            yield _batch(merged.out, schema)

    dealt = texts.mapInArrow(merge_read, f"{columns}, place int, code long").repartitionById(n, F.col("place"))
    return dealt.sortWithinPartitions(F.substring("text", 1, HEAD), "code").mapInArrow(merge_dealt, columns).drop("text")


def _schema(batch: pa.RecordBatch, more: Sequence[str] = ()) -> pa.Schema:
    kinds = {"lang": pa.string(), "rows": pa.int64(), "failed": pa.int32(), "text": pa.binary(), "place": pa.int32(), "code": pa.int64()}
    return pa.schema([batch.schema.field("id"), *[(name, kinds[name]) for name in ("lang", "rows", "failed", "text", *more)]])


def _orders() -> list[tuple[str, int, int, int]]:
    """Every step of every order: the order, the step's number, its filter's bit and those of the filters before it."""
    out = []
    for order in itertools.permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            out.append(("".join(order), step, bit, before))
            before |= bit
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per language (`part`), order of the filters (`filter_order`) and `step` in it, with counts of documents.

    `kept` pass this filter and those before it, `removed` are left by those before but not by this one,
    `redundant` fail this one and another before it, and `unique_fails` fail no other. `good_lost` and
    `toxic_lost` are the removed ones with these labels, where any label row of an id counts.
    `shapley` is how many documents the filter removes in all orders together. Without documents there are no rows.
    """
    flags = ("quality", "toxic")
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(*[F.max(F.col(c) == 1).alias(c) for c in flags])
    found = attach(failed_filters(docs, id_col, text_col, lang_col), cut(known), "id")
    marked = lambda flag: F.sum(F.when(F.col(flag), F.col("rows")).otherwise(0)).alias(flag)
    sets = found.groupBy("lang", "failed").agg(F.sum("rows").alias("rows"), *map(marked, flags))  # at most 32 for a language

    fields = ("filter_order", "step", "bit", "before")
    steps = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(fields, step)]) for step in _orders()])
    each = sets.select("*", F.inline(steps))
    failed, bit, before = F.col("failed"), F.col("bit"), F.col("before")
    fails, gone = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(before) != 0
    total = lambda name, which, of="rows": F.sum(F.when(which, F.col(of)).otherwise(0)).cast("long").alias(name)
    first = F.lit(math.factorial(len(FILTERS))) / F.bit_count("failed")  # orders in which a given one of the failed filters comes first
    return each.groupBy(F.col("lang").alias("part"), "filter_order", "step").agg(
        total("kept", ~fails & ~gone),
        total("removed", fails & ~gone),
        total("redundant", fails & gone),
        total("unique_fails", failed == bit),
        total("good_lost", fails & ~gone, "quality"),
        total("toxic_lost", fails & ~gone, "toxic"),
        F.sum(F.when(fails, F.col("rows") * first.cast("long")).otherwise(0)).cast("long").alias("shapley"),
    )
