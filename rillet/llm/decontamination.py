"""Find benchmark passages in documents, also with other numbers, names or units.

Both sides are turned into templates: numbers, names and units of measure
become typed placeholders.  Windows of five template words are joined by their
hash.  What the placeholders stand for must then be consistent: a question with
"12" changed to "15" throughout is found, a chance match of unrelated numbers
is not counted.

A document that holds half of an item's windows holds one of any half of them, and
one more.  So documents and items meet over each item's rarest windows only, and a
phrase that many questions and documents share makes no pairs.  All windows of the
pairs found are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.common import mix64, saved, shared
from rillet.session import ship_library
from rillet.sources import read_table

WINDOW_WORDS = 5
LITERAL_WORDS = 3     # of a window; one of placeholders alone says nothing
COVERAGE = 0.5        # of an item's windows
WITHIN_TEXT = 3       # words from which an item without template windows is searched inside longer texts

# Units of measure, money and time that follow a number.
UNITS = frozenset("""
mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs ms kb mb gb tb hz khz mhz ghz w kw v
second seconds minute minutes hour hours day days week weeks month months year years
metre metres meter meters kilometre kilometres kilometer kilometers centimetre centimetres mile miles foot
feet inch inches gram grams kilogram kilograms pound pounds ounce ounces litre litres liter liters gallon
gallons dollar dollars cent cents euro euros percent degree degrees
""".split())

_LITERAL, _NUMBER, _UNIT, _NAME, _NOTHING = range(5)
_EDGES = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")
_NUMERIC = regex.compile(r"\p{N}[\p{N}.,:/]*")
_PLACEHOLDERS = np.array([0, 0x11, 0x22, 0x33, 0], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.random.default_rng(5).integers(0, 1 << 63, WINDOW_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BITS = 24            # of the filter of benchmark windows: 2 MB whatever the benchmark's size
_BLOCK = 1 << 15      # bits that one built-in bitmap holds


class Vocabulary(dict):
    """Numbers the distinct words seen; keeps each one's kind, hash and whether it ends a sentence."""

    LIMIT = 1 << 19

    def __init__(self) -> None:
        super().__init__()
        self.kind = np.zeros(self.LIMIT, np.int8)
        self.code = np.zeros(self.LIMIT, np.uint64)
        self.ends = np.zeros(self.LIMIT, bool)

    def __missing__(self, word: bytes) -> int:
        at = len(self)
        if at == len(self.kind):   # one text with more distinct words than the limit
            self.kind, self.code, self.ends = (np.concatenate((x, x)) for x in (self.kind, self.code, self.ends))
        text = word.decode()
        core = _EDGES.sub("", text)
        low = core.lower()
        self.kind[at] = (_NOTHING if not core else _NUMBER if _NUMERIC.fullmatch(core)
                         else _UNIT if low in UNITS else _NAME if core[0].isupper() else _LITERAL)
        self.code[at] = int.from_bytes(blake2b(low.encode(), digest_size=8).digest(), "little")
        self.ends[at] = text.rstrip("\"')]}»”’").endswith((".", "!", "?", ":"))
        self[word] = at
        return at

    def windows(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Hash of each template window, whether it counts, which words are placeholders, each word's hash, the words."""
        if len(self) > self.LIMIT // 2:
            self.clear()
        words = (text or "").encode().split()
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if (empty := self.kind[at] == _NOTHING).any():
            words = [w for w, no in zip(words, empty) if not no]
            at = at[~empty]
        kind = self.kind[at]
        begins = np.concatenate(([True], self.ends[at[:-1]]))[:len(at)]
        kind = np.where((kind == _NAME) & begins, _LITERAL, kind)  # a capital there is no sign of a name
        exact = self.code[at]
        code = np.where(kind == _LITERAL, exact, _PLACEHOLDERS[kind])
        literal = np.zeros(max(0, len(at) - WINDOW_WORDS + 1), np.int8)
        for j in range(WINDOW_WORDS):
            literal += kind[j:j + len(literal)] == _LITERAL
        return _hashes(code, WINDOW_WORDS), literal >= LITERAL_WORDS, kind != _LITERAL, exact, words


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    n = max(0, len(codes) - size + 1)
    found = np.zeros(n, np.uint64)
    for j in range(size):
        found += codes[j:j + n] * _STEPS[j]
    return mix64(found)


def _exact_windows(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words as they are written; very short ones count only as a whole text."""
    if size < WITHIN_TEXT and len(codes) != size:
        return np.empty(0, np.int64)
    return mix64(_hashes(codes, size) + np.uint64(size)).astype(np.int64)


def _slots(words: list[bytes], is_slot: np.ndarray, at: int) -> list[str]:
    return [_EDGES.sub("", words[i].decode()).lower() for i in range(at, at + WINDOW_WORDS) if is_slot[i]]


def _item_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The template windows of each item; of an item without any, exact windows and their ``size``."""
    vocabulary = Vocabulary()
    for batch in batches:
        rows = []
        for item, text in zip(batch["item_id"], batch["text"]):
            keys, good, is_slot, codes, words = vocabulary.windows(text)
            rows += [(item, keys[i].astype(np.int64), _slots(words, is_slot, i), 0) for i in np.flatnonzero(good)]
            if words and not good.any():
                size = min(len(words), WINDOW_WORDS)
                rows += [(item, key, [], size) for key in _exact_windows(codes, size)]
        yield pd.DataFrame(rows, columns=["item_id", "key", "theirs", "size"])


def _document_windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The windows of each text that may be an item's: ``digest``, ``key`` and ``ours``, the placeholders' values."""
    bit = F.col("key").bitwiseAND((1 << _BITS) - 1)
    bits = np.zeros((1 << _BITS) // _BLOCK * _BLOCK // 8, np.uint8)
    for row in items.groupBy((bit / _BLOCK).cast("int").alias("block")).agg(
            F.bitmap_construct_agg(bit % _BLOCK).alias("bits")).collect():
        bits[row.block * _BLOCK // 8:(row.block + 1) * _BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    known = shared(documents.sparkSession, bits)
    sizes = [row.size for row in items.select(F.col("size")).where(F.col("size") > 0).distinct().collect()]

    def is_known(keys: np.ndarray) -> np.ndarray:
        low = keys.astype(np.int64) & ((1 << _BITS) - 1)
        return (known.value[low >> 3] >> (low & 7).astype(np.uint8)) & 1 == 1

    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary()
        for batch in batches:
            rows = []
            for digest, text in zip(batch["digest"], batch["text"]):
                keys, good, is_slot, codes, words = vocabulary.windows(text)
                rows += {(digest, int(keys[i].astype(np.int64)), tuple(_slots(words, is_slot, i)))
                         for i in np.flatnonzero(good & is_known(keys))}
                for size in sizes:
                    exact = _exact_windows(codes, size)
                    rows += {(digest, int(key), ()) for key in exact[is_known(exact)]}
            yield pd.DataFrame(rows, columns=["digest", "key", "ours"])

    return documents.select(F.expr(_DIGEST).alias("digest"), "text").mapInPandas(
        matches, "digest string, key bigint, ours array<string>")


_DIGEST = "md5(coalesce(text, ''))"


def _contaminated_texts(documents: DataFrame, benchmark: DataFrame, coverage: float) -> DataFrame:
    """The texts that hold a benchmark item: ``digest``, ``item_id`` and ``coverage``."""
    ship_library(documents.sparkSession)
    items = saved(benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
                  .distinct().mapInPandas(_item_windows, "item_id bigint, key bigint, theirs array<string>, size int")
                  .groupBy("item_id", "key").agg(F.min("theirs").alias("theirs"), F.max("size").alias("size")), "benchmark")
    keys = items.select("key").distinct()
    ours = saved(_document_windows(documents, items).join(keys, "key", "left_semi").distinct(), "windows")

    # The rarest windows of each item, so many that a text without any of them cannot hold enough of the item.
    texts = ours.groupBy("key").agg(F.count("*").alias("texts"))
    rare = Window.partitionBy("item_id").orderBy(F.coalesce("texts", F.lit(0)), "key")
    ranked = items.join(texts, "key", "left").withColumns({
        "place": F.row_number().over(rare), "windows": F.count("*").over(Window.partitionBy("item_id"))})
    probes = ranked.where(F.col("place") <= F.col("windows") - F.ceil(F.col("windows") * coverage - 1e-9) + 1)
    pairs = ours.select("digest", "key").join(probes.select("item_id", "key"), "key").select(
        "digest", "item_id").distinct()
    found = saved(pairs.join(items.drop("size"), "item_id").join(ours, ["digest", "key"]), "matches")

    # For each value of an item's placeholders, the value that most of the document's windows give it.
    pair = ["digest", "item_id"]
    values = (found.select(*pair, F.explode(F.arrays_zip("theirs", "ours")).alias("s"))
              .groupBy(*pair, F.col("s.theirs").alias("theirs"), F.col("s.ours").alias("ours")).count()
              .groupBy(*pair, "theirs").agg(F.max(F.struct("count", "ours"))["ours"].alias("ours"))
              .groupBy(*pair).agg(F.map_from_entries(F.collect_list(F.struct("theirs", "ours"))).alias("values")))
    consistent = F.forall(F.arrays_zip("theirs", "ours"),
                          lambda s: F.element_at("values", s["theirs"]) == s["ours"])
    sizes = items.groupBy("item_id").agg(F.count("*").alias("windows"))
    return saved(found.join(values, pair, "left").where((F.size("theirs") == 0) | consistent)
                 .groupBy(*pair).agg(F.count_distinct("key").alias("held"))
                 .join(sizes, "item_id").select(*pair, (F.col("held") / F.col("windows")).alias("coverage"))
                 .where(F.col("coverage") >= coverage), "passages")


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame,
                            coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold a benchmark item, as ``doc_id``, ``item_id`` and ``coverage``.

    ``coverage`` is the share of the item's distinct template windows that the
    document holds with consistent placeholder values: each value of the item
    must always stand for the same value of the document.  Items of fewer than
    five words, or without a window of three plain words, are searched as they are
    written; those of one or two words are found only where they are the whole text.

    Null or empty texts hold nothing.  Documents without an id are searched too, and
    listed with a null ``doc_id``; items without one are left out.  Repeated rows
    count once.  Other columns are ignored.
    """
    found = _contaminated_texts(documents, benchmark, coverage)
    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.expr(_DIGEST).alias("digest"))
            .join(found, "digest").groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage")))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents whose text holds no benchmark item, with all their columns."""
    found = _contaminated_texts(documents, benchmark, coverage).select(F.col("digest").alias("_text")).distinct()
    rows = documents.select(F.struct(*documents.columns).alias("_row"), F.expr(_DIGEST).alias("_text"))
    return rows.join(found, "_text", "left_anti").select("_row.*")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Search the table ``documents`` for the items of ``benchmark``."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
