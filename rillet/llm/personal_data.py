"""Take personal data out of texts, with the words that would give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  A
reader could still guess them from other words: a name that is only ever written
next to one address stands for that address.  How much a word tells is measured
over the whole corpus.  The information of an entity is ``log(N / mentions)``; a
word that stands near it in a share ``p`` of all its own occurrences gives away
``log(N / mentions) + log(p)`` of it.  Words that give away nearly everything are
made general (``<name>``, ``<number>``) or removed, in texts that mention the entity.

Copies of one passage are no evidence, so a word counts only if it stands near the
entity in several different surroundings.

The corpus is read three times: to find entities with the words near them, to count
those words everywhere, and to rewrite the texts.  Entities and words leave the
texts as hashes only.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import saved, shared
from rillet.llm.near_duplicates import shingles
from rillet.session import ship_library
from rillet.sources import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

NEAR = 10               # words on each side of an entity
CONTEXTS = 3            # different surroundings in which a word must stand near the entity
DISCLOSURE = 0.95       # share of an entity's information that a word may not give away
FILTER_BITS = 20

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\w+")

Span = tuple[int, int, str]     # start, end, kind


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Domains after each @, with the characters before it; long runs of characters are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_entities(text: str) -> list[Span]:
    """Personal data in the order of the text; spans of different kinds may overlap."""
    found = [(start, end, "email") for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() > 11:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, whatever its case."""
    return shingles(" ".join(words).casefold(), 1).view(np.int64)


def _other_words(text: str, entities: list[Span]) -> tuple[list[re.Match], np.ndarray]:
    """The words outside of all entities, and their hashes."""
    words, at, end = [], 0, 0
    for word in _WORD.finditer(text):
        while at < len(entities) and entities[at][0] < word.end():
            end = max(end, entities[at][1])
            at += 1
        if word.start() >= end:
            words.append(word)
    return words, word_hashes([word[0] for word in words])


def _mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each entity, with the words around it and a hash of its two neighbours."""
    for batch in batches:
        found = []
        for text_id, text in zip(batch["text_id"], batch["text"]):
            entities = find_entities(text)
            if entities:
                words, hashes = _other_words(text, entities)
                starts, hashes = [word.start() for word in words], hashes.tolist()
                for start, end, kind in entities:
                    value = text[start:end].casefold() if kind == "email" else re.sub("[^0-9.]", "", text[start:end])
                    entity = int.from_bytes(blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), signed=True)
                    left, right = bisect_left(starts, start), bisect_right(starts, end - 1)
                    found.append((text_id, entity, hash((*hashes[left - 1:left], 0, *hashes[right:right + 1])),
                                  list({*hashes[max(0, left - NEAR):left], *hashes[right:right + NEAR]})))
        yield pd.DataFrame(found, columns=["text_id", "entity", "context", "near"])


def _slot(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint64) >> np.uint64(64 - FILTER_BITS)


def _count_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in all texts, as ``total``; the row without a word counts all words.

    Tasks leave out words whose hash does not begin like one of ``words``.  That filter has a fixed size.
    """
    wanted = np.zeros(1 << FILTER_BITS, bool)
    begins = words.select(F.shiftrightunsigned("word", 64 - FILTER_BITS).cast("int").alias("slot")).distinct()
    wanted[[row.slot for row in begins.collect()]] = True
    wanted = shared(texts.sparkSession, wanted)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [word_hashes(_WORD.findall(text)) for text in batch["text"]]
            hashes = np.concatenate(hashes) if hashes else np.empty(0, np.int64)
            found, counts = np.unique(hashes[wanted.value[_slot(hashes)]], return_counts=True)
            yield pd.DataFrame({"word": pd.array([*found, None], "Int64"), "total": [*counts, len(hashes)]})

    return texts.select("text").mapInPandas(count, "word bigint, total bigint").groupBy("word").agg(
        F.sum("total").alias("total"))


def revealing_words(texts: DataFrame, disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """The words to take out of each text: ``text_id`` and ``words``, an array of word hashes.

    ``texts`` has ``text_id``, which equal texts share, and ``text``.
    """
    mentions = saved(texts.mapInPandas(_mentions, "text_id string, entity bigint, context bigint, near array<bigint>"),
                     "mentions")
    entities = (mentions.groupBy("entity").agg(F.count("*").alias("mentions"), F.countDistinct("context").alias("n"))
                .where(F.col("n") >= contexts).drop("n"))
    near = mentions.join(entities, "entity").withColumn("word", F.explode("near")).drop("near")
    pairs = saved(near.groupBy("entity", "word", "mentions")
                  .agg(F.count("*").alias("together"), F.countDistinct("context").alias("n"))
                  .where(F.col("n") >= contexts).drop("n"), "pairs")
    totals = saved(_count_words(texts, pairs), "totals")
    everything = totals.where("word IS NULL").agg(F.coalesce(F.sum("total"), F.lit(1))).first()[0]
    information = F.log(F.lit(float(everything)) / F.col("mentions"))
    given_away = information + F.log(F.least(F.col("together") / F.col("total"), F.lit(1.0)))
    revealing = pairs.join(totals, "word").where(given_away >= disclosure * information).select("entity", "word")
    return saved(near.join(revealing, ["entity", "word"]).groupBy("text_id").agg(F.collect_set("word").alias("words")),
                 "revealing-words")


def sanitise(text: str, revealing: set[int]) -> tuple[str, list[Span]]:
    """The text without its entities and the words whose hash is ``revealing``, and the spans taken out."""
    spans = find_entities(text)
    if len(revealing):
        words, hashes = _other_words(text, spans)
        spans += [(*word.span(), TERM) for word, key in zip(words, hashes.tolist()) if key in revealing]
        spans.sort(key=lambda span: (span[0], (*KINDS, TERM).index(span[2])))
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            word = text[start:end]
            general = (f"<{kind}>" if kind != TERM else "<number>" if any(map(str.isdigit, word))
                       else "<name>" if word[0].isupper() else "")
            parts += text[at:start], general
        at = max(at, end)
    return "".join(parts) + text[at:], spans


def _sanitise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [sanitise(text, () if words is None else set(words)) for text, words in zip(batch["text"], batch["words"])]
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": [text for text, _ in found], "spans": [
            [{"kind": kind, "start": start, "end": end} for start, end, kind in spans] for _, spans in found]})


def remove_personal_data(documents: DataFrame, disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """Each document without personal data: ``doc_id``, ``text`` and ``spans``.

    ``spans`` lists what was taken out by its place in the old text: ``kind`` (``email``,
    ``ip``, ``card``, ``phone`` or ``term``), ``start`` and ``end`` (exclusive), in
    characters from 0.  An entity is replaced by its kind.  Entities of different kinds
    may overlap; they are replaced together, by the first.

    A word is taken out as a ``term`` if it stands near one entity in ``contexts``
    different surroundings or more and gives away at least the share ``disclosure`` of
    its information.  Null texts count as empty, and equal texts are treated alike.
    Other columns are ignored.  An empty table gives no rows.
    """
    ship_library(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.md5("text"))
    words = revealing_words(texts.select("text_id", "text"), disclosure, contexts)
    return texts.join(words, "text_id", "left").select("doc_id", "text", "words").mapInPandas(
        _sanitise, "doc_id bigint, text string, spans array<struct<kind:string,start:bigint,end:bigint>>")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where the table ``documents`` holds personal data and words that give it away."""
    found = remove_personal_data(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == kind), False)).cast("bigint")
              .alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
