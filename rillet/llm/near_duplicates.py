"""Near-copies of documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles; a shingle's weight
is its count in the text times its inverse document frequency.  Improved
consistent weighted sampling (Ioffe, 2010) draws samples that two documents
share with a probability equal to their weighted Jaccard similarity.  Samples
are joined into bands.  Documents that share a band are compared exactly.

Steps and their cost:

1. One pass counts in how many documents each shingle occurs, in a table of
   ``2**DF_BITS`` hashed counters.  Its size does not depend on the corpus, and
   its error is the same share of the documents at every corpus size.
2. A second pass writes the band keys and a digest of every text.
3. Equal texts are one text from here on, known by its digest.
4. Every member of a band is compared with one hub of it first.  Broad bands
   take the text with the most copies as their hub.  Narrow bands, whose members
   are very alike, take a random one, each band another.  This joins most of a
   large group at a cost that grows with its size.
5. Connected components of the links are the groups so far.  All pairs of a band
   whose texts are in different groups are then compared too, so that no link is
   lost because neither text is like the hub.  They are compared inside tasks, in
   lists of bounded size, and only links that join two groups become rows.
6. Texts are read only if their samples agree often enough with another text's for a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import mix64, saved, shared
from rillet.llm.components import connected_components
from rillet.session import ship_library
from rillet.sources import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BROAD = (12, 4)    # bands, samples in each
NARROW = (6, 8)    # the same samples, cut into longer bands
SAMPLES = 48
#: Of two texts that link, fewer samples agree in less than one case of 10,000.
AGREEING = 27

DF_BITS = 20
DF_BLOCK = 1 << 14
#: Only shingles in more documents than this share, and this number, weigh less than others.
COMMON = (0.01, 100)
BAND_BLOCK = 1024       # members of a band that are compared with as many others in one list
BAND_TEXT = 16 << 20    # characters that they have together
MARK_BITS = 26

_random = np.random.default_rng(20100801)
_BYTES = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GAMMA_R = _random.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_GAMMA_C = np.log(_random.gamma(2, 1, 1 << 16)).astype(np.float32)
_UNIFORM = _random.random(1 << 16, dtype=np.float32)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_CHUNK_WORDS = 1 << 16


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < length:
        size = 1 << max(16, (length - 1).bit_length())
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of all runs of ``words`` words; a shorter text is one shingle."""
    parts = (text or "").encode().split()
    size = min(words, len(parts))
    found = []
    for at in range(0, len(parts) - size + 1 if size else 0, _CHUNK_WORDS):
        data = np.frombuffer(b" ".join(parts[at:at + _CHUNK_WORDS + size - 1]) + b" ", np.uint8)
        up, down = _power_tables(len(data) + 1)
        ends = np.flatnonzero(data == 32)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * up[:len(data)], out=sums[1:])
        starts = np.concatenate(([0], ends[:-1] + 1))[:len(ends) - size + 1]
        found.append(mix64((sums[ends[size - 1:]] - sums[starts]) * down[starts]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def weighted(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, sorted, and their weights."""
    keys, counts = np.unique(shingles(text), return_counts=True)
    return keys, counts * idf[(keys >> np.uint64(64 - DF_BITS)).astype(np.int64)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones; 0 for two empty sets."""
    _, at, bt = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    low = float(np.minimum(a[1][at], b[1][bt]).sum())
    high = float(a[1].sum() + b[1].sum()) - low
    return low / high if high else 0.0


def samples(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``SAMPLES`` consistent weighted samples, as 64-bit codes."""
    best = np.full(SAMPLES, np.inf, np.float32)
    codes = np.zeros(SAMPLES, np.uint64)
    for at in range(0, len(keys), 4096):
        key = keys[at:at + 4096, None]
        mixed = key * _FACTORS
        mixed ^= mixed >> np.uint64(32)
        r = _GAMMA_R[mixed & np.uint64(0xFFFF)]
        beta = _UNIFORM[(mixed >> np.uint64(16)) & np.uint64(0xFFFF)]
        log_c = _LOG_GAMMA_C[mixed >> np.uint64(48)]
        t = np.floor(np.log(weights[at:at + 4096, None]).astype(np.float32) / r + beta)
        value = log_c - r * (t - beta + 1)
        low = value.argmin(axis=0)
        k = np.arange(SAMPLES)
        better = value[low, k] < best
        best[better] = value[low, k][better]
        drawn = mix64(key[low, 0] + t[low, k].astype(np.int64).astype(np.uint64) * _BASE)
        codes[better] = drawn[better]
    return codes


def _bands(codes: np.ndarray) -> np.ndarray:
    """One key for each broad band, then one for each narrow band."""
    found = []
    for salt, (bands, rows) in enumerate((BROAD, NARROW)):
        part = codes[:bands * rows].reshape(bands, rows)
        key = np.arange(bands, dtype=np.uint64) + np.uint64(1000 * salt + 1)
        for i in range(rows):
            key = mix64(key * _BASE + part[:, i])
        found.append(key)
    return np.concatenate(found).view(np.int64)


def _count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(1 << DF_BITS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            slots = shingles(text) >> np.uint64(64 - DF_BITS)
            counts[np.unique(slots).astype(np.int64)] += 1
    yield _blocks({i: part for i, part in enumerate(counts.reshape(-1, DF_BLOCK)) if part.any()})


def _add_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, data in zip(batch["block"], batch["counts"]):
            part = np.frombuffer(data, np.int64)
            total[block] = total[block] + part if block in total else part
    yield _blocks(total)


def _blocks(parts: dict[int, np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"block": list(parts), "counts": [x.tobytes() for x in parts.values()]},
                        columns=["block", "counts"])


def inverse_document_frequency(documents: DataFrame) -> np.ndarray:
    """log(1 + N / df) for each of the ``2**DF_BITS`` hashed shingle counters, over all documents.

    Shingles that are not ``COMMON`` weigh the same.  Otherwise the words that near-copies share would weigh
    less the more copies there are, and large groups would fall apart.
    """
    schema = "block int, counts binary"
    blocks = (documents.select("text").mapInPandas(_count_documents, schema)
              .repartition((1 << DF_BITS) // DF_BLOCK, "block").mapInPandas(_add_blocks, schema))
    df = np.zeros(((1 << DF_BITS) // DF_BLOCK, DF_BLOCK), np.int64)
    for row in blocks.collect():
        df[row.block] = np.frombuffer(row.counts, np.int64)
    n = max(documents.count(), 1)
    return np.log1p(n / np.maximum(df.ravel(), max(COMMON[0] * n, COMMON[1]))).astype(np.float32)


def _agree(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two texts share enough samples to be compared."""
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, SAMPLES) for x in (a, b))
    return pd.Series((left == right).sum(axis=1) >= AGREEING)


class _Members:
    """A list of texts of one band: each one's digest, its group's digest, its side of the list and its samples.

    Members on one side are compared in another list, unless the side is 2.
    """

    def __init__(self, packed: list[bytes]):
        data = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
        self.digests = [m[:16] for m in packed]
        self.root = pd.factorize(np.array([m[16:32] for m in packed], object))[0]
        self.side, self.codes = data[:, 32], data[:, 33:]

    def partners(self, i: int) -> np.ndarray:
        """Later members in other groups that share enough samples with member ``i`` for a link."""
        apart = (self.root[i + 1:] != self.root[i]) & ((self.side[i] == 2) | (self.side[i + 1:] != self.side[i]))
        other = np.flatnonzero(apart) + i + 1
        return other[(self.codes[other] == self.codes[i]).sum(axis=1) >= AGREEING]


def _with_partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The members of each list that may link to another of it."""
    for batch in batches:
        found: list[tuple[int, bytes, bytes]] = []
        for number, packed in zip(batch["list"], batch["members"]):
            members = _Members(packed)
            used = np.zeros(len(packed), bool)
            for i in range(len(packed) - 1):
                near = members.partners(i)
                used[near] = True
                used[i] |= len(near) > 0
            found += [(number, members.digests[i], packed[i]) for i in np.flatnonzero(used)]
        yield pd.DataFrame(found, columns=["list", "digest", "member"])


def _joining_links(packed: list[bytes], texts: list[str], idf: np.ndarray, similarity: float) -> list[tuple[bytes, bytes]]:
    """Links between the members of a list, as many as join all groups that have a link."""
    members = _Members(packed)
    sets = [weighted(text, idf) for text in texts]
    lengths = np.array([len(keys) for keys, _ in sets])
    known, numbers = np.unique(np.concatenate([keys for keys, _ in sets]), return_inverse=True)
    numbers = np.split(numbers, np.cumsum(lengths)[:-1])
    total = np.array([weights.sum() for _, weights in sets])
    own = np.zeros(len(known))
    links = []
    for i in range(len(packed) - 1):
        near = members.partners(i)
        if not len(near):
            continue
        own[numbers[i]] = sets[i][1]
        smaller = np.minimum(own[np.concatenate([numbers[j] for j in near])], np.concatenate([sets[j][1] for j in near]))
        low = np.add.reduceat(smaller, np.cumsum(lengths[near]) - lengths[near])
        own[numbers[i]] = 0
        # Sums in another order may differ by rounding, so the similarity itself decides.
        for j in near[low >= (similarity - 1e-6) * (total[i] + total[near] - low)]:
            if members.root[i] != members.root[j] and weighted_jaccard(sets[i], sets[j]) >= similarity:
                links.append((members.digests[i], members.digests[j]))
                members.root[members.root == members.root[j]] = members.root[i]
    return links


def _whole_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one list at a time, from rows sorted by ``list``."""
    rest = pd.DataFrame()
    for batch in batches:
        if len(batch):
            rows = pd.concat((rest, batch))
            open_list = rows["list"] == rows["list"].iloc[-1]
            yield from (group for _, group in rows[~open_list].groupby("list"))
            rest = rows[open_list]
    if len(rest):
        yield rest


def _may_be_in(digests: DataFrame, column: str) -> Column:
    """False for most values of ``column`` that are not in ``digests``, and true for all that are.

    Rows that need no join are told apart by it before they are shuffled.  It is a bitmap of
    ``2**MARK_BITS`` bits, whatever the number of rows.
    """
    def slot(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(1 << MARK_BITS)) + 1

    marks = (digests.select(slot("digest").alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bits = np.zeros((1 << MARK_BITS - 15, 1 << 12), np.uint8)
    for row in marks:
        bits[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    known = shared(digests.sparkSession, bits.ravel())

    def marked(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy() - 1
        return pd.Series((known.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return F.pandas_udf(marked, "boolean")(slot(column))


def _text_groups(texts: DataFrame, similarity: float) -> DataFrame:
    """Every different text: its ``digest``, ``first_id``, ``copies`` and ``root``, the digest its group shares.

    ``texts`` has ``doc_id``, ``digest`` and ``text``.
    """
    spark = texts.sparkSession
    ship_library(spark)
    idf = shared(spark, inverse_document_frequency(texts))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            drawn = [samples(*found) if len((found := weighted(text, idf.value))[0]) else None for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "digest": batch["digest"],
                                "bands": [None if codes is None else _bands(codes) for codes in drawn],
                                "codes": [None if codes is None else codes.astype(np.uint8).tobytes() for codes in drawn],
                                "size": batch["text"].str.len()})

    signed = saved(texts.select("doc_id", "digest", "text").mapInPandas(
        sign, "doc_id bigint, digest binary, bands array<bigint>, codes binary, size bigint"), "signatures")
    copies = saved(signed.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
        F.first("codes").alias("codes"), F.first("size").alias("size")), "texts")
    agree = F.pandas_udf(_agree, "boolean")

    def members(narrow: bool) -> DataFrame:
        bands = F.slice("bands", *((BROAD[0] + 1, NARROW[0]) if narrow else (1, BROAD[0])))
        return copies.select("digest", "copies", "codes", "size", F.posexplode(bands).alias("band", "key"))

    def pairs_with_hubs(narrow: bool) -> DataFrame:
        rank = F.struct(F.xxhash64("digest", "band") if narrow else F.col("copies"), "digest", "codes")
        hubs = members(narrow).groupBy("key").agg(F.max(rank).alias("hub"), F.count("*").alias("n")).where("n > 1")
        return (members(narrow).join(hubs, "key").where("hub.digest != digest").where(agree("codes", "hub.codes"))
                .select(F.col("hub.digest").alias("a"), F.col("digest").alias("b")).distinct())

    def other_links(groups: DataFrame) -> DataFrame:
        placed = members(narrow=False).join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
            "root", F.coalesce("root", "digest"))
        blocks = F.ceil(F.greatest(F.count("*") / BAND_BLOCK, F.sum("size") / BAND_TEXT))
        mixed = placed.groupBy("key").agg(blocks.alias("blocks"), F.min("root").alias("low"), F.max("root").alias("high"))
        mixed = mixed.where("low < high").select("key", "blocks")
        # Each two blocks of a band meet in one list, so that a large band is shared among many tasks.
        block = F.pmod(F.xxhash64("digest"), "blocks")
        met = placed.join(mixed, "key").withColumn("block", block).withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        side = F.when(F.col("block") == F.col("other"), F.lit(b"\2")).when(
            F.col("block") < F.col("other"), F.lit(b"\0")).otherwise(F.lit(b"\1"))
        lists = met.groupBy(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("list")).agg(
            F.collect_list(F.concat("digest", "root", side, "codes")).alias("members"))
        listed = saved(lists.mapInPandas(_with_partners, "list bigint, digest binary, member binary"), "lists")
        compared = texts_of(listed.select("digest"), "listed")
        return saved(listed.join(compared, "digest").select("list", "member", "text").repartition("list")
                     .sortWithinPartitions("list").mapInPandas(compare_lists, "a binary, b binary"), "other-links")

    def compare_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[bytes, bytes]] = []
        for rows in _whole_lists(batches):
            found += _joining_links(rows["member"].tolist(), rows["text"].tolist(), idf.value, similarity)
            if len(found) >= 10_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        yield pd.DataFrame(found, columns=["a", "b"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
            keep = []
            for a, b, left, right in zip(batch["a"], batch["b"], batch["left"], batch["right"]):
                if a not in known:
                    known = {a: weighted(left, idf.value)}
                keep.append(weighted_jaccard(known[a], weighted(right, idf.value)) >= similarity)
            yield batch.loc[keep, ["a", "b"]]

    def texts_of(digests: DataFrame, name: str) -> DataFrame:
        # Each text that is compared is written once, however many copies and pairs it has.
        wanted = saved(digests.distinct(), f"{name}-digests")
        some = texts.select("digest", "text").where(_may_be_in(wanted, "digest"))
        return saved(some.join(wanted, "digest", "left_semi").dropDuplicates(["digest"]), f"{name}-texts")

    def linked(candidates: DataFrame, name: str) -> DataFrame:
        candidates = saved(candidates, f"{name}-pairs")
        compared = texts_of(candidates.select(F.explode(F.array("a", "b")).alias("digest")), name)
        return saved(candidates.join(compared.toDF("b", "right"), "b").join(compared.toDF("a", "left"), "a")
                     .select("a", "b", "left", "right").mapInPandas(compare, "a binary, b binary"), name)

    links = linked(pairs_with_hubs(narrow=False), "links")
    near_hub = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
    links = links.unionByName(linked(_across(pairs_with_hubs(narrow=True), near_hub), "more-links"))
    groups = connected_components(links)
    # Groups stand for their links from here on.
    links = groups.toDF("a", "b").unionByName(other_links(groups))
    groups = connected_components(links)
    return copies.join(groups, F.col("digest") == F.col("node"), "left").select(
        "digest", "first_id", "copies", F.coalesce("root", "digest").alias("root"))


def _across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose documents are not in one group yet."""
    for side in ("a", "b"):
        roots = groups.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
        pairs = pairs.join(roots, side, "left")
    return (pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))


#: Identifies a text; null counts as empty.
_DIGEST = "unhex(md5(coalesce(text, '')))"


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.expr(_DIGEST).alias("digest"),
                            F.coalesce("text", F.lit("")).alias("text"))


def group_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id`` and ``group_id``, the smallest ``doc_id`` of its group.

    Documents are in one group if their texts are equal or linked, over other
    documents where needed, by a weighted Jaccard similarity of ``similarity``
    or more.  A null text counts as empty; empty texts are equal.  Texts
    of white space only, or fewer than five words, link only if their words are
    equal.  Rows without a ``doc_id`` are grouped like others; the ``group_id`` is
    null if no row of the group has one.  Other columns are ignored.  An empty
    table gives no rows.
    """
    texts = _texts(documents)
    groups = saved(_text_groups(texts, similarity), "groups")
    named = groups.join(groups.groupBy("root").agg(F.min("first_id").alias("group_id")), "root")
    return texts.select("doc_id", "digest").join(named.select("digest", "group_id"), "digest").drop("digest")


def keep_one_of_each_group(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each group of near-copies, with all its columns.

    It is the row with the smallest ``doc_id`` (null last); of rows that share this
    ``doc_id``, the text decides.  Every text that is like no other stays, also where
    documents share a ``doc_id``, and of repeated rows one stays.
    """
    groups = saved(_text_groups(_texts(documents), similarity), "groups")
    order = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    best = groups.groupBy("root").agg(F.min(order)["digest"].alias("digest"))
    surplus = groups.join(best, "digest", "left_anti").select(F.col("digest").alias("_text"), F.lit(False).alias("_one"))
    repeated = groups.where("copies > 1").join(best, "digest", "left_semi").select(
        F.col("digest").alias("_text"), F.lit(True).alias("_one"))
    listed = saved(surplus.unionByName(repeated), "copies")
    rows = documents.select(F.struct(*documents.columns).alias("_row"), F.expr(_DIGEST).alias("_text")).withColumn(
        "_listed", _may_be_in(listed.select(F.col("_text").alias("digest")), "_text"))
    # Most texts have no copy, and their rows stay where they are.
    some = rows.where("_listed").join(listed, "_text", "left")
    place = F.struct(F.col("_row.doc_id").isNull(), "_row.doc_id", F.md5(F.to_json("_row")))
    one = some.where("_one").groupBy("_text").agg(F.min_by("_row", place).alias("_row"))
    return rows.where("NOT _listed").select("_row.*").unionByName(
        some.where("_one IS NULL").select("_row.*")).unionByName(one.select("_row.*"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-copies in the table ``documents``."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
