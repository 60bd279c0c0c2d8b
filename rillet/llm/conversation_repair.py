"""Repair the structure of conversations with the cheapest edits, and keep an audit of them.

A repaired conversation is an optional system turn, followed by pairs of a user
and an assistant turn.  Each turn is kept, given the role that is due, or
deleted, and turns without text are inserted where one is missing.  Every edit
has a price; of equally cheap repairs, the one whose edit letters come first in
ASCII order is taken.

The search walks along the turns and holds the cheapest edits for each role that
may have come last.  Edit strings are linked nodes that share their beginnings.
Each node knows its ancestors at distances 1, 2, 4 and so on, with a hash of the
string up to it, so two long strings are compared in a few steps; the letters
before the difference are then checked against hash collisions.

Turns are sorted over all tasks, so one conversation may span many of them.  Each
task solves its segments for every role that may come before; segments are then
chained.  Only the edit letters of a conversation ever meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import saved
from rillet.session import ship_library

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3          # for each truncated turn that stays
SEGMENT_TURNS = 20_000

#: By the initial of the last turn that stays ("" for none), the initial that is due next.
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: What completes a conversation that would end with this initial.
ENDINGS = {"": "", "a": "", "u": INSERT, "s": INSERT * 2}

_HASH_BASE, _HASH_PRIME = 911_382_323, (1 << 61) - 1
_SPACE = " \t\n\u000b\f\r"


class EditString:
    """A string of edit letters: the last letter, linked to the string before it.

    Compared strings must begin at the same empty string.
    """

    __slots__ = ("letter", "length", "hash", "up")

    def __init__(self, before: EditString | None = None, letter: str = ""):
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * _HASH_BASE + ord(letter)) % _HASH_PRIME if before else 0
        self.up = [before] if before else []
        while before and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def begin(self, length: int) -> EditString:
        """The string's first ``length`` letters."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: EditString) -> bool:
        length = min(self.length, other.length)
        a, b = self.begin(length), other.begin(length)
        if a.hash != b.hash:        # go back to the first letter after the longest common prefix
            for k in reversed(range(len(a.up))):
                if k < len(a.up) and a.up[k].hash != b.up[k].hash:
                    a, b = a.up[k], b.up[k]
        differ = None
        while a is not b:           # equal hashes may collide: compare letters back to the shared node
            if a.letter != b.letter:
                differ = a.letter < b.letter
            a, b = a.up[0], b.up[0]
        return self.length < other.length if differ is None else differ

    def __str__(self) -> str:
        letters, node = [], self
        while node.up:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


Best = dict[str, tuple[int, EditString]]


def _offer(best: Best, last: str, cost: int, edits: EditString, letter: str) -> None:
    if last not in best or cost <= best[last][0]:
        edits = EditString(edits, letter)
        if last not in best or cost < best[last][0] or edits < best[last][1]:
            best[last] = cost, edits


def next_turn(best: Best, initial: str, unusable: bool, truncated: bool) -> Best:
    """The cheapest edits for each last role after one more turn, from those before it."""
    best = dict(best)
    for last in ("", "s", "a", "u"):        # insert before the turn, at most a user and an assistant turn
        if last in best:
            _offer(best, DUE[last], best[last][0] + COST[INSERT], best[last][1], INSERT)
    after: Best = {}
    for last, (cost, edits) in best.items():
        _offer(after, last, cost + COST[DELETE], edits, DELETE)
        if not unusable:
            cost += TRUNCATED_COST * truncated
            if initial == DUE[last] or (initial == "s" and not last):
                _offer(after, initial, cost, edits, KEEP)
            if initial != DUE[last]:
                _offer(after, DUE[last], cost + COST[REROLE], edits, REROLE)
    return after


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solve runs of turns of one conversation for each role that may come before the run."""
    columns = ["conv_id", "no_id", "first", "initials", "solutions"]
    run, tables, initials, done = None, {}, [], []

    def close() -> None:
        if run is not None:
            done.append((*run, "".join(initials), [
                {"before": before, "last": last, "cost": cost, "edits": str(edits)}
                for before, best in tables.items() for last, (cost, edits) in best.items()]))

    part = None
    for batch in batches:
        for conv, no_id, at, initial, unusable, truncated in zip(
                batch["conv_id"], batch["no_id"], batch["id"], batch["initial"], batch["unusable"], batch["truncated"]):
            same = run is not None and run[:2] == (conv, no_id) and part == at >> 33
            if not same or len(initials) == SEGMENT_TURNS:
                close()
                # Only the first conversation of a sorted part, or a long one, can have begun before.
                before = list(DUE) if same or part != at >> 33 else [""]
                run, tables, initials = (conv, no_id, at), {last: {last: (0, EditString())} for last in before}, []
                part = at >> 33
            initials.append(initial)
            tables = {before: next_turn(best, initial, unusable, truncated) for before, best in tables.items()}
        if done:
            yield pd.DataFrame(done, columns=columns)
            done.clear()
    close()
    yield pd.DataFrame(done, columns=columns)


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Choose each segment's edits, so that the whole conversation is cheapest."""
    for batch in batches:
        found = []
        for conv, no_id, segments in batch.itertuples(index=False):
            best = {"": (0, (), ("",))}     # cost, edits of each segment, role before each segment
            for segment in segments:
                after = {}
                for way in segment["solutions"]:
                    if way["before"] in best:
                        cost, edits, roles = best[way["before"]]
                        new = cost + way["cost"], (*edits, way["edits"]), (*roles, way["last"])
                        after[way["last"]] = min(after.get(way["last"], new), new)
                best = after
            cost, edits, roles = min((cost + COST[INSERT] * len(ENDINGS[last]), (*edits[:-1], edits[-1] + ENDINGS[last]),
                                      roles) for last, (cost, edits, roles) in best.items())
            place, previous = 0, ""
            for segment, letters, role in zip(segments, edits, roles):
                found.append((conv, no_id, segment["first"], place, role, previous, segment["initials"], letters))
                place, previous = place + len(letters), segment["initials"][-1]
        yield pd.DataFrame(found, columns=["conv_id", "no_id", "first", "place", "last", "previous", "initials", "letters"])


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each edit.  Inserted turns get ids below zero, which no turn has."""
    for batch in batches:
        found = []
        for conv, no_id, first, place, last, previous, initials, letters in batch.itertuples(index=False):
            at = 0
            for i, letter in enumerate(letters):
                role, out_of_turn, turn = None, False, -1 - first - i
                if letter != INSERT:
                    initial, turn = initials[at], first + at
                    out_of_turn = bool(previous) and previous + initial not in ("su", "ua", "au")
                    previous, at = initial, at + 1
                if letter in (REROLE, INSERT):
                    last = DUE[last]
                    role = ROLES[last]
                elif letter == KEEP:
                    last = initial
                found.append((conv, no_id, turn, place + i, letter, role, out_of_turn))
        yield pd.DataFrame(found, columns=["conv_id", "no_id", "id", "place", "edit", "new_role", "out_of_turn"])


def _sorted_turns(rows: DataFrame) -> DataFrame:
    """All turns without their texts, with their fault and an ``id`` that rises along each conversation."""
    last = F.substring(F.rtrim("text", F.lit(_SPACE)), -1, 1)
    turns = rows.select("conv_id", "turn", "role", F.left("text", F.lit(40)).alias("head"), F.md5("text").alias("digest"),
                        (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut"))
    turns = turns.groupBy(*turns.columns).agg(F.count("*").alias("copies"))
    turns = turns.withColumn("said", F.md5(F.to_json(F.struct("conv_id", "role", "digest"))))
    first = turns.groupBy("said").agg(F.min(F.struct("turn"))["turn"].alias("first_turn"))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "head", "digest", "copy")]
    fault = (F.when(F.col("blank"), "blank").when((F.col("copy") > 1) | ~F.col("turn").eqNullSafe(F.col("first_turn")),
                                                  "duplicate").when(F.col("cut"), "truncated"))
    return saved(turns.join(first, "said")
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
                 .repartitionByRange(*order).sortWithinPartitions(*order)
                 .select("conv_id", "turn", "role", "digest", fault.alias("fault"),
                         F.monotonically_increasing_id().alias("id")), "turns")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row for each.

    Columns: ``conv_id``; ``place`` (from 0, without gaps); ``edit`` (K keep, R new
    role, D delete, I insert); ``role`` and ``text`` after the edit (before it, for
    deleted turns); ``turn`` and ``fault`` (null for inserted turns; ``blank``,
    ``duplicate``, ``truncated`` or null); ``out_of_turn`` (the role did not fit the
    turn before).  The repaired conversation is every row but the deleted ones.

    Turns follow their number, nulls first, then role and text; repeated rows are
    repeated turns.  Null roles and texts count as empty, and roles are told apart by
    their first letter.  Blank turns, and copies of an earlier turn, are always
    deleted.  Rows without a ``conv_id`` form one conversation.  Other columns are
    ignored.  An empty table gives no rows.
    """
    ship_library(conversations.sparkSession)
    rows = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = _sorted_turns(rows)
    conv = [F.coalesce("conv_id", F.lit(0)).alias("conv_id"), F.col("conv_id").isNull().alias("no_id")]
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    solutions = "array<struct<before:string,last:string,cost:bigint,edits:string>>"
    segments = (turns.select(*conv, "id", initial.alias("initial"),
                             F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("unusable"),
                             F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("truncated"))
                .repartition(F.shiftright("id", 33)).sortWithinPartitions("id")
                .mapInPandas(_segments, f"conv_id bigint, no_id boolean, first bigint, initials string, solutions {solutions}"))
    chained = (segments.groupBy("conv_id", "no_id")
               .agg(F.sort_array(F.collect_list(F.struct("first", "initials", "solutions"))).alias("segments"))
               .mapInPandas(_chain, "conv_id bigint, no_id boolean, first bigint, place bigint, last string, "
                                    "previous string, initials string, letters string"))
    edits = saved(chained.repartition("first").mapInPandas(
        _edits, "conv_id bigint, no_id boolean, id bigint, place bigint, edit string, new_role string, "
                "out_of_turn boolean"), "edits")
    conv_id = F.when(~F.col("no_id"), F.col("e.conv_id")).alias("conv_id")
    texts = rows.groupBy(F.md5("text").alias("digest")).agg(F.first("text").alias("text"))
    edited = (edits.alias("e").where("id >= 0").join(turns.alias("t"), "id").join(texts, "digest").select(
        conv_id, "place", "edit", F.coalesce("new_role", "role").alias("role"), "text", "turn", "fault", "out_of_turn"))
    inserted = edits.alias("e").where("id < 0").select(
        conv_id, "place", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"),
        F.lit(None).cast("bigint").alias("turn"), F.lit(None).cast("string").alias("fault"), "out_of_turn")
    return edited.unionByName(inserted)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`.

    Columns: ``conv_id``; ``gaps`` (turn numbers missing between the first and the
    last); how many turns were ``blank``, ``duplicate``, ``truncated`` and ``illegal``
    (out of turn); the ``cost`` of the edits; ``audit`` (their letters in order); and
    ``repaired_sha256`` of the lines ``role:text`` that remain.  The checksum needs
    the whole conversation in one row.
    """
    faults = {name: F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")}
    price = F.element_at(F.create_map(*[F.lit(x) for pair in COST.items() for x in pair]), F.col("edit"))
    stays = (F.col("fault") == "truncated") & (F.col("edit") != DELETE)
    line = F.when(F.col("edit") != DELETE, F.concat("role", F.lit(":"), "text"))
    turns = edits.groupBy("conv_id", "turn").agg(
        *faults.values(), F.count_if("out_of_turn").alias("illegal"),
        F.sum(price + F.when(stays, TRUNCATED_COST).otherwise(0)).alias("cost"),
        F.collect_list(F.struct("place", "edit", line.alias("line"))).alias("edits"))
    whole = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in (*faults, "illegal", "cost")],
        F.sort_array(F.flatten(F.collect_list("edits"))).alias("edits"))
    lines = F.filter(F.transform("edits", lambda e: e["line"]), lambda x: x.isNotNull())
    return whole.select("conv_id", "gaps", *faults, "illegal", "cost",
                        F.array_join(F.transform("edits", lambda e: e["edit"]), "").alias("audit"),
                        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
