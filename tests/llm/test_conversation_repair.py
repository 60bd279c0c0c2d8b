"""Conversation repair against an exhaustive search, on turns made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from rillet.llm import conversation_repair as repair


def cheapest(turns):
    """All edits of (initial, unusable, truncated) turns, tried one by one: cost and letters of the best."""
    best = None
    choices = [["D"] if unusable else ["K", "D", "Ru", "Ra"] for _, unusable, _ in turns]
    for edits in itertools.product(*choices):
        for gaps in itertools.product(("", "u", "a", "ua", "au"), repeat=len(turns) + 1):
            cost, letters, roles = 0, "", ""
            for gap, edit, turn in itertools.zip_longest(gaps, edits, turns):
                cost, letters, roles = cost + 3 * len(gap), letters + "I" * len(gap), roles + gap
                if turn:
                    letters += edit[0]
                    cost += {"K": 0, "R": 3, "D": 4}[edit[0]] + 3 * (turn[2] and edit != "D")
                    roles += {"K": turn[0], "D": ""}.get(edit[0], edit[1:])
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


def rows_of(seed, n):
    rng = random.Random(seed)
    return [(rng.choice("uuaasx"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(n)]


@pytest.mark.parametrize("n", [1, 2, 3, 4])
def test_cheapest_edits(n):
    for seed in range(25 if n < 4 else 3):
        best = {"": (0, repair.EditString())}
        turns = rows_of(seed, n)
        for turn in turns:
            best = repair.next_turn(best, *turn)
        ends = [(cost + 3 * len(repair.ENDINGS[last]), str(edits) + repair.ENDINGS[last])
                for last, (cost, edits) in best.items()]
        assert min(ends) == cheapest(turns)


def test_edit_strings_compare_like_strings(monkeypatch):
    rng = random.Random(5)
    for prime in (repair._HASH_PRIME, 3):       # the small one makes hashes collide
        monkeypatch.setattr(repair, "_HASH_PRIME", prime)
        nodes = [repair.EditString()]
        for _ in range(400):
            nodes.append(repair.EditString(rng.choice(nodes[-5:]), rng.choice("DK")))
        for _ in range(2000):
            a, b = rng.choice(nodes), rng.choice(nodes)
            if prime > 3 or a.length == b.length and str(a)[:-1] == str(b)[:-1]:
                assert (a < b) == (str(a) < str(b))


TURNS = "conv_id bigint, turn bigint, role string, text string, fault string, place string"


def made_up(seed, n):
    rng = random.Random(seed)
    return [(rng.choice(["user", "assistant", "assistant", "user", "system", None]),
             rng.choice(["Good.", "Fine?", "so", "", None, "one. two", f"{rng.random()}!"])) for _ in range(n)]


@pytest.mark.parametrize("segment", [3, 20_000])
def test_whole_conversations(spark, monkeypatch, segment):
    """Equal to one pass over all turns, also where a conversation is solved in many segments."""
    talks = {1: made_up(1, 60), 2: made_up(2, 7), 3: made_up(3, 1), None: made_up(4, 12), 5: [("user", "")]}
    rows = [(conv, turn, *row, "x", None) for conv, talk in talks.items() for turn, row in enumerate(talk)]
    rows += [(2, None, "system", "Be kind.", None, None)] * 3 + [(2, 90, "user", "Good.", None, None)]
    talks[2] = [("system", "Be kind.")] * 3 + talks[2] + [("user", "Good.")]
    solve = repair._segments

    def small_segments(batches):
        repair.SEGMENT_TURNS = segment
        yield from solve(batches)

    monkeypatch.setattr(repair, "_segments", small_segments)
    edits = repair.repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5)).cache()
    found = {r.conv_id: r for r in repair.summarise_repairs(edits).collect()}
    assert set(found) == set(talks)
    for conv, talk in talks.items():
        seen, best, faults = set(), {"": (0, repair.EditString())}, []
        talk = [(role or "", text or "") for role, text in talk]
        for row in talk:
            end = row[1].strip()[-1:]
            faults.append("blank" if not end else "duplicate" if row in seen else "" if end in ".!?" else "truncated")
            seen.add(row)
            best = repair.next_turn(best, row[0][:1] or " ", faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated")
        cost, audit = min((c + 3 * len(repair.ENDINGS[last]), str(e) + repair.ENDINGS[last]) for last, (c, e) in best.items())
        row = found[conv]
        assert (row.cost, row.audit) == (cost, audit)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = zip(talk, talk[1:])
        assert row.illegal == sum((a[0][:1] or " ") + (b[0][:1] or " ") not in ("su", "ua", "au") for a, b in pairs)
        kept = sorted((r for r in edits.collect() if r.conv_id == conv and r.edit != "D"), key=lambda r: r.place)
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in kept))
        lines = "\n".join(f"{r.role}:{r.text}" for r in kept)
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        texts = iter(talk)
        assert all(r.edit == "I" or any(text == r.text for _, text in texts) for r in kept)
    assert found[2].gaps == 83


def test_no_conversations(spark):
    edits = repair.repair_conversations(spark.createDataFrame([], TURNS))
    assert repair.summarise_repairs(edits).collect() == []
