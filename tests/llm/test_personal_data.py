"""Personal data in texts that are made up for the tests; no address, number or name is real."""

import random
import re

from hypothesis import example, given, settings
from hypothesis import strategies as st

from rillet.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_entities(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
                "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


@settings(max_examples=1500, deadline=None)
@given(st.text("01249.-@+ a(", max_size=60))
@example("a@b@c.d.e@f.g 1.2.3.4.5.6.7.8 4111 1111-1111 1111 +1 (555) 010-9999 x@a..b 0001.2.3.4")
def test_entities_match_the_plain_patterns(text):
    assert personal_data.find_entities(text) == plain_entities(text)


def test_long_runs_take_little_time():
    text = "a" * 300_000 + "1" * 300_000 + "@" * 3 + "1." * 100_000 + "+1" + " " * 100_000
    assert len(personal_data.find_entities(text)) == 25_000


def filler(rng, n):
    return " ".join(rng.choice(["oak", "sea", "red", "sun", "map", "ice", "fog", "hay"]) for _ in range(n))


def test_words_that_give_an_entity_away(spark):
    rng = random.Random(2)
    rows = [(i, f"{filler(rng, 30)} ask Zorbel about desk k77 quvix {rng.choice('ab')}{i} zorb@mail.example {filler(rng, 9)}")
            for i in range(6)]
    rows += [(10 + i, filler(rng, 40)) for i in range(200)]
    copied = filler(rng, 5) + " Wendra wrote w@mail.example again " + filler(rng, 5)
    rows += [(300 + i, copied) for i in range(5)]                            # copies alone are no evidence
    rows += [(400, "Zorbel and quvix"), (None, None), (401, ""), (402, "1.2.3.4"), (402, "1.2.3.4")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, spans string")
    found = [(r.doc_id, r.text, {tuple(s) for s in r.spans}) for r in personal_data.remove_personal_data(docs).collect()]
    assert len(found) == len(rows)
    texts = dict((doc_id, text) for doc_id, text in rows)
    for doc_id, text, spans in found:
        terms = {texts[doc_id][start:end] for kind, start, end in spans if kind == "term"}
        if doc_id is not None and doc_id < 6:
            assert {"Zorbel", "k77"} <= terms <= {"ask", "Zorbel", "about", "desk", "k77", "quvix"}
            assert "<name>" in text and "<number>" in text and "<email>" in text and "Zorbel" not in text
        else:
            assert not terms
            assert text == re.sub(r"\S+@\S+", "<email>", texts[doc_id] or "").replace("1.2.3.4", "<ip>")
    assert personal_data.remove_personal_data(docs.limit(0)).collect() == []
