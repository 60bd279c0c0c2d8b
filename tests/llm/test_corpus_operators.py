"""The corpus operators on small made-up tables, against direct Python versions and exact round trips."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from rillet.llm import (chat, decontamination, mixing, near_duplicates, quality_model, quality_rules, sharding,
                        toxicity, url_filter, warc)
from rillet.session import run_folder
from rillet.sources import read_table

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string"


def some_text(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls in every column, empty and long texts, ties and repeated rows; ``size`` clashes with a result column."""
    base = some_text(1, 200)
    words = base.split()
    rows = [(i, some_text(100 + i, 20 + i), "en", f"s{i % 3}", 1, "x") for i in range(40)]
    rows += [(50, base, "en", "s0", 1, "x"), (51, base, "de", "s1", 1, None),
             (52, " ".join(words[:190] + ["other"] * 3), "en", "s0", 1, "x"),
             (60, None, "en", "s0", None, "x"), (61, "", None, "s1", 0, "x"), (62, " \n\t ", "en", None, 4, "x"),
             (63, "one", "en", "s0", 3, "x"), (64, "é|ß <|end|> \\b\n" * 3000, None, None, 1, "x"),
             (70, base + " tail", "en", "s2", 1, "x"), (70, base + " tail", "en", "s2", 1, "x")]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


def test_near_duplicates(odd_documents):
    found = near_duplicates.group_near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    group = {r.doc_id: r.group_id for r in found}
    assert group[50] == group[51] == group[52] == group[70] == 50
    assert group[60] == group[61] == 60 and group[62] == 62
    assert all(group[i] == i for i in range(40))
    kept = near_duplicates.keep_one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_consistent_samples_agree_as_often_as_the_sets_are_similar():
    idf = np.ones(1 << near_duplicates.DF_BITS, np.float32)
    shared, expected = 0, 0.0
    for seed in range(60):
        words = some_text(seed, 300).split()
        a = near_duplicates.weighted(" ".join(words), idf)
        b = near_duplicates.weighted(" ".join(words[:270] + some_text(-seed - 1, 30).split()), idf)
        expected += near_duplicates.weighted_jaccard(a, b)
        shared += (near_duplicates.samples(*a) == near_duplicates.samples(*b)).mean()
    assert abs(shared - expected) / 60 < 0.03


def test_shingles_ignore_white_space_and_cross_chunks(monkeypatch):
    text = some_text(3, 50)
    whole = near_duplicates.shingles(text)
    assert len(set(whole)) == 46
    monkeypatch.setattr(near_duplicates, "_CHUNK_WORDS", 7)
    assert (near_duplicates.shingles(text.replace(" ", " \n\t")) == whole).all()


def test_decontamination_finds_changed_numbers_and_names(spark):
    item = "Yesterday the baker called Anna sold 12 loaves to a man and later 12 loaves more for 30 euros in total"
    other = item.replace("12", "15").replace("30", "44").replace("Anna", "Maria")
    mixed = item.replace("sold 12", "sold 15").replace("Anna", "Maria")
    docs = spark.createDataFrame(
        [(1, some_text(1) + " " + item + " " + some_text(2)), (2, other), (3, some_text(5)), (4, None), (5, ""),
         (6, " ".join(item.split()[:8])), (7, mixed), (None, item)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(9, item), (10, None), (11, "too short"), (None, item)],
                                  "item_id bigint, text string")
    found = {r.doc_id: r.coverage for r in decontamination.find_benchmark_passages(docs, bench).collect()}
    assert set(found) == {None, 1, 2, 7}
    assert found[2] == 1 and found[7] < 1        # one number with two meanings is inconsistent
    assert {r.doc_id for r in decontamination.without_benchmark_passages(docs, bench).collect()} == {3, 4, 5, 6}


def test_mixing_reaches_every_target(odd_documents):
    plan = mixing.plan_mix(odd_documents).collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted(r.size for r in plan) == sorted(size(r.text) for r in odd_documents.collect())
    total = sum(r.size for r in plan)
    sources = {r.source: r for r in plan}
    assert abs(sum(r.target for r in sources.values()) - 1.5 * total) < 1e-6 * total
    for source, row in sources.items():
        taken = sum(r.taken for r in plan if r.source == source)
        assert row.target - 2 < taken <= row.target
        assert row.target <= 2 * row.source_size
    assert all(0 <= r.taken <= 2 * r.size for r in plan)
    mixed = mixing.mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert abs(sum(size(r.text) for r in mixed.collect()) - sum(r.taken for r in plan)) <= 2


def test_targets_match_water_filling(spark):
    sizes = {"a": 100, "b": 10, "c": 4000, "d": 300, None: 7}
    rows = [(s, n) for s, n in sizes.items()]
    found = {r.source: r.target for r in mixing.source_targets(
        spark.createDataFrame(rows, "source string, size bigint")).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    left, open_, want = 1.5 * sum(sizes.values()), set(sizes), {}
    while True:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        if not full:
            break
        for s in full:
            want[s] = 2 * sizes[s]
            left -= want[s]
        open_ -= full
    want |= {s: level * weights[s] for s in open_}
    assert found == pytest.approx(want)


def test_shards(spark, odd_documents):
    rows = [(i, some_text(i, 5 + i % 90)) for i in range(3000)] + [(5000 + i, "the same") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sharding.shard_by_bytes(docs).collect()
    assert len(found) == len(rows)
    total = sum(r["size"] for r in found)
    for k in range(8):
        mine = [r for r in found if r.shard == k]
        assert abs(sum(r["size"] for r in mine) - total / 8) < 0.01 * total / 8 + 2 * max(r["size"] for r in mine)
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
    assert all(r.text_crc32 == zlib.crc32(r.text.encode()) for r in found)
    odd = sharding.shard_by_bytes(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert sharding.shard_by_bytes(odd_documents.limit(0)).count() == 0


# Made-up chat turns, with the markers of the template inside texts.
TURNS = [(1, 0, "system", "be <|end|>\n brief"), (1, 1, "user", "a\\p|b\\"), (1, 2, "assistant", ""),
         (1, 3, "assistant", "é<|user|>\n"), (2, None, None, None), (2, 1, "assistant", "x"), (2, 1, "assistant", "x"),
         (None, 0, "user", "no id"), *[(3, i, "assistant" if i % 2 else "user", some_text(i, 30)) for i in range(60)],
         (3, 60, "assistant", some_text(99, 3000)), (3, 61, "user", "end"), (4, 0, "system", "keep this"),
         *[(4, i, "assistant", some_text(i, 40)) for i in range(1, 40)]]


def test_chat_windows_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.format_conversations(turns, max_tokens=600, history_tokens=100).cache()
    found = {r.conv_id: r for r in chat.digest_conversations(windows).collect()}
    for conv in {t[0] for t in TURNS}:
        mine = [(r or "", x or "") for c, _, r, x in TURNS if c == conv]
        assert found[conv].n_turns == len(mine)
        assert found[conv].turns_sha256 == hashlib.sha256(
            "".join(f"{r}\n{x}\n" for r, x in mine).encode()).hexdigest()
        learned = "".join(x for r, x in mine if r == "assistant")
        assert found[conv].loss_chars == len(learned)
        assert found[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    mine = windows.where("conv_id = 4").orderBy("window").collect()
    assert len(mine) > 2 and all(w.text.startswith("<|system|>\nkeep this<|end|>\n") for w in mine)
    assert all(w.context_turns > 1 for w in mine[1:])
    assert all(len(w.text) / 4 <= 600 for w in mine)
    assert all(w.over_budget == (w.tokens > 600) for w in windows.collect())
    assert windows.where("conv_id <> 3 AND over_budget").count() == 0


def test_long_answers_follow_the_turns_before_them(spark):
    # Made-up turns: a long answer, a long question with its answer, and a system turn beyond the budget.
    talk = [(1, 0, "user", "first question"), (1, 1, "assistant", "first answer"), (1, 2, "user", "tell me all"),
            (1, 3, "assistant", some_text(1, 3000)), (1, 4, "user", some_text(2, 3000)), (1, 5, "assistant", "short"),
            (1, 6, "user", "and now?"), (1, 7, "assistant", "done"),
            (2, 0, "system", some_text(3, 3000)), (2, 1, "user", "hi"), (2, 2, "assistant", "hello"), (3, 0, "user", "x")]
    turns = spark.createDataFrame(talk, "conv_id bigint, turn bigint, role string, text string")
    made = chat.format_conversations(turns, max_tokens=600, history_tokens=100)
    windows = made.orderBy("conv_id", "window").collect()
    long_answer = next(w for w in windows if some_text(1, 3000) in w.text)
    assert long_answer.context_turns == 3 and "tell me all<|end|>" in long_answer.text and long_answer.over_budget
    assert len(long_answer.loss) == 1
    answered = next(w for w in windows if some_text(2, 3000) in w.text)
    assert answered.text.endswith("<|assistant|>\nshort<|end|>\n") and len(answered.loss) == 1
    last = next(w for w in windows if "done" in w.text)
    assert last.text.startswith("<|assistant|>\nshort") and "and now?" in last.text and not last.over_budget
    with_system = [w for w in windows if w.conv_id == 2 and w.loss]
    assert len(with_system) == 1 and "hi<|end|>" in with_system[0].text and with_system[0].over_budget
    learnable = chat.format_conversations(turns, max_tokens=600, history_tokens=100, learnable_only=True)
    assert learnable.count() == sum(bool(w.loss) for w in windows) < len(windows)


def test_quality_rules_count_exactly():
    text = "a b c d e\n\n x a b c d e\na b c d e\r\n \nq#|"
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    assert quality_rules.statistics(text)[:5] == (len(words), sum(map(len, words)), 2, 0, len(inside))
    assert quality_rules.repeated_lines("a\nb\na\n\n\n a\na") == 2
    rng = random.Random(0)
    for _ in range(50):
        words = [rng.choice("abc").encode() for _ in range(rng.randint(0, 60))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        want = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert quality_rules.repeated_words(words) == len(want)


def test_quality_rules_reject_outliers(spark, odd_documents):
    rows = [(i, some_text(i, 80), "en", "s") for i in range(200)]
    rows += [(900, " ".join(w + "###" for w in some_text(7, 80).split()), "en", "s"), (901, "few words", "en", "s")]
    found = {r.doc_id: r.kept for r in quality_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert {i for i, kept in found.items() if not kept} == {900, 901}
    assert quality_rules.judge_documents(odd_documents).where("kept IS NULL").count() == 0


@pytest.mark.parametrize("score,label,threshold", [(quality_model.score_quality, "quality", 0.3),
                                                   (toxicity.score_toxicity, "toxic", 0.5)])
def test_classifiers_on_held_out_labels(spark, mid_dir, odd_documents, score, label, threshold):
    documents, labels = (read_table(spark, mid_dir, t) for t in ("documents", "labels"))
    found = score(documents, labels).join(labels, "doc_id").where("crc32(cast(doc_id AS string)) % 5 = 0").collect()
    for value in (0, 1):
        right = [r.predicted == value for r in found if r[label] == value]
        assert sum(right) / len(right) > 0.6      # a model that always says the same finds none of one label
    assert all(r.predicted == (r.score >= threshold) and 0 <= r.score <= 1 for r in found)
    no_labels = labels.limit(0)
    assert score(odd_documents, no_labels).where("score BETWEEN 0 AND 1").count() == odd_documents.count()


def invented_text(rng, toxic):
    """Random words, with some from a vocabulary made up for toxic texts, near the end of a long text."""
    words = [f"word{rng.randrange(300)}" for _ in range(rng.choice([40, 60, 3000]))]
    return " ".join(words + [f"vile{rng.randrange(8)}" for _ in range(6 * toxic)])


def test_toxic_texts_are_found_from_toxic_examples_alone(spark):
    rng = random.Random(3)
    rows = [(i, invented_text(rng, i % 7 == 0), int(i % 7 == 0)) for i in range(1400)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, truth int").repartition(4)
    labels = documents.where("truth = 1 AND doc_id % 2 = 0").selectExpr("doc_id", "truth AS toxic")
    found = toxicity.score_toxicity(documents, labels).collect()
    assert sum(r.predicted for r in found if r.truth) >= 0.9 * sum(r.truth for r in found)
    assert sum(r.predicted for r in found if not r.truth) <= 0.02 * len(found)


def test_long_texts_train_the_network_as_whole_texts(monkeypatch):
    rng = random.Random(4)
    sample = [(some_text(i, rng.choice([5, 400])) + (" #$#$#$#$#$#$" if i % 2 else ""), i % 2) for i in range(600)]
    whole = quality_model.train(sample)
    monkeypatch.setattr(quality_model, "BLOCK", 2)
    in_blocks = quality_model.train(sample)
    assert sum((quality_model.score(whole, text) > 0.5) == label for text, label in sample) >= 0.98 * len(sample)
    assert sum((quality_model.score(in_blocks, text) > 0.5) == label for text, label in sample) >= 0.98 * len(sample)


def test_urls(spark):
    cases = [("HTTP://WWW.Example.ORG/es/1?x", "www.example.org", "/es/1", "example.org/es/", "block"),
             ("http://a.org/en/1", "a.org", "/en/1", "org/", "allow"),
             ("http://notexample.org#/x", "notexample.org", "", None, "allow"),
             ("http://casino.example.net/", "casino.example.net", "/", None, "block"),
             ("http://casinoa.example.net/free", "casinoa.example.net", "/free", None, "allow"),
             ("http://free-bets.example.net/", "free-bets.example.net", "/", None, "block"),
             ("http://free.example.net/free", "free.example.net", "/free", None, "allow"),
             (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("x.org/a", "", "", None, "allow")]
    pages = spark.createDataFrame([(i, c[0], "clash") for i, c in enumerate(cases)], "page_id int, url string, host string")
    for r in url_filter.judge_urls(pages).collect():
        assert (r.url, r.host, r.path, r.rule, r.verdict) == cases[r.page_id]


def test_archives_round_trip(spark):
    rows = [(1, "http://a/%0D\r\n", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", ""),
            (5, "http://d", "\r\n\r\nWARC/1.1 é" * 500), (5, "http://d", "\r\n\r\nWARC/1.1 é" * 500),
            (None, "http://e", "same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    folder = run_folder(spark, "test-warc")
    index = warc.write_archives(pages, folder, frame_bytes=300)
    found = warc.read_archives(index, folder).collect()
    assert sorted((r.page_id or 0, r.url or "") for r in found) == sorted((p or 0, u or "") for p, u, _ in rows)
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {2: 1, 4: 3, 5: 5, None: 1}
    assert all(bytes(r.payload) == (dict((p, h or "") for p, _, h in rows)[r.page_id]).encode()
               for r in found if r.record_type == "response")
    for r in index.collect():
        with open(r.archive, "rb") as file:
            file.seek(r.frame_start)
            data = warc.zstandard.ZstdDecompressor().decompress(file.read(r.frame_bytes))
        assert r.record_id.encode() in data[r.offset:r.offset + r.length]
        system, path = warc._open(folder)
        with system.open_input_file(r.archive) as file:
            assert warc.frame_sizes(file)[r.frame] == (r.frame_bytes, len(data))
    assert warc.write_archives(pages.limit(0), folder).count() == 0


def test_empty_tables(spark, odd_documents):
    none = odd_documents.limit(0)
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert decontamination.find_benchmark_passages(odd_documents, bench).count() == 0
    assert mixing.plan_mix(none).count() == 0
    assert quality_rules.judge_documents(none).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id int, url string")).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Against groups found by comparing all pairs; ids are shared, missing and repeated."""
    base = some_text(900, 120)
    texts = {"a": base, "a2": base + " more", "b": some_text(901), "c": some_text(902), "d": "", "e": "few words here"}
    rows = [(1, "a"), (9, "a2"), (9, "b"), (9, "c"), (None, "a"), (None, "e"), (4, "d"), (4, "d"), (5, "c"), (7, "b"),
            (7, "b"), (7, "b")]
    docs = spark.createDataFrame([(i, texts[t], "en", "s", None, t) for i, t in rows], DOCUMENTS).repartition(4)
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.size) for r in kept.collect()) == [(0, "e"), (1, "a"), (4, "d"), (5, "c"), (7, "b")]
    assert near_duplicates.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for family in range(12):
        words = some_text(1000 + family, 150).split()
        for _ in range(6):
            changed = list(words)
            for at in rng.sample(range(150), rng.choice([0, 1, 2, 4, 9])):
                changed[at] = "new" + str(rng.randint(0, 99))
            texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    idf = near_duplicates.inverse_document_frequency(docs)
    sets = [near_duplicates.weighted(text, idf) for text in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_duplicates.weighted_jaccard(sets[a], sets[b]) >= near_duplicates.SIMILARITY and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert sum(found[i] == r for i, r in enumerate(root)) >= 0.97 * len(texts)
    assert all(root[i] == root[group] for i, group in found.items())


def test_mixing_a_source_without_words(spark):
    rows = [(1, "one two three", "a"), (2, None, "b"), (3, " ", "b"), (4, "four five", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = {r.doc_id: r for r in mixing.plan_mix(docs).collect()}
    assert plan[2].target == plan[2].taken == plan[3].taken == 0 and plan[1].taken + plan[4].taken == 7
    assert {r.source for r in mixing.mix_documents(docs).collect()} == {"a", None}


def test_short_and_numeric_benchmark_items(spark):
    items = ["Who wrote Hamlet ?", "What is 12 + 30 ?", "3 7 12 19 28 39 52", "Define entropy .", "Paris"]
    docs = [f"{some_text(i)} {item} {some_text(-i - 1)}" for i, item in enumerate(items)] + ["Paris", "who wrote", *items[:2]]
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(docs, bench).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (5, 4), (7, 0), (8, 1)}     # item 3 has two words only


def test_a_phrase_shared_by_many_questions_makes_no_pairs(spark, monkeypatch):
    """Each document holds one question, and all share their first words; counted against plain comparison."""
    phrase = "which of the following is true about"
    items = [f"{phrase} {some_text(i, 12)}" for i in range(500)]
    docs = [f"{some_text(2000 + i, 9)} {phrase} {some_text(i if i % 5 == 0 else 9000 + i, 12)}" for i in range(500)]
    tables = {}
    save = decontamination.saved
    monkeypatch.setattr(decontamination, "saved", lambda df, name: tables.setdefault(name, save(df, name)))
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()
    windows = lambda text: {tuple(text.split()[i:i + 5]) for i in range(len(text.split()) - 4)}
    held = [windows(text) for text in docs]
    plain = {(d, i): len(held[d] & theirs) / len(theirs) for i, theirs in enumerate(map(windows, items))
             for d in range(len(docs))}
    assert {(r.doc_id, r.item_id): r.coverage for r in found} == {k: v for k, v in plain.items() if v >= 0.5}
    assert tables["matches"].count() < 5000


def test_texts_unlike_the_most_copied_one_are_linked(spark):
    """Each made-up text shares its first words with a text of many copies, but is like one other text only."""
    start = some_text(2000, 1000)
    texts = [start + " " + some_text(2001, 8)] * 5
    for pair in range(30):
        end = some_text(2100 + pair, 8)
        texts += [f"{start} {end} one", f"{start} {end} another"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(docs, similarity=0.985).collect()}
    assert found == {i: 0 if i < 5 else i - (i - 5) % 2 for i in range(len(texts))}


def test_a_large_family_of_unlinked_texts_makes_no_pairs(spark, monkeypatch):
    """All made-up texts are alike, but only each two that follow one another are alike enough."""
    start = some_text(2400, 400).split()
    texts = []
    for family in range(150):
        words = list(start)
        for at in range(7):
            words[(family * 7 + at * 57) % 400] = f"new{family}at{at}"
        texts += [" ".join(words), " ".join(words + ["end"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tables, save = [], near_duplicates.saved
    monkeypatch.setattr(near_duplicates, "saved", lambda df, name: tables.append(save(df, name)) or tables[-1])
    found = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(300)}
    assert max(table.count() for table in tables) <= 12 * len(texts)


def test_similarity_does_not_fall_with_the_number_of_copies(spark):
    words = some_text(2200, 200).split()
    few, many = ([" ".join(words[:k] + [f"new{k}"] + words[k + 1:]) for k in range(n)] for n in (2, 60))
    rest = [some_text(2300 + i, 30) for i in range(200)]
    found = []
    for texts in (few, many):
        docs = spark.createDataFrame(list(enumerate(texts + rest)), "doc_id bigint, text string")
        idf = near_duplicates.inverse_document_frequency(docs)
        found.append(near_duplicates.weighted_jaccard(*(near_duplicates.weighted(t, idf) for t in texts[:2])))
    assert found[0] == pytest.approx(found[1])
