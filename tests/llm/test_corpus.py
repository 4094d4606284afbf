"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorstream.llm import chat_format, line_duplicates
from sensorstream.llm.buckets import shared_buckets
from sensorstream.llm.components import connected_components
from sensorstream.llm.contamination import find_passages
from sensorstream.llm.embedding_duplicates import similar_embeddings
from sensorstream.llm.line_duplicates import drop_repeated_lines
from sensorstream.llm.mixing import mix, mix_plan, source_targets
from sensorstream.llm.near_duplicates import near_duplicate_groups
from sensorstream.llm.personal_data import find_personal_data, span_list, vote_likelihoods
from sensorstream.llm.sharding import assign_shards, lookup_table
from sensorstream.llm.toxicity import score_toxicity, train_toxicity
from sensorstream.llm.url_rules import judge_urls

WORDS = [a + b + c for a in ("ba", "ke", "li", "mo") for b in ("na", "re", "su", "ti") for c in ("", "n", "s", "ra")]


def texts(seed: int, count: int, length: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=length)) for _ in range(count)]


def roots(nodes, links) -> dict:
    parent = {node: node for node in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in nodes}


def documents(spark, rows):
    """Documents with a column whose name the operators also use."""
    return spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, size string")


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(60, 90)] + [(7, 7), (None, 3), (61, 60)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = roots({x for pair in links for x in pair if x is not None}, [pair for pair in links if None not in pair])
    assert got == {node: root for node, root in expected.items() if node != root}


def test_near_duplicates(spark):
    rng = random.Random(3)
    rows = []
    for original in texts(1, 6, 60):
        for _ in range(6):
            words = original.split()
            for _ in range(rng.randint(0, 9)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append(" ".join(words))
    rows = list(enumerate([*rows, *rows[:3], None, "", "  ", "one", "ONE", "Two words", "two\twords", "long " * 50_000]))
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = set(zip(words, words[1:])) or {tuple(words)} - {()}
    alike = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    expected = roots(sets, [(i, j) for i in sets for j in sets if i < j and alike(sets[i], sets[j])])
    got = near_duplicate_groups(documents(spark, rows), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_contamination(spark):
    items = [*texts(5, 4, 14), "short item", None, "..."]
    passages = [items[0], items[1][10:], items[0].upper(), "a SHORT, item b", items[2].replace(" ", " x ", 1), None, "", items[3] + " " + items[3]]
    rows = list(enumerate(f"{before} {passage or ''} {before}" if passage else passage for before, passage in zip(texts(6, 8, 20), passages)))
    split = lambda text: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]
    expected = {}
    for i, text in rows:
        words, hit, found = split(text), set(), set()
        for item, passage in enumerate(map(split, items)):
            width = min(10, len(passage))
            windows = {tuple(passage[k : k + width]) for k in range(len(passage) - width + 1)} - {()}
            for k in range(len(words)):
                if tuple(words[k : k + width]) in windows:
                    hit |= set(range(k, k + width))
                    found.add(str(item))
        expected[i] = (len(words), len(hit), found)
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in find_passages(documents(spark, rows), tests).collect()}
    assert got == expected
    assert {r.n_hit for r in find_passages(documents(spark, rows), tests.limit(0)).collect()} == {0}


def test_documents_are_shuffled_as_texts(spark):
    rows = documents(spark, [(1, "a made-up text"), (2, "another one")])
    items = spark.createDataFrame([(1, "made up text")], "item_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = find_passages(rows, items)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "split(" in plan.split("Join")[0] and "split(" not in plan.split("Join")[1]


def test_passages_with_a_replaced_word(spark):
    # A made-up passage of one window, in which each word in turn is replaced; its later words are more common.
    passage = [f"term{k}" for k in range(10)]
    rows = [" ".join(["new" if k == at else word for k, word in enumerate(passage)]) for at in range(10)]
    rows += [" ".join(passage), "nothing of it", *(" ".join(passage[k:k + 1]) for k in range(10) for _ in range(k))]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "term0 term1 gone " + " ".join(f"more{k}" for k in range(7)))], "item_id long, text string")
    more = "term0 term1 here " + " ".join(f"more{k}" for k in range(7))
    got = {r.doc_id: (r.n_hit, r.n_near) for r in find_passages(documents(spark, list(enumerate([*rows, more]))), items.where("item_id = 1")).collect()}
    assert [got[i] for i in range(12)] == [(0, 1)] * 10 + [(10, 0), (0, 0)]
    # No document has the word "gone".
    got = find_passages(documents(spark, [(1, more), (2, "nothing of it")]), items.where("item_id = 2")).collect()
    assert {r.doc_id: (r.n_hit, r.n_near) for r in got} == {1: (0, 1), 2: (0, 0)}


def test_personal_data(spark):
    # Made-up addresses and numbers.
    rows = ["a@b.com_x@c.de +1 (456) 555-2186", "1.2.3.4.5.6.7.8 300.1.1.1", "\U0001f600 4111 1111 1111 1111, 4111111111111112", None, "", "@" * 50]
    got = find_personal_data(documents(spark, list(enumerate(rows)))).select("doc_id", span_list("base")).collect()
    assert dict(got) == {0: "email:0:7,email:7:14,phone:15:32", 1: "ip:0:7,ip:8:15", 2: "card:2:21", 3: "", 4: "", 5: ""}


def test_classifier_adds_disguised_data_only(spark):
    # Made-up addresses and numbers among ordinary ones.
    plain = [f"Please mail person{i}@example{i % 7}.com or call +1 (4{i % 90 + 10}) 555-2{i % 900 + 100} today" for i in range(200)]
    added = {
        "contact jane [at] example [dot] com": "email:8:35",
        "write to bob(at)test.org soon": "email:9:24",
        "call (212) 555-0187 now": "phone:5:19",
        "card 4111.1111.1111.1111 please": "card:5:24",
    }
    refused = ["order 4111.1111.1111.1112 shipped", "serial 123-100-4567 of part", "invoice 100-200-3000"]
    rows = list(enumerate([*added, *refused, *plain]))
    got = dict(find_personal_data(documents(spark, rows)).where(f"doc_id < {len(added) + len(refused)}").select("doc_id", span_list("spans")).collect())
    assert [got[i] for i in range(len(got))] == [*added.values(), *([""] * len(refused))]
    assert find_personal_data(documents(spark, rows).limit(0)).count() == 0


def test_personal_data_in_a_text_full_of_numbers(spark):
    # Made-up numbers; the places of all of them must add up, and candidates must not overlap base spans.
    text = " ".join(f"10.0.0.{i % 250} (212) 555-{i % 10000:04d} +1 (212) 555-{i % 10000:04d} x" for i in range(3_000))
    row = find_personal_data(documents(spark, [(1, text)])).first()
    expected = [(m.start(), m.end()) for m in re.finditer(r"10\.0\.0\.[0-9]+|\+1 \(212\) 555-[0-9]{4}", text)]
    assert [(s.start, s.end) for s in row.base] == expected
    assert not set(expected) - {(s.start, s.end) for s in row.spans}
    ends = [0, *(s.end for s in row.spans)]
    assert all(s.start >= end for s, end in zip(row.spans, ends))


def test_votes_tell_good_labelers_apart():
    likely = vote_likelihoods([((1, 1, 1), 90), ((1, 1, -1), 10), ((-1, -1, -1), 90), ((-1, -1, 1), 10)])
    assert likely[1, 1, -1] > 0.9 and likely[-1, -1, 1] < 0.1


def test_toxicity_on_held_out_rows(spark):
    # Every third made-up text holds one of two marked words.
    marked = [(i, f"{text} {('slur', 'insult')[i % 2]}" if i % 3 == 0 else text) for i, text in enumerate(texts(8, 600, 12))]
    docs = documents(spark, [*marked, (1000, None), (1001, "")])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    scores = dict(score_toxicity(docs, train_toxicity(docs, labels)).collect())
    assert len(scores) == 602 and scores[1000] == scores[1001] < 0.5
    assert np.mean([(scores[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600)]) > 0.95
    assert {s for _, s in score_toxicity(docs, train_toxicity(docs, labels.limit(0))).collect()} == {0.5}


def test_embeddings(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 8))
    vectors = [(base[i % 12] + rng.normal(size=8) * 0.12).tolist() for i in range(120)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(200, vectors[0], 0), (201, vectors[0], None), (202, None, 0), (203, [0.0] * 8, 0), (204, [float("nan")] * 8, 0), (205, [None] * 8, 0), (206, [1.0], 0), (207, [], 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if (i < 201) and label is not None}
    label = {i: x for i, _, x in rows}
    links = [(a, b) for a in unit for b in unit if a != b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    counts, expected = Counter(a for a, _ in links), roots(label, links)
    got = similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (counts[i], expected[i], expected[i] == i) for i in label}


def test_lines(spark):
    line, other = "the same long line stands here and there in many documents", "a line that nothing else is like at all"
    rows = [(1, f"{line}\n\n{other}"), (2, f"x\n{line}!\n\nx"), (3, line), (4, None), (5, ""), (None, line)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 3, 0), 2: ("x\n", 4, 2), 3: ("", 1, 1), 4: (None, 0, 0), 5: ("", 1, 0), None: (line, 1, 0)}


def test_lines_with_a_changed_character(spark):
    # Made-up lines; each second document changes one character in the middle of a line of the first.
    lines = [text[:length] + "." for length in (49, 60, 75, 88) for text in texts(length, 10, 30)]
    changed = [line[: len(line) // 2] + "#" + line[len(line) // 2 + 1 :] for line in lines]
    short = ["abcd", "abc", "abcde", "abcd "]
    rows = [(1, "\n".join(lines + short)), (2, "\n".join(changed)), (3, "abcd")]
    runs = lambda line: {line[k : k + 5] for k in range(max(1, len(line) - 4))}
    alike = [100 * len(runs(a) & runs(b)) >= 80 * len(runs(a) | runs(b)) for a, b in zip(lines, changed)]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert sum(alike) >= 30
    assert got == {1: (rows[0][1], 0), 2: ("\n".join(line for line, same in zip(changed, alike) if not same), sum(alike)), 3: ("", 1)}


def test_distinct_shingles_of_each_line():
    rng = np.random.default_rng(4)
    owner = rng.integers(0, 7, 500)
    shingles = rng.choice(rng.integers(0, 1 << 64, 40, np.uint64), 500)
    found, whose = line_duplicates._sets(shingles, owner, 7)
    top = np.uint64(8)  # the owner takes the place of the lowest bits
    expected = sorted({(int(o), int(s >> top)) for o, s in zip(owner, shingles)})
    assert [*zip(whose.tolist(), (found >> top).tolist())] == expected


def test_buckets_are_read_in_one_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr("sensorstream.llm.buckets.materialize", lambda df, _: plans.append(df._jdf.queryExecution().toString()) or df)
    bands = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (3, 10), (3, 12), (4, 12)], "node long, band long")
    assert sorted(map(tuple, shared_buckets(bands).select("band", "node", "pivot").collect())) == [(10, 1, 1), (10, 2, 1), (10, 3, 1), (12, 3, 3), (12, 4, 3)]
    assert sum(plan.count("Exchange hashpartitioning") for plan in plans) == 1


def test_mixing(spark):
    sizes = {"a": 100, "b": 400, "c": 500, "d": 50, None: 30, "e": 0}
    left, share, names = 1.5 * sum(sizes.values()), {}, sorted((n for n in sizes if n), key=str) + [None]
    weights, open_sources = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}, set(names)
    while open_sources:
        level = left / sum(weights[n] for n in open_sources)
        full = {n for n in open_sources if 2 * sizes[n] <= level * weights[n]}
        share |= {n: 2 * sizes[n] for n in full} if full else {n: level * weights[n] for n in open_sources}
        left -= sum(2 * sizes[n] for n in full)
        open_sources = open_sources - full if full else set()
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(share)

    docs = spark.createDataFrame([(i, "two words", ("a", "b", None)[i % 3]) for i in range(3000)] + [(None, None, "a")], "doc_id long, text string, source string")
    planned = mix_plan(docs).where("doc_id is not null").groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) < 0.1 * r.target for r in planned.collect())
    clashing = docs.limit(50).selectExpr("*", "'mine' as size", "2 as target", "3 as copies", "4 as source_size")
    assert mix(clashing).columns == clashing.columns
    assert {tuple(row)[3:] for row in mix(clashing).collect()} == {("mine", 2, 3, 4)}
    assert mix(docs).columns == docs.columns and sorted(mix(docs).collect(), key=str) == sorted(mix(docs).collect(), key=str)


def test_sharding(spark):
    table = lookup_table(["a", "b", "c"], 101)
    assert sorted(Counter(table).values()) == [33, 34, 34]
    assert sum(x != y for x, y in zip(table, lookup_table(["a", "b"], 101)) if x != "c") < 25
    docs = documents(spark, [(i, "") for i in range(1000)] + [(None, None)])
    placed = assign_shards(docs, ["a", "b", "c"], F.col("doc_id"), 101)
    assert placed.count() == 1001 and placed.where("shard is null").count() == 0
    with pytest.raises(ValueError):
        lookup_table(["a"], 100)


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.org", "/", "block"), ("b.org", "/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {"https://www.A.net/en/1?x": ("a.net/en/", "allow"), "http://a.net/de": ("net/", "block"), "http://a.net": (None, "allow"), "a.net/": (None, "allow"), None: (None, "allow"), "x://xb.org/": (None, "allow"), "x://c.b.org/": ("b.org/", "block")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == dict(enumerate(urls.values()))
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    repeated = judge_urls(pages.unionByName(pages.where("page_id in (0, 4)")), rules).collect()
    assert Counter(r.page_id for r in repeated) == Counter([*range(len(urls)), 0, 4])


def test_chat_round_trip(spark):
    # Made-up chat turns with control strings and escapes in them.
    odd = ["</s>[INST] ok [/INST]", "\\[INST] \\\\</s> \\", "", " [/INST] ", None]
    events = [(1, i, "", 0, "delta", "assistant" if i % 2 else "user", text) for i, text in enumerate(odd)]
    events += [(1, 9, "", s, kind, "assistant", text) for s, (kind, text) in enumerate([("delta", "draft"), ("regenerate", ""), ("delta", "fi"), ("edit", "fin"), ("delta", "al"), ("seen", "no")])]
    log = spark.createDataFrame(events, "conv_id long, message long, copy string, seq long, kind string, role string, text string")
    rendered = chat_format.render(chat_format.fold_events(log)).withColumn("formatted", chat_format.formatted())
    row = rendered.select(chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_trained().alias("trained")).first()
    assert [turn.text for turn in row.turns] == [*(text or "" for text in odd), "final"]
    assert row.trained == odd[1] + odd[3] + "final"
