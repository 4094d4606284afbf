"""Token files, token alignment and phrases against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import cProfile
import hashlib
import itertools
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sensorstream.llm import alignment, phrases
from sensorstream.llm.alignment import NOTHING, Aligner, align_tokens, fragment_of, join_fragments, text_of
from sensorstream.llm.queries import tokenizer_file
from sensorstream.llm.token_files import BLOCK_IDS, Encoder, pack, read_token_files, unpack, write_token_files

ODD = [None, "", " ", "One  two,\tTHREE!\n", "café au lait.", "<|endoftext|> x", "a▁b", "́   　x", "it's 12,5 o'clock...", "x" * 3_000, "\U0001f600 ok", "\x00 nul", "<|ENDOFTEXT|>"]


def documents(spark, texts):
    """Documents with further columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, "x", 7) for i, text in enumerate(texts)], "doc_id long, text string, file string, row int")


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1_001, dtype=np.uint64).astype(np.uint32)
    data = pack(ids, width)
    assert len(data) == (1_001 * width + 7) // 8 and (unpack(data, width, 1_001) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    texts = [*ODD, "many words " * BLOCK_IDS, ODD[3]]
    folder = f"{scratch_dir}/tokens"
    write_token_files(documents(spark, reversed(texts)), folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    tokenizer, start = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    got = sorted(read_token_files(spark, folder).collect())
    for row, text in zip(got, reversed(texts), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    write_token_files(documents(spark, []), f"{folder}-empty", tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert read_token_files(spark, f"{folder}-empty").count() == 0


def test_words_that_differ_in_case_and_punctuation_are_encoded_as_columns():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encode = Encoder(file.read())
    cases = ["".join(letters) for letters in itertools.product(*zip("abcdefghij", "ABCDEFGHIJ"))]
    words = [word + "?!,"[k % 3 :] for k, word in enumerate(cases)] + ["Café,", "it's.", "12,5!", "..."]
    profile = cProfile.Profile()
    ids, counts = profile.runcall(encode, pa.array([" ".join(words), None, words[-1]]))
    expected = [encode.tokenizer.encode(text, add_special_tokens=False).ids for text in (" ".join(words), "", words[-1])]
    assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(x) for x in expected]
    assert sum(call.callcount for call in profile.getstats()) < len(cases)


def test_fragments_join_in_any_order():
    rng = random.Random(5)
    a, b = (sorted(rng.sample(range(1, 200), 60)) + [200] for _ in range(2))
    whole, links = fragment_of(a, a, b, b)
    cuts = [0, 3, 40, 41, 90, 150, 200]
    within = lambda ends, low, high: [x for x in ends if low < x <= high]
    parts = [fragment_of(*(side for ends in (a, b) for side in [within(ends, *cut)] * 2)) for cut in zip(cuts, cuts[1:])]
    assert [link for _, found in parts for link in found] == links

    def joined(parts):
        if len(parts) == 1:
            return parts[0]
        at = rng.randrange(1, len(parts))
        return join_fragments(joined(parts[:at]), joined(parts[at:]))

    for _ in range(20):
        assert joined([NOTHING, *(part for part, _ in parts)]) == whole
    assert text_of(whole).count(";") == len(set(a) & set(b)) - 1


def test_words_are_cut_into_groups_all_at_once():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        aligner = Aligner(a.read(), b.read())
    words = [f" {k * k}x{k:x}" for k in range(3_000)] + [" warehouse", ".", " über", " 温度", " unglaublich"]
    profile = cProfile.Profile()
    aligned = profile.runcall(aligner.align, words)
    for word, (a, b, same) in zip(aligned, aligner.tokens(words), strict=True):
        a_ends, b_ends = aligner.ends(a, b)
        fragment, links = fragment_of(a, a_ends, b, b_ends)
        assert same and word == (text_of(fragment), links, len(a), len(b), True)
    assert aligner.align([]) == []
    assert not any("fragment_of" in str(call.code) for call in profile.getstats())


def plain_alignment(aligner, texts):
    found, often = [], Counter()
    for text in texts:
        text = text or ""
        a = aligner.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text)
        sides = [b"".join(known[i] for i in ids) for known, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
        if not text or sides != [(" " + text).encode()] * 2:
            found.append(([], [], [], []))
            continue
        a_ends, b_ends = aligner.ends(a, b)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            to_i, to_j = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append("|".join(",".join(map(str, ids)) for ids in (a[i:to_i], b[j:to_j])))
            links.append((a[to_i - 1], b[to_j - 1]))
            i, j = to_i, to_j
        often.update(links)
        found.append((a, b, groups, links))
    most = defaultdict(int)
    for (_, b), count in often.items():
        most[b] = max(most[b], count)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [(len(a), len(b), len(g), len(x), sum(often[l] == most[l[1]] for l in x), sum(often[l] for l in x), digest(g)) for a, b, g, x in found]


def test_alignment_of_short_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "RANGE_BYTES", 40)  # most of these texts are then long
    monkeypatch.setattr(alignment, "JOINED", 2)
    monkeypatch.setattr(alignment, "MOST_BROADCAST", 5)
    rng = random.Random(6)
    texts = ODD + [" ".join(rng.choices(["the", "warehouse", "unglaublich,", "über", "x1y2", "(a.b)", "温度", "\n", ""], k=k)) for k in range(0, 120, 7)]
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        expected = plain_alignment(Aligner(a.read(), b.read()), texts)
    files = [tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = sorted(align_tokens(documents(spark, texts), *files).collect())
    assert [tuple(row)[1:] for row in got] == expected
    assert align_tokens(documents(spark, []), *files).count() == 0


def test_phrases_against_a_full_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "COUNTED_BYTES", 500)
    rng = random.Random(7)
    words = ["New", "york", "city", "hall", "of", "fame", "a", "b", "été"]
    texts = [" ".join(rng.choices(["new york city hall", "hall\tof  fame", *words, "x.", ",", "\n"], k=25)) for _ in range(60)]
    rows = [(text, ("en", "fr", None)[i % 3]) for i, text in enumerate(texts)] + [(None, "en"), ("", None), (" . ", "de")]
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = [word for word in re.split("[ \t]+", piece) if word]
            total[lang] += len(found)
            counts.update((lang, tuple(found[i : i + k])) for k in range(1, 5) for i in range(len(found) - k + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= 10}
    inside = lambda part, whole: any(whole[i : i + len(part)] == part for i in range(len(whole) - len(part) + 1))
    expected = set()
    for (lang, phrase), a in frequent.items():
        if any(other == lang and len(longer) > len(phrase) and inside(phrase, longer) and 100 * b >= 80 * a for (other, longer), b in frequent.items()):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        expected.add((lang, " ".join(phrase), a, l, r, total[lang], score))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, shard int").repartition(3)
    assert len(expected) > 10 and {tuple(row) for row in phrases.mine_phrases(docs, least=10).collect()} == expected
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_counting_phrases_takes_little_memory():
    rng = np.random.default_rng(8)
    texts = [" ".join(map(str, rng.integers(0, 5_000, 20_000))) for _ in range(150)]
    batch = pa.record_batch({"text": texts, "lang": ["en"] * len(texts)})
    shared = SimpleNamespace(value=[zlib.compress(np.zeros(1 << (phrases.BITMAP_BITS - 6), np.uint64), 1), None])
    tracemalloc.start()
    words = sum(sum(part.column("count").to_pylist()) for part in phrases._scan(shared)([batch]) if part.column("phrase").null_count == 0)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert words == 150 * 20_000 and most < 250_000_000
