"""Corpus operators on documents against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from zonal.llm import (
    decontaminate,
    label_shards,
    language_id,
    line_index,
    packing,
    personal_data,
    prefix_hash,
    shingle_join,
)

WORDS = [f"word{i}" for i in range(400)]
LONG = " ".join(WORDS[i % 400] + str(i // 400) for i in range(6_000))
#: Copies, near copies, short, blank, null and very long texts.
TEXTS = [
    " ".join(WORDS[:60]),
    " ".join(WORDS[:60]),
    " ".join(["Changed", *WORDS[1:60]]),
    " ".join([*WORDS[:59], "end"]),
    " ".join(WORDS[100:160]),
    " ".join([*WORDS[100:130], "new", *WORDS[131:160]]),
    "one two",
    "One  two",
    "",
    None,
    " \n\t ",
    LONG,
    LONG + " more",
    "line\nshared line\nlast",
    " SHARED line \nother",
    "é à ü\nshared line",
]
SCHEMA = "doc_id long, text string, n_lines string, keys string, n int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "own", "own", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_similar_documents_have_the_components_of_all_pairs(docs, nothing):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[3 * i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = shingle_join.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        d: (len(x), root[d]) for d, x in sets.items()
    }
    docs = docs.withColumn("copy_id", F.lit(3)).withColumn("component_id", F.lit(0))
    kept = shingle_join.keep_one_of_each(docs, shingle_join.similar_documents(docs))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(root.values())
    assert shingle_join.similar_documents(nothing).count() == 0


def test_large_groups_of_near_copies_keep_every_link(spark):
    """Chains of near copies whose ends differ, and two large groups that one text connects."""
    rnd = random.Random(7)
    fresh = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    texts = []
    for _ in range(3):
        base = fresh(60)
        for _ in range(150):  # each differs from the last in one word
            base = [*base]
            base[rnd.randrange(60)] = fresh(1)[0]
            texts.append(base)
    centre = fresh(100)
    left, right = [*centre[:88], *fresh(12)], [*fresh(12), *centre[12:]]
    for side in (left, right):
        for _ in range(120):
            copy = [*side]
            copy[rnd.choice([0, 1, 98, 99])] = fresh(1)[0]
            texts.append(copy)
    texts += [centre] * 2
    rnd.shuffle(texts)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(table).collect()}
    assert found == {i: find(i) for i in range(len(texts))}
    assert len(set(found.values())) < 30


def test_fingerprints_follow_the_texts(docs, nothing):
    found = {r.doc_id: r for r in prefix_hash.fingerprint_documents(docs).collect()}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[i - 1] or ""
        half = len(text) // 2
        edit = text[: len(text) - half] + after[:half]
        row = found[3 * i]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edit.encode()).hexdigest()
        assert row.same_start == len(os.path.commonprefix([text, edit]))
    assert found[0].fingerprint == found[3].fingerprint and found[3].near_next == 1
    assert found[33].near_edited > 0.4 and found[33].near_next < 0.1
    assert prefix_hash.fingerprint_documents(nothing).count() == 0


def test_fingerprints_of_short_texts_show_what_they_share():
    def likeness(a, b):
        return prefix_hash.PrefixHashes(a).fingerprint().likeness(prefix_hash.PrefixHashes(b).fingerprint())

    text, other = "abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJ", "éèêëàâäùûüîïôöçñáíóúÉÈÊËÀÂÄÙÛÜÎÏÔÖÇÑÁÍÓÚßæøåÆØÅ"
    for n in range(2, 46):
        kept = n - n // 2
        assert 0 < likeness(text[:n], text[:kept] + other[: n // 2]) < 1
        assert likeness(text[:n], text[:n]) == 1 and likeness(text[:n], other[:n]) == 0
    assert likeness("See you at noon", "See you at noon!") > 0.9
    assert likeness("", "a") == 0 and likeness("", "") == 1


def test_common_lines_go_and_come_back(docs, nothing):
    index = line_index.update_index(docs, min_docs=3, shards=2)
    cleaned = line_index.drop_common_lines(docs, index)
    rows = {r.doc_id: r for r in cleaned.collect()}
    assert rows[39].text == "line\nlast" and rows[42].text == "other" and rows[45].text == "é à ü"
    assert (rows[39].n_lines, rows[39].n_dropped, rows[27].text, rows[27].n_lines) == (3, 1, "", 1)
    assert rows[39]["keys"] == "own"
    # Without one of its three documents the line is no longer common.
    less = line_index.update_index(docs.filter("doc_id = 42"), index, sign=-1)
    assert line_index.drop_common_lines(docs, less).filter("n_dropped > 0").count() == 0
    again = line_index.update_index(docs.filter("doc_id = 42"), less)
    assert line_index.drop_common_lines(docs, again).filter("n_dropped > 0").count() == 3
    assert line_index.drop_common_lines(nothing, line_index.update_index(nothing)).count() == 0


def test_cuckoo_filter_holds_what_was_added():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(5_000)]
    marks = line_index.CuckooFilter.sized(4_000)
    assert marks.add(keys[:4_000]) and marks.holds(keys[:4_000]).all()
    assert marks.holds(keys[4_000:]).mean() < 0.01
    marks.remove(keys[:2_000])
    assert marks.holds(keys[2_000:4_000]).all() and marks.holds(keys[:2_000]).mean() < 0.01


def test_contamination_counts_every_window(spark, docs, nothing):
    items = [(1, " ".join(WORDS[20:32])), (2, "ONE, two"), (3, None), (4, "..."), (None, " ".join(WORDS[105:115]))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rule = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = {r.doc_id: r for r in decontaminate.find_contamination(docs, benchmark).collect()}
    for i, text in enumerate(TEXTS):
        words, hit, names = rule.findall(lower(text)), set(), set()
        for name, passage in items:
            item = rule.findall(lower(passage))
            size = min(10, len(item))
            for a in range(len(item) - size + 1) if item else ():
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == item[a : a + size]:
                        hit.update(range(b, b + size))
                        names.add("" if name is None else str(name))
        row = found[3 * i]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
    clean = {r.doc_id: r.text for r in decontaminate.remove_contamination(docs, benchmark).collect()}
    assert 18 not in clean and clean[33] == LONG and clean[27] is None
    assert WORDS[19] in clean[0] and WORDS[25] not in clean[0].split()
    assert decontaminate.find_contamination(nothing, benchmark).count() == 0


def test_packing_keeps_all_tokens_without_gaps(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.isfile(path):
        pytest.skip("TOKENIZER_DIR has no vocabulary")
    plain = tokenizers.Tokenizer.from_file(path)
    encoder = packing.encoder(path)
    for text in [*TEXTS, "a  b \n  c\n\n d ", "it's  we'll x\0 y", "<|endoftext|> 12 ½ 你好 ", "a " + " " * 10**6 + "b" * 10**5]:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(text or "") == b"".join(i.to_bytes(4, "little") for i in ids)
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(filled) <= -(-sum(r.length for r in rows) // 256) + 1
    assert packing.pack_documents(nothing, path).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, nothing):
    rows = [(i, f"text {i // 3 if i < 300 else i} " * (1 + i % 300 // 3 % 40)) for i in range(3_000)]
    docs = spark.createDataFrame([*rows, (3_000, None)], "doc_id long, text string")
    found = label_shards.shard_documents(docs, shards=4).collect()
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        text = rows[r.doc_id][1] if r.doc_id < 3_000 else ""
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text.encode()))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert max(sizes.values()) - min(sizes.values()) < 500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 2
    assert label_shards.shard_documents(nothing).count() == 0


def test_languages_are_told_apart(spark, nothing):
    # Made-up sentences of four languages' common words.
    common = {
        "en": "the and of that with from this which have were",
        "de": "der und die nicht mit von dass eine wurde auch",
        "fr": "le et les que dans pour une avec sont plus",
        "es": "el y los que con para una por como más",
    }
    text = lambda words, i: " ".join(words[(i * j + j) % 10] for j in range(1, 40))
    rows = [(lang, text(words.split(), i)) for lang, words in common.items() for i in range(30)]
    labelled = spark.createDataFrame(rows[::2], "lang string, text string")
    model = language_id.learn_languages(labelled)
    held = [(i, lang, t) for i, (lang, t) in enumerate(rows[1::2])]
    odd = [(900, "und", None), (901, "und", " 12 !"), (902, "und", "")]
    docs = spark.createDataFrame([*held, *odd], "doc_id int, lang string, text string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert sum(found[i].lang_pred == lang for i, lang, _ in held) >= 0.95 * len(held)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i, _, _ in odd)
    assert language_id.keep_known_languages(docs, model).filter("doc_id >= 900").count() == 0
    assert language_id.learn_languages(nothing.withColumn("lang", F.lit("en"))) is None


def test_personal_data_patterns_and_tagger(spark):
    # Made-up addresses and numbers.
    text = "Ask a.b@mail.example.com or +1 (017) 555-7713 at 10.0.0.1, card 4845 1684 1144 0732 9, not 300.1.1.1"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "plain")], "doc_id int, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, None).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1].base] == [
        ("email", "a.b@mail.example.com"),
        ("phone", "+1 (017) 555-7713"),
        ("ip", "10.0.0.1"),
    ]
    assert found[2].base == found[3].base == []
    cards = ["4845168114407329", "4417744280351547", "7536784127813050"]
    many = [(f"word {c} more {i}", [(5, 2, 21)]) for i, c in enumerate(cards * 5)]
    many += [(f"only words here and {i}", []) for i in range(15)]
    tagger = personal_data.train_tagger(many, steps=120)
    spans = personal_data.tagged_spans(tagger, [f"word {cards[0]} more", "only words here and 7"])
    assert spans == [[(5, 2, 21)], []]


def test_personal_data_patterns_read_any_text():
    # Made-up strings of the characters that the patterns look at.
    plain = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    draw = random.Random(5)
    for signs in ("a@.é ", "01.", "2.5 @x", "+12 -().", "49 -"):
        for _ in range(2_000):
            text = "".join(draw.choices(signs, k=draw.randrange(40)))
            wanted = [
                (m.start(), kind, m.end())
                for kind, pattern in enumerate(plain)
                for m in re.finditer(pattern, text)
                if personal_data._valid(kind, m[0])
            ]
            assert personal_data.pattern_spans(text) == sorted(wanted), text
    began = time.process_time()
    for part in ("你", "7", "a.", "@", "a@", "1.", "+1", " ", "+1 "):
        personal_data.pattern_spans(part * (10**6 // len(part)) + " me@here.example")
    assert time.process_time() - began < 30
    assert personal_data.pattern_spans("0" * 5_000 + "1.2.3.4")[0] == (0, 1, 5_007)
