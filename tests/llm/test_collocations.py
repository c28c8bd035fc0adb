"""Collocations against a plain-Python count of every phrase, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from zonal.llm import collocations


def expected(docs, least, limit):
    counts = defaultdict(Counter)
    for lang, text in docs:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i : i + n])] += 1
    rows = []
    for lang, count in counts.items():
        total = sum(c for phrase, c in count.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in candidates.items():
            inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(len(p) > len(phrase) and 100 * f >= 80 * a and inside(p) for p, f in candidates.items()):
                continue
            cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:limit], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return sorted(rows)


@pytest.mark.parametrize("least, limit", [(3, 2000), (8, 15)])
def test_collocations_equal_those_of_all_counts(spark, least, limit):
    rnd = random.Random(5)
    words = ["New", "york", "CITY", "the", "the", "the", "a", "é", "É", "ｚ", "\U0001f600", "x-y"]
    docs = []
    for i in range(300):
        parts = [rnd.choice([w, w, w, "new york city hall", "a\tb  c d"]) + rnd.choice([" ", " ", "  ", "\t", ", ", "\n"]) for w in rnd.choices(words, k=25)]
        docs.append((rnd.choice(["en", "en", "en", "fr", "und", None]), "".join(parts)))
    docs += [("en", "same old words here")] * 50 + [("en", None), ("en", ""), ("xx", " . "), ("de", "long word " * 40_000)]
    table = spark.createDataFrame([(*row, "own", 1) for row in docs], "lang string, text string, words string, count int")
    found = collocations.find_collocations(table.repartition(5), least=least, limit=limit)
    assert sorted(map(tuple, found.collect())) == expected(docs, least, limit)
    assert collocations.find_collocations(table.limit(0)).count() == 0
