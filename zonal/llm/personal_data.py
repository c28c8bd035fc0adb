"""Personal data in documents: exact patterns, and a tagger for what they miss.

The tagger is a character-level bidirectional LSTM with a CRF on top, trained from
the spans that the patterns find in a sample.  It reads overlapping windows wherever
a text has a digit or an @, without which none of the kinds exists.  Each character
takes its tag from the window that shows most of its surroundings, so spans don't
depend on where windows begin.  What the tagger adds has to pass the same checks of
digits as the patterns, and never changes what they found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match always begins where a run of digits does.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_BARE_PHONE = re.compile(r"\+?[0-9(][ ().0-9-]+[0-9]")

WIDTH = 64
_REACH = 20
#: O, then the first character and the rest of each kind.
_TAGS = 1 + 2 * len(KINDS)
_SYMBOLS = 48
_HIDDEN = 12

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def _valid(kind: int, text: str) -> bool:
    if kind == 0:
        return True
    if kind == 1:
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in text.split(".")))
    digits = re.sub("[^0-9]", "", text)
    if kind == 2:
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return 10 <= len(digits) <= 15


def _addresses(text: str) -> Iterator[Span]:
    """The e-mail addresses, read to both sides of every @."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            free = domain.end()
            yield start, 0, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of every match of the exact patterns, in order.

    Takes time in proportion to the text, whatever it holds.
    """
    found = list(_addresses(text))
    if re.search("[0-9]", text):
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            found += [
                (m.start(), kind, m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])
            ]
    return sorted(found)


def _symbols(text: str) -> np.ndarray:
    """Characters by what matters here: letters and digits are alike."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.full(129, 1)
    table[32:127] = [
        2 if c.isdigit() else 3 if c.islower() else 4 if c.isupper() else 5 + ord(c) % 42
        for c in map(chr, range(32, 127))
    ]
    table[128] = 3
    return table[np.minimum(points, 128)]


def _windows(text: str) -> list[int]:
    """Where windows begin, so that all near a digit or @ is seen in full.

    Runs of digits longer than a window belong to none of the kinds.
    """
    starts, covered = [], -1
    for m in re.finditer("[0-9@]+", text):
        if len(m[0]) > WIDTH:
            continue
        at = max(0, m.start() - _REACH)
        while covered < min(len(text), m.end() + _REACH):
            at = max(at, covered - WIDTH // 2)
            starts.append(at)
            covered = at + WIDTH
            at += WIDTH // 2
    return starts


class Tagger(NamedTuple):
    """Weights of both directions, of the tag scores, and of tag after tag."""

    embed: np.ndarray
    inputs: np.ndarray
    memory: np.ndarray
    bias: np.ndarray
    score: np.ndarray
    score_bias: np.ndarray
    follow: np.ndarray


def _new_tagger(rng: np.random.Generator) -> Tagger:
    normal = lambda *shape: (rng.standard_normal(shape) * 0.25).astype(np.float32)
    bias = np.zeros((2, 4 * _HIDDEN), np.float32)
    bias[:, _HIDDEN : 2 * _HIDDEN] = 1
    return Tagger(
        normal(_SYMBOLS, _HIDDEN),
        normal(2, _HIDDEN, 4 * _HIDDEN),
        normal(2, _HIDDEN, 4 * _HIDDEN),
        bias,
        normal(2 * _HIDDEN, _TAGS),
        np.zeros(_TAGS, np.float32),
        np.zeros((_TAGS, _TAGS), np.float32),
    )


_sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, inputs, memory, bias) -> tuple[np.ndarray, list]:
    """States after each step of ``x`` (steps, windows, features), and what led there."""
    drive = x @ inputs + bias
    h = c = np.zeros((x.shape[1], _HIDDEN), np.float32)
    out, steps = np.empty((*x.shape[:2], _HIDDEN), np.float32), []
    for t in range(len(x)):
        gates = drive[t] + h @ memory
        i, f, o = np.split(_sigmoid(gates[:, : 3 * _HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * _HIDDEN :])
        before, c = (h, c), f * c + i * g
        squashed = np.tanh(c)
        h = out[t] = o * squashed
        steps.append((i, f, o, g, squashed, *before))
    return out, steps


def _lstm_back(x, inputs, memory, steps, slope) -> tuple[np.ndarray, ...]:
    d_gates = np.empty((*x.shape[:2], 4 * _HIDDEN), np.float32)
    d_memory = np.zeros_like(memory)
    dh = dc = 0.0
    for t in reversed(range(len(x))):
        i, f, o, g, squashed, h, c = steps[t]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - squashed**2)
        d_gates[t] = np.hstack(
            (dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2))
        )
        d_memory += h.T @ d_gates[t]
        dh, dc = d_gates[t] @ memory.T, dc * f
    flat = d_gates.reshape(-1, d_gates.shape[2])
    return d_gates @ inputs.T, x.reshape(-1, x.shape[2]).T @ flat, d_memory, flat.sum(axis=0)


def _emissions(tagger: Tagger, symbols: np.ndarray):
    x = tagger.embed[symbols.T]
    sides = [
        _lstm(x[::step], tagger.inputs[d], tagger.memory[d], tagger.bias[d])
        for d, step in enumerate((1, -1))
    ]
    states = np.concatenate((sides[0][0], sides[1][0][::-1]), axis=2)
    return x, sides, states, states @ tagger.score + tagger.score_bias


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _gradient(tagger: Tagger, symbols: np.ndarray, tags: np.ndarray) -> Tagger:
    """Slope of the CRF's negative log-likelihood, averaged over windows."""
    x, sides, states, scores = _emissions(tagger, symbols)
    steps, many = scores.shape[:2]
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + tagger.follow, 1)
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum((behind[t + 1] + scores[t + 1])[:, None] + tagger.follow, 2)
    whole = _log_sum(ahead[-1], 1)
    slope = np.exp(ahead + behind - whole[None, :, None])
    pairs = ahead[:-1, :, :, None] + tagger.follow + (scores + behind)[1:, :, None]
    d_follow = np.exp(pairs - whole[None, :, None, None]).sum(axis=(0, 1))
    wanted = tags.T
    np.add.at(d_follow, (wanted[:-1].ravel(), wanted[1:].ravel()), -1)
    slope[np.arange(steps)[:, None], np.arange(many)[None], wanted] -= 1
    slope /= many
    d_states = slope @ tagger.score.T
    d_score = states.reshape(-1, 2 * _HIDDEN).T @ slope.reshape(-1, _TAGS)
    backs = []
    for d, step in enumerate((1, -1)):
        part = d_states[..., d * _HIDDEN : (d + 1) * _HIDDEN][::step]
        backs.append(_lstm_back(x[::step], tagger.inputs[d], tagger.memory[d], sides[d][1], part))
    d_x = backs[0][0] + backs[1][0][::-1]
    d_embed = np.zeros_like(tagger.embed)
    np.add.at(d_embed, symbols.T.ravel(), d_x.reshape(-1, _HIDDEN))
    stacked = (np.stack([back[i] for back in backs]) for i in (1, 2, 3))
    return Tagger(d_embed, *stacked, d_score, slope.sum(axis=(0, 1)), d_follow / many)


def train_tagger(
    examples: list[tuple[str, list[Span]]], steps: int = 400, seed: int = 0
) -> Tagger:
    """Fit a tagger to texts with labelled spans."""
    rng = np.random.default_rng(seed)
    symbols = np.zeros((len(examples), WIDTH), int)
    tags = np.zeros((len(examples), WIDTH), int)
    for row, (text, spans) in enumerate(examples):
        symbols[row, : len(text)] = _symbols(text[:WIDTH])
        for start, kind, end in spans:
            tags[row, start:end] = 2 + 2 * kind
            tags[row, start] = 1 + 2 * kind
    tagger = _new_tagger(rng)
    first = [np.zeros_like(w) for w in tagger]
    second = [np.zeros_like(w) for w in tagger]
    # Half of each batch has spans in it.
    filled = np.flatnonzero(tags.any(axis=1))
    for step in range(1, steps + 1):
        some = rng.integers(len(examples), size=64)
        if len(filled):
            some[:32] = rng.choice(filled, 32)
        for w, m, v, g in zip(tagger, first, second, _gradient(tagger, symbols[some], tags[some])):
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return tagger


def _decode(tagger: Tagger, symbols: np.ndarray) -> np.ndarray:
    """The likeliest tags of each window."""
    scores = _emissions(tagger, symbols)[3]
    best, back = scores[0], []
    for t in range(1, len(scores)):
        paths = best[:, :, None] + tagger.follow
        back.append(paths.argmax(axis=1))
        best = paths.max(axis=1) + scores[t]
    tags = [best.argmax(axis=1)]
    for step in reversed(back):
        tags.append(step[np.arange(len(symbols)), tags[-1]])
    return np.stack(tags[::-1], axis=1)


_FORMS = (_EMAIL, _IP, _CARD, _BARE_PHONE)


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in each text, windows reconciled and spans checked."""
    places = [(i, at) for i, text in enumerate(texts) for at in _windows(text)]
    found: list[list[Span]] = [[] for _ in texts]
    votes: dict[int, dict[int, tuple[int, int]]] = {}
    for low in range(0, len(places), 2_048):
        some = places[low : low + 2_048]
        symbols = np.zeros((len(some), WIDTH), int)
        for row, (i, at) in enumerate(some):
            part = texts[i][at : at + WIDTH]
            symbols[row, : len(part)] = _symbols(part)
        tags = _decode(tagger, symbols)
        for (i, at), row in zip(some, tags.tolist()):
            seen = votes.setdefault(i, {})
            for column, tag in enumerate(row):
                depth = min(column, WIDTH - 1 - column)
                if depth > seen.get(at + column, (-1, 0))[0]:
                    seen[at + column] = (depth, tag)
    for i, tags in votes.items():
        start = kind = None
        for at in [*sorted(tags), len(texts[i]) + WIDTH]:
            tag = tags.get(at, (0, 0))[1]
            goes_on = start is not None and tag == 2 + 2 * kind and at - 1 in tags
            if start is not None and not goes_on:
                form = _FORMS[kind].search(texts[i], start, last + 1)
                # Part of a longer number is no finding.
                edges = form and texts[i][max(0, form.start() - 1)] + texts[i][form.end() : form.end() + 1]
                whole = form and not (form.start() and edges[0].isdigit() or edges[1:].isdigit())
                if whole and _valid(kind, form[0]):
                    found[i].append((form.start(), kind, form.end()))
                start = None
            if tag and start is None:
                start, kind = at, (tag - 1) // 2
            last = at
    return found


def learn_tagger(
    docs: DataFrame, sample: int = 3_000, seed: int = 0, text: str = "text", windows: int = 20
) -> Tagger | None:
    """Train on the surroundings of digits and @ in about ``sample`` documents.

    A document gives up to ``windows`` examples, spread evenly over its whole text.

    Labels are the patterns' spans.  Cards also stand side by side and phones lose
    their plus in examples made from them, as the patterns miss those.  Long digit
    strings that no pattern accepts are left out.  None if there is nothing to learn.
    """
    rows = docs.select(text).filter(F.col(text).rlike("[0-9@]"))
    many = rows.count()
    if not many:
        return None
    chance = F.shiftrightunsigned(F.xxhash64(text), 11) / 2**53

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, labels = [], []
            for value in batch.column(0).to_pylist():
                spans = pattern_spans(value)
                places = _windows(value)
                for at in places[:: -(-len(places) // windows) or 1]:
                    part = value[at : at + WIDTH]
                    inside = [(a - at, k, b - at) for a, k, b in spans if at <= a and b <= at + WIDTH]
                    rest = list(part)
                    for a, _, b in inside:
                        rest[a:b] = " " * (b - a)
                    if not re.search(r"[0-9]{7}|@", "".join(rest)):
                        parts.append(part)
                        labels.append([x for span in inside for x in span])
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.string()), pa.array(labels, pa.list_(pa.int32()))], ["part", "spans"]
            )

    drawn = rows.filter(chance <= sample / many).distinct().mapInArrow(cut, "part string, spans array<int>")
    examples = [
        (part, list(zip(spans[::3], spans[1::3], spans[2::3]))) for part, spans in sorted(map(tuple, drawn.collect()))
    ]
    made = []
    for part, spans in examples:
        for start, kind, end in spans[:1]:
            value = part[start:end]
            if kind == 2 and start + 2 * len(value) < WIDTH:
                twice = f"{part[:start]}{value} {value}{part[end:]}"[:WIDTH]
                made.append((twice, [(start, 2, end), (end + 1, 2, end + 1 + len(value))]))
            elif kind == 3:
                made.append((part[:start] + part[start + 1 :], [(start, 3, end - 1)]))
    return train_tagger(examples + made, seed=seed) if examples else None


def find_personal_data(
    docs: DataFrame, tagger: Tagger | None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

    Returns ``doc_id``, ``base`` (the patterns' spans) and ``added`` (the tagger's,
    where they touch none of the patterns'), as arrays of ``kind``, ``start`` and
    ``end`` in code points, by start and then kind.  A null text is empty.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, added = [], []
            for low in range(0, len(batch), 500):
                texts = [x or "" for x in batch.column(1)[low : low + 500].to_pylist()]
                more = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
                for value, extra in zip(texts, more):
                    sure = pattern_spans(value)
                    free = [x for x in extra if all(x[2] <= a or b <= x[0] for a, _, b in sure)]
                    base.append(named(sure))
                    added.append(named(sorted(free)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(base, pa.list_(span)), pa.array(added, pa.list_(span))],
                ["doc_id", "base", "added"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    spans = "array<struct<kind: string, start: int, end: int>>"
    return docs.select(doc_id, text).mapInArrow(find, f"doc_id {kind}, base {spans}, added {spans}")
