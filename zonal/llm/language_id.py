"""Language identification with error-correcting output codes.

Every language has a codeword.  One linear classifier over hashed byte trigrams
predicts each bit, and a text gets the language whose codeword costs the least:
each bit's logistic loss, weighted by how well its classifier did in training.  A
text whose two nearest codewords cost about the same is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.words import text_blocks

FEATURES = 1 << 13
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """``codes``: languages by bits, +1 or -1.  ``weights``: features by bits."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray


def _letters() -> np.ndarray:
    table = np.full(256, 32, np.uint8)
    for b in range(256):
        if b >= 128 or chr(b).isalpha():
            table[b] = b | 32 if b < 128 else b
    return table


_FOLD = _letters()


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Feature number of the trigram that begins at each byte, without the last two."""
    x = _FOLD[data].astype(np.uint32)
    code = x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77)
    code += x[2:] * np.uint32(0xC2B2AE3D)
    return ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(19)


def _frequencies(text: str) -> np.ndarray:
    data = np.frombuffer(f" {text} ".encode(), np.uint8)
    counts = np.bincount(_trigrams(data), minlength=FEATURES).astype(np.float32)
    return counts / counts.sum()


def codewords(languages: int, rng: np.random.Generator) -> np.ndarray:
    """Codewords with many differing bits: all splits of few languages, else random."""
    if languages <= 5:
        splits = np.arange(max(1, 2 ** (languages - 1) - 1))
        bits = (splits[None, :] >> np.arange(languages - 1)[:, None]) & 1
        return np.vstack((np.ones(len(splits), int), 2 * bits - 1))[:languages]
    width = int(12 * np.log2(languages))
    tries = [rng.choice((-1, 1), (languages, width)) for _ in range(200)]
    alike = lambda codes: np.max(codes @ codes.T - 2 * width * np.eye(languages))
    return min(tries, key=alike)


def train(
    examples: list[tuple[str, str]], seed: int = 0, steps: int = 300, batch: int = 256
) -> LanguageModel:
    """Fit the bit classifiers to (language, text) pairs.

    Every step takes ``batch`` rows, drawn so that languages are even.  Each text counts as a whole and as short cuttings, so that short texts are
    recognised too.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _ in examples})
    codes = codewords(len(languages), rng)
    cuts, target = [], []
    for language, text in examples:
        cuts.append(text)
        for size in (25, 80, 250):
            if len(text) > size:
                at = int(rng.integers(len(text) - size))
                cuts.append(text[at : at + size])
        target += [languages.index(language)] * (len(cuts) - len(target))
    # One matrix, filled and scaled in place, is all that training holds.
    x = np.empty((len(cuts), FEATURES), np.float32)
    common = np.zeros(FEATURES)
    for row, cut in enumerate(cuts):
        x[row] = _frequencies(cut)
        common += np.sqrt(x[row])
    # The share of a trigram is weighed by how rare it is among all texts.
    scale = (1 / np.sqrt(common / len(cuts) + 1e-3)).astype(np.float32)
    x *= scale
    wanted = codes[target].astype(np.float32)
    share = 1 / np.bincount(target)[target]
    share /= share.sum()
    weights = np.zeros((FEATURES, codes.shape[1]), np.float32)
    bias = np.zeros(codes.shape[1], np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        rows = rng.choice(len(x), batch, p=share)
        some, sign = x[rows], wanted[rows]
        margin = sign * (some @ weights + bias)
        slope = -sign / (1 + np.exp(np.clip(margin, -30, 30))) / batch
        gradient = some.T @ slope + 1e-6 * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        rate = 0.5 * (1 - (step - 1) / steps)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        bias -= slope.sum(axis=0)
    right = share @ (wanted * (x @ weights + bias) > 0)
    trust = np.maximum(2 * right - 1, 1e-3)
    return LanguageModel(languages, codes, weights * scale[:, None], bias, trust / trust.sum())


def learn_languages(
    labelled: DataFrame,
    per_language: int = 200,
    most_chars: int = 100_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel | None:
    """Train on a sample of labelled rows of about ``per_language`` texts each.

    The sample is drawn by a hash of the text, among texts with a language and from
    1 to ``most_chars`` characters.  Returns None if there are none.
    """
    fits = F.col(lang).isNotNull() & F.length(text).between(1, most_chars)
    rows = labelled.filter(fits).select(lang, text)
    counts = dict(rows.groupBy(lang).count().collect())
    if not counts:
        return None
    chance = F.shiftrightunsigned(F.xxhash64(text), 11) / 2**53
    share = F.create_map(
        *(F.lit(x) for name, n in counts.items() for x in (name, per_language / n))
    )
    sample = rows.filter(chance < share[F.col(lang)])
    # Texts that many rows repeat share their chance, so they count once.
    sample = sample.distinct().collect()
    if not sample:
        sample = rows.limit(per_language).collect()
    return train(sorted(map(tuple, sample)))


def _predict(column: pa.Array, model: LanguageModel | None) -> tuple[list, list, list]:
    names, scores, doubtful = [], [], []
    for first, data, offsets in text_blocks(column, 1 << 16):
        count = len(offsets) - 1
        if model is None:
            names += [UNKNOWN] * count
            scores += [0.0] * count
            doubtful += [True] * count
            continue
        # Each text stands between spaces, as in training.
        padded = np.insert(data, np.concatenate(([0], np.repeat(offsets[1:-1], 2), [len(data)])), 32)
        starts = offsets[:-1] + 2 * np.arange(count)
        ends = offsets[1:] + 2 * np.arange(1, count + 1)
        values = model.weights[_trigrams(padded)]
        sums = np.zeros((len(values) + 1, values.shape[1]))
        np.cumsum(values, axis=0, out=sums[1:])
        grams = np.maximum(ends - starts - 2, 0)
        total = sums[starts + grams] - sums[starts]
        bits = total / np.maximum(grams, 1)[:, None] + model.bias
        loss = np.logaddexp(0, -model.codes[None] * bits[:, None]) @ model.trust
        likely = np.exp(-8 * (loss - loss.min(axis=1, keepdims=True)))
        likely /= likely.sum(axis=1, keepdims=True)
        best = likely.argmax(axis=1)
        ordered = np.sort(likely, axis=1)
        close = ordered[:, -1] - (ordered[:, -2] if likely.shape[1] > 1 else 0) < 0.1
        plain = np.concatenate(([0], np.cumsum((_FOLD[data] != 32) & (data < 128))))
        lettered = plain[offsets[1:]] > plain[offsets[:-1]]
        for i in np.flatnonzero(~lettered).tolist():
            text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
            lettered[i] = any(map(str.isalpha, text))
        names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
        scores += np.where(lettered, likely.max(axis=1), 0.0).tolist()
        doubtful += (close | ~lettered).tolist()
    return names, scores, doubtful


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Predict every document's language from its whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.  A null
    text and one without a letter are ``und`` with score 0 and ambiguous, and so is
    every text without a model.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, doubtful = _predict(batch.column(1), model)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(names, pa.string()),
                    pa.array(scores, pa.float64()),
                    pa.array(doubtful, pa.bool_()),
                ],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean"
    )


def keep_known_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """The rows whose text is in a recognised language, with all their columns."""

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        names, _, doubtful = _predict(texts, model)
        return pa.array([name != UNKNOWN and not doubt for name, doubt in zip(names, doubtful)], pa.bool_())

    return docs.filter(known(text))
