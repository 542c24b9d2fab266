"""Tell a text's language from its subwords.

A text is the average of the embeddings of its hashed subwords (pieces
of two to four bytes), followed by a linear softmax over the languages seen
in training. Both are trained together by stochastic gradient descent. Since
the model is linear in the average, embeddings and weights fold into one
table of class scores per subword for prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.sampling import sample_per_group
from slotwise.llm.words import words_of

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
UNDETERMINED = "und"


def subwords(text: str) -> np.ndarray:
    """The bucket of every 2- to 4-byte piece of the text's words in lower case.

    Words are joined by single spaces, so a piece also tells where a word
    starts or ends, and short words are pieces of their own.
    """
    joined = b" " + b" ".join(words_of(text.lower())) + b" "
    letters = np.frombuffer(joined, np.uint8).astype(np.uint32)
    pieces, value = [], letters
    for n in (2, 3, 4):
        value = value[:-1] * np.uint32(0x01000193) + letters[n - 1:]
        pieces.append((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(pieces)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray      # BUCKETS x languages
    bias: np.ndarray
    sharpness: float        # what the scores are multiplied by, fitted on held-back samples
    least: float            # predictions below this probability count as doubtful

    def probabilities(self, pieces: np.ndarray) -> np.ndarray:
        """The probability of each language for a text's subwords."""
        average = np.zeros(len(self.languages))
        for at in range(0, len(pieces), 1 << 16):
            average += self.scores.take(pieces[at:at + (1 << 16)], axis=0).sum(0, dtype=np.float64)
        z = (average / max(len(pieces), 1) + self.bias) * self.sharpness
        e = np.exp(z - z.max())
        return e / e.sum()


def fit(samples: list[tuple[str, str]], dim: int = 16, passes: int = 4, rate: float = 0.5,
        seed: int = 7) -> LanguageModel:
    """Train on (language, text) samples; a fifth of them is held back to calibrate."""
    languages = sorted({lang for lang, _ in samples})
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(samples))
    rows = [(languages.index(samples[i][0]), subwords(samples[i][1])) for i in order]
    rows = [(y, x) for y, x in rows if len(x)]
    held = rows[:len(rows) // 5]
    learned = rows[len(held):] or rows
    table = rng.normal(0, 1 / dim, (BUCKETS, dim))
    weights, bias = np.zeros((dim, len(languages))), np.zeros(len(languages))
    steps, step = passes * len(learned), 0
    for _ in range(passes):
        for i in rng.permutation(len(learned)):
            y, x = learned[i]
            mean = table[x].mean(0)
            z = mean @ weights + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[y] -= 1
            now = rate * (1 - step / steps)
            back = weights @ p
            weights -= now * np.outer(mean, p)
            bias -= now * 0.1 * p
            ids, counts = np.unique(x, return_counts=True)
            table[ids] -= (now * 20 / len(x)) * counts[:, None] * back
            step += 1
    model = LanguageModel(languages, (table @ weights).astype(np.float32), bias, 1.0, 0.0)
    if held:
        _calibrate(model, held)
    return model


def _calibrate(model: LanguageModel, held: list[tuple[int, np.ndarray]], wanted: float = 0.99) -> None:
    """Fit how sharp probabilities are, then the least one that keeps ``wanted`` of the answers right."""
    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -sum(np.log(model.probabilities(x)[y] + 1e-12) for y, x in held)

    model.sharpness = min((0.25, 0.5, 1.0, 1.5, 2.0, 3.0, 4.0), key=loss)
    answers = sorted(((p.max(), p.argmax() == y) for y, x in held for p in [model.probabilities(x)]),
                     reverse=True)
    right, model.least = 0, 1.0
    for i, (p, correct) in enumerate(answers, 1):
        right += correct
        if right >= wanted * i:
            model.least = float(p)


def training_sample(documents: DataFrame, per_language: int = 400, chars: int = 1500) -> list[tuple[str, str]]:
    """At most ``per_language`` stretches of ``chars`` characters for each known ``lang``."""
    known = documents.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    room = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    stretch = F.substr("text", (F.lit(1) + F.pmod(F.xxhash64("doc_id"), room)).cast("int"), F.lit(chars))
    rows = sample_per_group(known.select("doc_id", "lang", stretch.alias("stretch")), "lang", per_language,
                            "doc_id", "stretch")
    return [(r.lang, r.stretch) for r in rows.select("lang", "stretch").collect()]


def identify_languages(documents: DataFrame, learn_from: DataFrame, per_language: int = 400) -> DataFrame:
    """Predict the language of each row of ``documents`` (doc_id, text), whole texts.

    The model learns from a bounded sample of ``learn_from`` (doc_id, text,
    lang). Returns doc_id, ``lang_pred``, its probability ``score`` and
    ``doubtful``, set where the probability is under the calibrated least one.
    A null text and one without letters give ``und``, 0 and true, and so
    does everything if there is nothing to learn from. Repeated rows stay.
    """
    samples = training_sample(learn_from, per_language)
    model = fit(samples) if samples else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                text = text.as_py()
                if model is None or not text or not any(map(str.isalpha, text)):
                    found.append((UNDETERMINED, 0.0, True))
                    continue
                p = model.probabilities(subwords(text))
                best = int(p.argmax())
                found.append((model.languages[best], float(p[best]), bool(p[best] < model.least)))
            langs, scores, doubtful = zip(*found, strict=True) if found else ((), (), ())
            yield pa.record_batch([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                   pa.array(doubtful, pa.bool_())], names=["doc_id", "lang_pred", "score", "doubtful"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, doubtful boolean")
