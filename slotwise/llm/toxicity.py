"""Score texts for toxicity with a classifier trained on weak votes.

Many voters look at a text: word lists and writing patterns. Each votes
"toxic" where it finds something and abstains where not. A generative model
of the votes estimates by expectation maximisation how reliable every voter
is, lowers the weight of voters that repeat one another beyond what the class
explains, and gives each sample text a probability of being toxic. A linear
classifier over word presence learns from these probabilities and scores all
texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.sampling import sample_per_group

# Insults and threats in common use, by kind.
LEXICONS = {
    "stupidity": "idiot idiots moron morons stupid dumb dumbass imbecile fool brainless retard dimwit".split(),
    "worth": "loser losers worthless pathetic useless failure nobody waste garbage trash scum vermin".split(),
    "disgust": "disgusting gross vile filthy ugly repulsive pig pigs rat clown freak creep".split(),
    "threat": "kill hurt punch destroy hang shoot choke burn".split(),
    "obscenity": "fuck fucking shit bullshit asshole bitch bastard crap damn dick cunt whore slut".split(),
    "german": "idiotin dummkopf trottel arschloch scheisse hurensohn versager abschaum widerlich depp".split(),
    "french": "imbécile connard connasse salaud merde débile crétin ordure minable abruti".split(),
    "spanish": "estúpido idiota imbécil basura asqueroso mierda pendejo cabrón inútil patético".split(),
}
PATTERNS = {
    "address": re.compile(r"\b(?:you|you're|your|u)\b(?:\W+\w+){0,3}?\W+(?:idiots?|morons?|stupid|losers?|trash|scum|"
                          r"clowns?|pathetic|worthless|disgusting|dumb)\b"),
    "get_lost": re.compile(r"\b(?:shut up|get lost|go away|drop dead|go to hell|hate (?:you|them|those|these))\b"),
    "rage": re.compile(r"(?:!\s*){4,}|(?:[?!]){5,}"),
}
MINED_LISTS = 4

_WORD = re.compile(r"\w+")
_STEM = itemgetter(slice(0, 5))


def text_words(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and the stems it uses often.

    A stem is a word's first letters; ``stem*2`` and ``stem*4`` say that words
    with this stem occur at least that many times. They catch insults that a
    language inflects or joins with other words.
    """
    words = _WORD.findall((text or "").lower())
    found = set(words)
    for stem, n in Counter(map(_STEM, words)).items():
        if n > 1:
            found.add(f"{stem}*2")
            if n > 3:
                found.add(f"{stem}*4")
    return found


def mined_lexicons(words: list[set[str]], labels: np.ndarray, lists: int = MINED_LISTS,
                   most: int = 80) -> dict[str, set[str]]:
    """Words that labelled toxic texts use far more than others, dealt into ``lists`` word lists."""
    toxic, clean = Counter(), Counter()
    for found, label in zip(words, labels, strict=True):
        (toxic if label else clean).update(found)
    n, m = max(1, int(labels.sum())), max(1, int((1 - labels).sum()))
    odds = {w: np.log((c + 0.5) / (n + 1)) - np.log((clean[w] + 0.5) / (m + 1)) for w, c in toxic.items()
            if c >= max(3, 0.02 * n)}
    best = sorted((w for w, x in odds.items() if x > 2.5), key=lambda w: (-odds[w] * toxic[w] ** 0.5, w))[:most]
    return {f"mined{i}": set(best[i::lists]) for i in range(lists) if best[i::lists]}


def cast_votes(texts: list[str | None], words: list[set[str]], lexicons: dict[str, set[str]]) -> np.ndarray:
    """1 where a voter finds something in a text, 0 where it abstains."""
    votes = [[not lexicon.isdisjoint(found) for lexicon in lexicons.values()] for found in words]
    marks = [[bool(p.search((t or "").lower())) for p in PATTERNS.values()] for t in texts]
    return np.hstack([np.array(votes, float).reshape(len(texts), -1), np.array(marks, float).reshape(len(texts), -1)])


def label_model(votes: np.ndarray, prior: float, hints: np.ndarray | None = None, rounds: int = 50) -> np.ndarray:
    """The probability that each text is toxic, given what the voters say.

    Estimates how often each voter fires on toxic and on other texts. A voter
    whose votes correlate with others' within the classes counts for less, by
    one plus its summed correlations. ``hints`` (known labels, 0 or 1) give the
    estimation its start; a text's own label does not decide its outcome. Abstaining says nothing, unless all do.
    """
    silent = (votes.sum(1) == 0).astype(float)
    posterior = np.where(silent == 0, 0.9, 0.05) if hints is None else 0.05 + 0.9 * hints
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        w = posterior[:, None]
        hit = ((w * votes).sum(0) + 1) / (w.sum() + 2)
        false = (((1 - w) * votes).sum(0) + 0.1) / ((1 - w).sum() + 2)
        hit = np.maximum(hit, false)  # a voter may know nothing, but does not vote against its meaning
        left = votes - (w * hit + (1 - w) * false)
        spread = np.sqrt((left ** 2).mean(0)) + 1e-9
        correlation = (left.T @ left) / len(votes) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 0)
        share = 1 / (1 + np.clip(correlation, 0, 1).sum(0))
        quiet = ((posterior * silent).sum() + 0.1) / (posterior.sum() + 1)
        calm = (((1 - posterior) * silent).sum() + 1) / ((1 - posterior).sum() + 1)
        z = np.log(prior / (1 - prior)) + votes @ (share * np.log(hit / false)) + silent * np.log(quiet / calm)
        z = np.clip(z, -30, 30)
        new = 1 / (1 + np.exp(-z))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        z = self.bias + sum(map(self.weights.get, text_words(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _logistic(x: np.ndarray, target: np.ndarray, shrink: float = 0.05, steps: int = 15) -> np.ndarray:
    """Logistic regression on probabilities as labels, by Newton's method; the last column is the constant."""
    w = np.zeros(x.shape[1])
    w[-1] = -3.0
    pull = np.full(len(w), shrink)
    pull[-1] = 1e-3
    for _ in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(pull)
        w -= np.clip(np.linalg.solve(curve, x.T @ (p - target) + pull * w), -3, 3)
    return w


def _best_cut(z: np.ndarray, labels: np.ndarray, dear: float = 5.0) -> float:
    """The middle of the cut values that tell the labels apart best; a clean text lost costs ``dear`` times more."""
    if len(set(labels.tolist())) < 2:
        return 0.0
    values = np.unique(z)
    middles = (values[1:] + values[:-1]) / 2
    if not len(middles):
        return 0.0
    toxic, clean = np.sort(z[labels == 1]), np.sort(z[labels == 0])
    lost = np.searchsorted(toxic, middles) + dear * (len(clean) - np.searchsorted(clean, middles))
    best = np.flatnonzero(lost == lost.min())
    return float(np.clip((middles[best[0]] + middles[best[-1]]) / 2, -3, 3))


def fit(texts: list[str | None], labels: np.ndarray, features: int = 400) -> ToxicityModel:
    """Train on sample texts: labels serve to mine word lists and to set the share of toxic texts."""
    words = [text_words(t) for t in texts]
    lexicons = {k: set(v) for k, v in LEXICONS.items()} | mined_lexicons(words, labels)
    prior = float(np.clip(labels.mean(), 0.01, 0.5)) if len(labels) else 0.05
    target = label_model(cast_votes(texts, words, lexicons), prior, labels) if texts else np.zeros(0)

    # Words whose presence goes with the posterior beyond chance, and every listed one.
    df, weight = Counter(), Counter()
    for found, p in zip(words, target, strict=True):
        df.update(found)
        for w in found:
            weight[w] += p
    mean = float(target.mean()) if len(target) else 0.0
    strength = {w: (weight[w] - n * mean) / np.sqrt(n * mean * (1 - mean) + 0.25) for w, n in df.items() if n >= 3}
    chosen = sorted((w for w, z in strength.items() if z > 5), key=lambda w: (-strength[w], w))[:features]
    listed = sorted(set().union(*(lexicons[k] for k in LEXICONS)) - set(chosen))
    index = {w: i for i, w in enumerate(chosen)}
    x = np.zeros((len(texts), len(index)))
    for i, found in enumerate(words):
        x[i, [index[w] for w in found & index.keys()]] = 1
    w = _logistic(np.hstack([x, np.ones((len(texts), 1))]), target)
    w, b = w[:-1], w[-1]
    b -= _best_cut(x @ w + b, labels)
    # A listed insult the sample never showed counts as much as a typical one that it did.
    typical = float(np.median(w[w > 0])) if (w > 0).any() else 3.0
    doubtful = set(LEXICONS["threat"]) | {"waste", "nobody", "failure", "rat", "pig", "gross", "damn", "fool", "useless"}
    unseen = {word: typical for word in listed if word not in doubtful and df[word] == 0}
    return ToxicityModel({word: float(w[i]) for word, i in index.items()} | unseen, float(b))


def training_rows(documents: DataFrame, labels: DataFrame, per_class: int = 1200,
                  longest: int = 20_000) -> tuple[list[str], np.ndarray]:
    """At most ``per_class`` labelled texts of either class, of at most ``longest`` characters each."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    fitting = documents.where(F.length("text") <= longest).select("doc_id", "text")
    # Labelled ids first, several times as many as needed, so that few texts move.
    drawn = sample_per_group(known, "toxic", 2 * per_class, "doc_id")
    rows = sample_per_group(fitting.join(F.broadcast(drawn), "doc_id"), "toxic", per_class, "doc_id", "text").collect()
    return [r.text for r in rows], np.array([r.toxic for r in rows], float)


def score_toxicity(documents: DataFrame, learn_from: DataFrame, labels: DataFrame,
                   per_class: int = 1200) -> DataFrame:
    """Score each row of ``documents`` (doc_id, text) from 0 to 1, whole texts.

    Learns from a bounded sample of ``learn_from`` (doc_id, text) that
    ``labels`` (doc_id, toxic) covers; without any, the built-in word lists
    decide. Null and empty texts get the score of a text without known
    words. Returns doc_id, score; repeated rows stay, other columns don't.
    """
    model = fit(*training_rows(learn_from, labels, per_class))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array([model.score(t.as_py()) for t in batch["text"]],
                                                             pa.float64())], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
