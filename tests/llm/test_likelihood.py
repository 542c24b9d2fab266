"""Text likelihoods: counts against plain counting, the model by its gradients, sums and held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.llm import likelihood, recurrent

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = 70      # two classes, the second one part full


@pytest.fixture
def model():
    made = recurrent.new_model(np.append(np.arange(1, WORDS + 1), [5, 0, 9]), WORDS)
    rng = np.random.default_rng(2)
    return {name: (value + rng.normal(0, 0.2, value.shape) * (value > recurrent.ABSENT)).astype(np.float32)
            for name, value in made.items()}


def test_probabilities_add_up(model):
    before = [3, 71, 0, 12]
    after = [recurrent.score(model, [np.array([*before, t])], WORDS)[0] for t in range(WORDS + 3)]
    prefix = recurrent.score(model, [np.array(before)], WORDS)[0]
    assert np.exp(np.array(after) - prefix).sum() == pytest.approx(1, abs=1e-4)


def test_texts_are_read_whole_and_apart(model):
    rng = np.random.default_rng(3)
    texts = [np.append(rng.integers(1, WORDS + 3, n), 0) for n in (300, 5, 0, 90, 41, 41, 7, 200, 150)]
    alone = [recurrent.score(model, [text], WORDS)[0] for text in texts]
    assert recurrent.score(model, texts, WORDS) == pytest.approx(alone, rel=1e-5)


def test_gradients(model):
    rng = np.random.default_rng(4)
    tokens = rng.integers(0, WORDS + 3, (6, 4))
    known = {name: value.astype(np.float64) for name, value in model.items()} | {"unused": -WORDS % recurrent.CLASS}
    state = np.zeros((4, recurrent.HIDDEN))
    learn, _, _ = recurrent._gradients(known, tokens[:-1], tokens[1:], state)
    rows, on_rows = learn["gates"]
    learn["gates"] = np.zeros_like(known["gates"])
    learn["gates"][rows] = on_rows
    for name, gradient in learn.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        loss = []
        for step in (1e-2, -1e-2):
            moved = known | {name: known[name].copy()}
            moved[name][at] += step
            loss.append(recurrent._gradients(moved, tokens[:-1], tokens[1:], state)[2])
        assert gradient[at] == pytest.approx((loss[0] - loss[1]) / 2e-2, rel=2e-2), name


def test_counts_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "CHUNK", 500)
    draw = random.Random(6)
    texts = [" ".join(draw.choice(["A", "b,", "É", "x　y", "\U0001F389", f"n{draw.randint(0, 400)}"]) for _ in range(
        draw.randint(0, 80))) for _ in range(200)] + [None, "", " \t\r\n", "same " * 20_000]
    rows = [(None if n % 50 == 7 else n // 2, text, n % 3 > 0 if n % 20 else None, "x") for n, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, tokens string")
    found = likelihood.score_texts(documents.repartition(3), F.col("learn")).collect()

    split = [(i, re.findall("[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + ["end of text"], learn) for i, t, learn, _ in rows]
    counts = Counter(word for _, words, learn in split if learn for word in words)
    total = sum(counts.values())
    wanted = [(i or -1, bool(learn), len(words), sum(w in counts for w in words), total, round(sum(
        math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), 3)) for i, words, learn in split]
    assert sorted((r.doc_id or -1, r.training, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found) == sorted(wanted)
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert likelihood.score_texts(documents.limit(0), F.col("learn")).count() == 0
    unlearnt = likelihood.score_texts(documents, F.lit(None).cast("boolean")).collect()
    assert {(r.n_known, r.train_tokens) for r in unlearnt} == {(0, 0)} and len(unlearnt) == len(rows)


def test_held_out_texts_are_better_predicted_than_by_frequency(spark):
    draw = random.Random(8)
    topics = [[f"{kind}{i}" for i in range(40)] for kind in "abcd"]
    texts = [(n, " ".join(draw.choices(draw.choice(topics), k=60))) for n in range(3000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    held_out = likelihood.score_texts(documents, F.col("doc_id") % 5 > 0).where("not training").agg(
        F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    # Knowing the topic saves log10(4) a word.
    assert held_out[0] > held_out[1] + 0.45


def test_all_texts_are_learnt_from(spark, model):
    draw = np.random.default_rng(7)
    pattern = np.tile([5, 9, 2, 7, 3, 0], 25)
    texts = [np.append(draw.integers(10, WORDS, 149), 0) for _ in range(1200)] + [pattern] * 600
    rows = [(bytearray(text.astype("<u2").tobytes()),) for text in texts]
    found = likelihood._trained(spark.createDataFrame(rows, "tokens binary").coalesce(1), model, WORDS)
    # The pattern comes last, after 180,000 other tokens of the same task.
    assert recurrent.score(found, [pattern], WORDS)[0] > -1.0 * len(pattern)


def test_a_task_counts_no_more_words_of_a_larger_corpus(spark):
    most = []
    for size in (32, 128):
        chunks = spark.range(size).selectExpr("id as chunk", "transform(sequence(1, 2000), i -> concat('w', id, '-', i)) as words",
                                              "array_repeat(1L, 2000) as n")
        most.append(likelihood.counted(chunks, 10).groupBy("range").agg(F.sum(F.size("c")).alias("n")).agg(F.max("n")).first()[0])
    assert most[1] < 1.5 * most[0]


def test_only_tokens_that_texts_can_hold_are_predicted(spark):
    words = [*(f"often{i}" for i in range(5)), *(f"seldom{i}" for i in range(20)), likelihood.END]
    n = [1000] * 5 + [6] * 20 + [50]
    chunks = spark.createDataFrame([(0, words, n)], "chunk long, words array<string>, n array<bigint>")
    known = likelihood._Frequencies(likelihood.counted(chunks, 6), 6)
    # The end and the frequent words, then words seen up to once, 2 or 3 times, and 4 to 7 times.
    assert known.counts.tolist() == [50, *[1000] * 5, 0, 0, 120]
