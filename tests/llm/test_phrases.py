"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from slotwise.llm import phrases, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least=30, absorbed=80, top=2000):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {p[i:i + size] for p, b in candidates.items() for size in range(2, len(p))
                   for i in range(len(p) - size + 1) if 100 * b >= absorbed * f[p[i:i + size]]}
        ranked = []
        for p in candidates.keys() - dropped:
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), l, r))
        n = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, rank, p.decode(), -a, l, r, n, -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.fixture
def rows():
    draw = random.Random(4)
    words = ["A", "a", "b", "É", "é", "ß", "c　d", "x-y", "\U0001F389", "\x1c", "lo", "\t", "  "]
    ends = [" ", " ", " ", " ", ". ", ",", "\n", "\r\n", "!?"]
    texts = ["".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    texts += ["to be or not to be"] * 35 + ["Same " * 4000, None, "", " \n.;", "x" * 100_000]
    return [(text, draw.choice(["en", "en", "de", "", None])) for text in texts]


@pytest.mark.parametrize("chunk", [100, phrases.CHUNK])
def test_phrases_match_plain_counting(spark, rows, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    documents = spark.createDataFrame([(*r, 0, "x", 1) for r in rows], "text string, lang string, n long, phrase string, chunk int")
    found = phrases.find_phrases(documents.repartition(3), least=5, top=40)
    wanted = plain(rows, 5, top=40)
    assert sorted(map(tuple, found.collect())) == wanted and len(wanted) > 80
    assert phrases.find_phrases(documents.limit(0)).count() == 0


def test_stored_documents(spark, odd):
    texts = [tuple(r) for r in queries.table(spark, odd, "documents").select("text", "lang").collect()]
    assert sorted(map(tuple, queries.collocations(spark, odd).collect())) == plain(texts)


def test_a_task_counts_no_more_of_a_larger_corpus(spark):
    draw = random.Random(5)
    most = []
    for size in (64, 256):
        rows = [(" ".join(draw.choices([f"w{i}" for i in range(3000)], k=1000)), "en") for _ in range(size)]
        relation = phrases.relation_of(spark.createDataFrame(rows, "text string, lang string").repartition(size))
        asked = phrases.asked(relation, 4, 30, phrases.range_bits(relation))
        most.append(asked.groupBy("range").agg(F.sum(F.length("steps")).alias("bytes")).agg(F.max("bytes")).first()[0])
    assert most[1] < 2 * most[0]
