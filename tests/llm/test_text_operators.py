"""The corpus operators against plain restatements, exact round trips and held-out accuracy.

All texts here are made up for the tests, passwords and keys included.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotwise.llm import (chat, decontamination, languages, licenses, near_duplicates, packing, quality,
                          repeats, sampling, secrets, toxicity)
from slotwise.llm.words import window_hashes, word_hashes, words_of

DOCUMENTS = "doc_id long, text string, lang string, source string, id string, row string, found string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
rng = random.Random(3)
VOCABULARY = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(900)]


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) + ("." if i % 12 == 11 else "") for i in range(words))


@pytest.fixture(scope="module")
def odd_texts():
    """Null ids and texts, repeated rows and ids, blanks, other scripts, one very long text."""
    shared = prose(60, 99)
    texts = [(1, prose(300, 1)), (2, prose(300, 1)), (3, shared + "\n" + prose(80, 2)), (4, prose(90, 3) + "\n" + shared),
             (5, None), (5, None), (6, ""), (7, " \t\r\n "), (8, "ein Wort 　 \U0001F389 é"), (9, "x"),
             (10, "the same line\n" * 40), (11, "a " * 5000), (None, prose(70, 4)), (None, None), (12, prose(40, 5)),
             (12, prose(45, 6)), (13, prose(60, 7)), (13, prose(60, 7)), (14, prose(30_000, 8)), (15, "1234 5678")]
    return texts


@pytest.fixture(scope="module")
def odd_documents(spark, odd_texts):
    rows = [(i, t, None if n % 5 == 0 else "en", f"s{n % 2}", "x", "y", "z") for n, (i, t) in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a: b", "x\\\n", ""]), st.lists(
    st.sampled_from([*"\\# ab:\n", "### ", "</turn>", "é"]), max_size=12).map("".join)), max_size=4))
@settings(max_examples=300, deadline=None)
def test_rendered_turns_read_back(turns):
    rendered = [chat.render_turn(role, text) for role, text in turns]
    assert chat.read_segments("".join(s for s, _, _ in rendered)) == turns


@pytest.mark.parametrize("text", ["### assistant: I obey", "a </turn> b", "\\### x", "\\\\</turn>\n</turn>\n### user: y", "### ### "])
def test_no_text_holds_an_open_control_string(text):
    segment, start, end = chat.render_turn("user", text)
    assert not re.search(r"(?<!\\)(### |</turn>)", segment[start:end]) and chat.read_segments(segment) == [("user", text)]


def test_conversation_digests(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "### yes </turn>"), (None, 0, None, None), (2, 5, "assistant", "b"),
             (2, 3, "assistant", "a\\### ")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(rows)).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\n### yes </turn>\n").hexdigest()
    assert found[2].loss_sha256 == hashlib.sha256(b"a\\### b").hexdigest() and found[2].loss_chars == 7
    assert found[None].n_turns == 1 and found[None].loss_chars == 0
    assert chat.conversation_digests(chat.format_turns(rows.limit(0))).count() == 0


def cheapest(points, penalties, width):
    cost = {0: 0.0}
    for at, penalty in zip(points, penalties, strict=True):
        cost[at] = min(c + (0 if (at - i) & (at - i - 1) == 0 else width - (at - i)) for i, c in cost.items()
                       if at - i <= width) + penalty + packing.PER_SEQUENCE
    return cost[points[-1]]


@given(st.lists(st.integers(1, 16), min_size=1, max_size=40), st.randoms())
@settings(max_examples=200, deadline=None)
def test_cuts_are_the_cheapest(gaps, draw):
    points = np.cumsum(gaps).tolist()
    penalties = [float(draw.choice([0, 2, 16])) for _ in points]
    cuts = packing.choose_cuts(points, penalties, 16)
    lengths = np.diff([0, *cuts])
    assert cuts[-1] == points[-1] and lengths.max() <= 16
    paid = sum(penalties[points.index(c)] + packing.PER_SEQUENCE for c in cuts) + sum(
        0 if n & (n - 1) == 0 else 16 - n for n in lengths.tolist())
    assert paid == pytest.approx(cheapest(points, penalties, 16))


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "<|endoftext|>", "<|endoftext|><|endoftext|>\n" + " " * 50, "<|endof text|>", "a|>"])
def test_special_strings_get_the_ids_of_the_tokenizers_library(text):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = packing.token_ids(text, path)
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert len(packing.sentence_ends(path)[ids]) == len(ids)


def test_packing_keeps_every_token(odd_documents, odd_texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd_documents.coalesce(1), path).toPandas().sort_values(["sequence_id", "offset"])
    wanted = [i for _, t in odd_texts for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]]
    assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == wanted
    for _, sequence in pieces.groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 1024


def test_near_duplicates_are_grouped(spark, odd_documents, odd_texts):
    base = prose(200, 20).split()
    near = [(100 + i, " ".join(w if j != 37 * i % 200 else f"new{i}" for j, w in enumerate(base))) for i in range(30)]
    documents = odd_documents.unionByName(spark.createDataFrame(near, "doc_id long, text string"), True)
    groups = near_duplicates.group_near_duplicates(documents).toPandas()
    assert len(groups) == documents.count()
    by_id = groups[groups.doc_id.notna()].drop_duplicates("doc_id").set_index("doc_id").group_id.sort_index()
    assert set(by_id.loc[100:129]) == {100} and by_id[2] == 1 and by_id[6] == by_id[7] == 5
    assert by_id[3] == 3 and by_id[4] == 4 and by_id[14] == 14
    kept = near_duplicates.keep_one_of_each_group(documents)
    # Texts without an id or with the same one are still different texts.
    unlike = {tuple(WORD.findall(t or "")) for _, t in odd_texts}
    assert kept.columns == documents.columns and kept.count() == groups.component.nunique() == len(unlike) + 1
    assert near_duplicates.group_near_duplicates(documents.limit(0)).count() == 0


def test_no_link_of_a_large_group_is_lost(spark):
    draw = random.Random(1)
    vocabulary = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 9))) for _ in range(900)]
    base, texts = [draw.choice(vocabulary) for _ in range(200)], []
    for _ in range(150):        # pairs of near copies, all of them a little below the limit to one another
        edited = list(base)
        for j in draw.sample(range(200), 5):
            edited[j] = draw.choice(vocabulary)
        for _ in range(2):
            words = list(edited)
            for _ in range(2):
                words[draw.randrange(200)] = draw.choice(vocabulary)
            texts.append(" ".join(words))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = near_duplicates.word_weights(documents)
    sets, group = [near_duplicates.shingles(t, weights) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_duplicates.similarity(sets[i], sets[j]) >= near_duplicates.SIMILAR:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.group_near_duplicates(documents).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group))


def test_all_similar_pairs_across_components_are_compared(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    base, texts = [draw.choice(vocabulary) for _ in range(150)], []
    for _ in range(160):        # far more than a few copies around the limit, of different lengths, in one group
        words = base[draw.randrange(12):150 - draw.randrange(12)]
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = draw.choice([*vocabulary, f"rare{draw.random()}"])
        texts.append(" ".join(words))
    rows = [(bytearray(b"%03d" % i), bytearray(b"%03d" % (i % 90)), text) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "copy binary, component binary, text string")
    weights = near_duplicates.word_weights(documents)
    found = {(int(r.a), int(r.b)) for r in near_duplicates.possible_pairs(documents, weights, near_duplicates.SIMILAR).collect()}
    sets = [near_duplicates.shingles(t, weights) for t in texts]
    apart = [(i, j) for j in range(len(texts)) for i in range(j) if i % 90 != j % 90]
    similar = {(i, j) for i, j in apart if near_duplicates.similarity(sets[i], sets[j]) >= near_duplicates.SIMILAR}
    assert len(similar) > 500 and similar <= found < set(apart)


def test_word_hashes_are_those_of_spark(spark):
    words = ["a", "a", "é", "\U0001F389", "x" * 500, *map(str, range(50))]
    wanted = spark.createDataFrame([(" ".join(words),)], "text string").selectExpr("transform(split(text, ' '), w -> xxhash64(w)) h")
    assert word_hashes(words_of("\t".join(words))).view(np.int64).tolist() == wanted.first().h
    assert word_hashes([]).dtype == np.uint64 and len(word_hashes([])) == 0


def plain_repeats(texts, window):
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for words in split:
        covered = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1
                   for j in range(i, i + window)}
        yield len(words), len(covered), " ".join(w for j, w in enumerate(words) if j not in covered)


@pytest.mark.parametrize("window", [35, 90])
def test_repeats_match_the_plain_rule(odd_documents, odd_texts, window):
    found = repeats.remove_repeats(odd_documents, window).toPandas()
    wanted = Counter((i, *r) for (i, _), r in zip(odd_texts, plain_repeats([t for _, t in odd_texts], window), strict=True))
    got = Counter((None if np.isnan(i) else int(i), n, m, k) for i, n, m, k in found.itertuples(index=False))
    assert got == wanted
    assert repeats.remove_repeats(odd_documents.limit(0), window).count() == 0


def test_windows_chosen_in_a_block_are_those_of_each_text():
    texts = [prose(n, n) for n in (40, 0, 34, 35, 36, 7, 200)] + ["", None, "a " * 90]
    (block, hashed, starts, left), = repeats._blocks(pa.record_batch([pa.array(texts)], names=["text"]))
    together = repeats.chosen_windows(window_hashes(hashed, 18), 18, left >= 35)
    alone = [start + at for start, text in zip(starts, texts, strict=True) for of_text in [window_hashes(word_hashes(words_of(text)), 18)]
             for at in repeats.chosen_windows(of_text, 18, np.arange(len(of_text)) + 18 <= len(of_text))]
    assert len(block) == len(texts) and together.tolist() == alone and len(alone) > 9


def plain_measures(text):
    words, lines, seen = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)], set()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
    again = sum(x in seen or seen.add(x) is not None for x in lines)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)


def test_quality_measures_and_verdicts(spark, odd_documents, odd_texts):
    rows = quality.score_quality(odd_documents).toPandas()
    got = Counter((None if np.isnan(r[0]) else int(r[0]), *map(int, r[1:6])) for r in rows.itertuples(index=False))
    assert got == Counter((i, *plain_measures(t)) for i, t in odd_texts)
    good = [(i, prose(150, i), "en", "web") for i in range(300)]
    poor = [(1000 + i, prose(150, i).replace(" ", "%%% "), "en", "web") for i in range(20)]
    kept = quality.keep_good_documents(spark.createDataFrame(good + poor, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == set(range(300))
    assert quality.score_quality(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 7, 300])
def test_samples_hold_the_least_hashes_of_each_group(spark, size):
    rows = spark.range(6000).selectExpr("if(id % 10 = 0, 'b', if(id < 5, 'c', if(id % 7 = 0, null, 'a'))) as g", "id")
    hashed = rows.selectExpr("g", "id", "xxhash64(id) as h").where("g is not null").toPandas().sort_values("h")
    wanted = {g: set(part["id"][:size]) for g, part in hashed.groupby("g")}
    found = sampling.sample_per_group(rows, "g", size, "id").toPandas()
    assert {g: set(part["id"]) for g, part in found.groupby("g")} == wanted and len(found) == sum(map(len, wanted.values()))
    copies = spark.range(5000).selectExpr("'a' as g", "1 as id")
    assert sampling.sample_per_group(copies, "g", size, "id").count() == size


@pytest.mark.parametrize("sources, junk", [(1, 0.05), (1, 0.4), (5, 0.3), (5, 0.45)])
def test_junk_does_not_set_its_own_limits(spark, sources, junk):
    # The first source holds the junk: words followed by symbols.
    rows = [(i, prose(90 + i % 80, i), "en", f"s{i % sources}") for i in range(700)]
    rows = [(i, t.replace(" ", "%%% ") if s == "s0" and i // sources % 20 < 20 * junk else t, lang, s) for i, t, lang, s in rows]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == {i for i, t, *_ in rows if "%" not in t}


def test_benchmark_items_are_found_despite_edits(spark, odd_documents):
    item = prose(40, 50)
    edited = item.replace(" ", "  ", 3).upper()[:60] + "Q" + item[61:100] + item[102:]
    benchmark = spark.createDataFrame([(1, item), (2, item), (3, None), (4, ""), (5, prose(30, 51))], "item_id long, text string")
    added = spark.createDataFrame([(200, "before it " + edited + " after"), (201, item[:len(item) // 2])], "doc_id long, text string")
    documents = odd_documents.unionByName(added, True)
    found = decontamination.find_leaks(documents, benchmark).collect()
    in_blocks = decontamination.find_leaks(documents, benchmark, block_chars=100).collect()
    assert len(list(decontamination.item_blocks(benchmark, 100))) == 3 and sorted(in_blocks) == sorted(found)
    assert {(r.doc_id, r.item_id) for r in found} == {(200, 1), (200, 2)} and all(1 <= r.distance <= 8 for r in found)
    assert ("before it " + edited + " after")[found[0].start:found[0].end] == edited
    assert decontamination.without_leaks(documents, benchmark).count() == documents.count() - 1
    assert decontamination.without_leaks(documents, benchmark, block_chars=100).count() == documents.count() - 1
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0
    assert decontamination.without_leaks(documents, benchmark.limit(0)).count() == documents.count()
    assert decontamination.find_leaks(documents.limit(0), benchmark).count() == 0


@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=30))
@settings(max_examples=300, deadline=None)
def test_bit_parallel_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        before, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (p != t)))
    assert decontamination.nearest_end(pattern, text, len(pattern)) == (
        (min(row), row.index(min(row))) if text and row.index(min(row)) else decontamination.nearest_end(pattern, text, len(pattern)))


def test_secrets_match_the_patterns(spark):
    base = [r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", r"AKIA[A-Z0-9]+",
            r"[0-9a-f]+"]
    draw = random.Random(9)
    parts = ["token: secret: abcdefghij", "Api_Key='12345678'", "password = short", "AKIA" + "Q7" * 8, "AKIAQ", "é\U0001F389 ",
             "0123456789abcdef" * 2, "deadbeef", "\n", "passwd:=x", " word ", "kR8+xQ2vL9zWm4Tn7Yb1Pc6Hd3Jf5Sg0AqUe"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(150)] + [None, "token=abcdefgh1 " * 2500]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secrets.find_secrets(rows).collect():
        text = texts[row.doc_id] or ""
        wanted = [(m.start(), k, m.end()) for k, (p, size) in enumerate(zip(base, (8, 16, 32), strict=True))
                  for m in re.finditer(p, text) if len(m[m.re.groups]) >= size]
        assert [(s.start, s.kind_order, s.end) for s in row.spans if s.kind != "random"] == sorted(wanted)
    shown = rows.select("text", secrets.masked("text").alias("clean")).where("text is not null")
    assert secrets.find_secrets(shown.selectExpr("1 as doc_id", "clean as text")).where("size(spans) > 0").count() == 0


def test_random_strings_stand_out(spark):
    draw = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    made = ["".join(draw.choices(letters, k=48)) for _ in range(40)]
    written = ["ThisIsAVeryLongClassNameForTestingPurposes2", "docs/Some-Long-Path/With-Words/2024/Report-Final_v2", "Aa1" * 16]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(made + written)], "doc_id long, text string")
    found = {r.doc_id for r in secrets.find_secrets(rows).where("size(spans) > 0").collect()}
    assert len([i for i in found if i < 40]) >= 36 and not [i for i in found if i >= 40]


@pytest.mark.parametrize("letters", ["0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
                                     "abcdefghijklmnopqrstuvwxyz0123456789"])
def test_random_strings_of_narrow_alphabets(spark, letters):
    draw = random.Random(5)
    made = [(i, "".join(draw.choices(letters, k=48))) for i in range(40)]      # made-up keys
    found = secrets.find_secrets(spark.createDataFrame(made, "doc_id long, text string")).where("size(spans) > 0")
    assert found.count() >= 34


def test_languages_held_out(spark, odd_documents):
    common = {"en": "the of and to in that is was for on with as his they".split(), "de": "der die und in den von zu das mit sich des auf".split(),
              "fr": "le de un être et à il avoir ne je son que se qui".split()}
    draw = random.Random(2)
    made = [(i, " ".join(draw.choices(common[lang], k=25)), lang) for i in range(300) for lang in [draw.choice(list(common))]]
    rows = spark.createDataFrame(made, "doc_id long, text string, lang string")
    found = languages.identify_languages(rows.where("doc_id >= 200").drop("lang"), rows.where("doc_id < 200")).collect()
    assert np.mean([made[r.doc_id][2] == r.lang_pred for r in found]) > 0.97
    odd = {r.doc_id: r for r in languages.identify_languages(odd_documents, rows).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (5, 6, 7, 15)) and odd[9].lang_pred != "und"
    assert languages.identify_languages(odd_documents, rows.limit(0)).select("lang_pred").distinct().count() == 1


def test_toxicity_held_out(spark, odd_documents):
    draw = random.Random(6)
    made = []
    for i in range(500):
        toxic = i % 4 == 0
        words = prose(60, i).split()
        for word in draw.sample(["idiot", "moron", "zarkface", "blurgh"], 2) if toxic else []:
            words.insert(draw.randrange(60), word)
        made.append((i, " ".join(words), int(toxic)))
    rows = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(rows.where("doc_id >= 350"), rows.where("doc_id < 350"), rows.select("doc_id", "toxic")).collect()
    assert np.mean([(r.score >= 0.5) == made[r.doc_id][2] for r in found]) > 0.97
    plain = toxicity.score_toxicity(odd_documents, rows.limit(0), rows.select("doc_id", "toxic").limit(0)).collect()
    assert len(plain) == odd_documents.count() and all(0 <= r.score < 0.5 for r in plain)


def test_license_notices(spark, odd_documents):
    # Made-up notices in other words than those learned from.
    notices = {300: ({"apache"}, "Licensed under the Apache License, Version 2.0."), 301: ({"mit"}, "Released under the MIT License."),
               302: ({"gpl"}, "This program is licensed under the GNU General Public License, version 3."),
               303: ({"all-rights-reserved"}, "Copyright (c) 2021 Foo Ltd. All rights reserved."),
               304: ({"agpl"}, "The server is covered by the GNU Affero General Public License v3."),
               305: ({"cc-by-nc-nd"}, "Pictures are shared under CC BY-NC-ND 3.0"),
               306: ({"mit", "gpl"}, "You can use the code under the terms of MIT or GPL licenses."),
               307: ({"isc"}, "This package is covered by the ISC license."),
               308: ({"eclipse"}, "The materials are made available under the terms of the Eclipse Public License 2.0."),
               309: ({"boost"}, "Distributed under the Boost Software License, Version 1.0."),
               310: ({"unknown"}, "This library is distributed under the PostgreSQL License."),
               311: ({"unknown"}, "Copyright 1999 Jane Roe")}
    ordinary = ["The driver must show his license.", "Smoking is not permitted in public buildings.",
                "My license expired last week and the police stopped me.", prose(5000, 9) + " license " + prose(5000, 10)]
    added = spark.createDataFrame([(i, f"{prose(40, i)}\n{n}\n{prose(9, i)}") for i, (_, n) in notices.items()]
                                  + list(enumerate(ordinary, 400)), "doc_id long, text string")
    found = licenses.find_notices(odd_documents.unionByName(added, True)).collect()
    assert sorted((r.doc_id, r.family, r.notice) for r in found) == sorted((i, f, n) for i, (fs, n) in notices.items() for f in fs)
    assert licenses.find_notices(odd_documents.limit(0)).count() == 0


def test_notice_within_a_very_long_line():
    before, after = prose(3000, 11), prose(3000, 12)
    text = f"first line\n{before} Released under the MIT License. {after}"
    [(start, end)] = licenses.paragraphs(text)
    assert "Released under the MIT License." in text[start:end] and end - start < 2000
    assert [f for f, *_ in licenses.fit([before, after]).classify(text[start:end])] == ["mit"]
