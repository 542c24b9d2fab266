"""Group documents that say nearly the same.

A document is its set of five-word shingles, each weighing its number of
occurrences times the mean inverse document frequency of its words. Improved
consistent weighted sampling draws from every set samples that two sets
share with a probability equal to their weighted Jaccard similarity. Bands
of samples find candidates, and the similarity of each candidate pair is
then computed in full.

Texts with the same words are one node from the start. All members of a
band's bucket are first compared with one leader, the one that shares most
buckets with others: the text that the copies of a large group were made
from, or the nearest to it. Those that no link reaches get other leaders until
that links no more. What is left are buckets whose members lie in several
groups. Two such texts can only be similar if they share one of their rarest
shingles, so all pairs that do are compared, however large the bucket. Large
groups are settled by their leaders, which leaves few such pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.words import mixed, window_hashes, word_hashes, words_of
from slotwise.operators.components import connected_components
from slotwise.sources.sinks import stored

SHINGLE = 5
SIMILAR = 0.8
BANDS, PER_BAND = 16, 4

# Document frequencies are kept for this many groups of words. With some
# hundred different words in a text, a group holds well under one per cent of
# the documents by chance, whatever their number.
WORD_GROUPS = 1 << 17
DRAWS = 1 << 12


def _groups(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(WORD_GROUPS - 1)).astype(np.int64)


def word_weights(documents: DataFrame) -> np.ndarray:
    """The inverse document frequency of every word group, over all ``documents`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(WORD_GROUPS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found[np.unique(_groups(word_hashes(words_of(text.as_py()))))] += 1
                n += 1
        used = np.flatnonzero(found)
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(found[used], n))],
                              names=["word_group", "n"])

    counts = documents.select("text").mapInArrow(count, "word_group long, n long").groupBy("word_group").agg(
        F.sum("n").alias("n")).toPandas()      # one row a word group at most
    of_all = int(counts.n[counts.word_group == -1].sum())
    frequency = np.zeros(WORD_GROUPS)
    counts = counts[counts.word_group >= 0]
    frequency[counts.word_group] = counts.n
    return np.log1p((of_all + 1) / (frequency + 1)).astype(np.float32)


def shingles(text: str | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of a text, ascending, and their weights.

    A text of fewer than five words is one shingle.
    """
    hashes = word_hashes(words_of(text))
    if not len(hashes):
        return np.empty(0, np.uint64), np.empty(0, np.float32)
    width = min(SHINGLE, len(hashes))
    of_words = np.concatenate([[0.0], np.cumsum(weights[_groups(hashes)], dtype=np.float64)])
    weight = (of_words[width:] - of_words[:-width]) / width
    unique, first, times = np.unique(window_hashes(hashes, width), return_index=True, return_counts=True)
    return unique, (weight[first] * times).astype(np.float32)


@lru_cache(maxsize=2)
def _draws(seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shared random numbers: steps r, log c - r and offsets beta, a row for each group of shingles."""
    rng = np.random.default_rng(seed)
    size = (DRAWS, BANDS * PER_BAND)
    r, c = rng.gamma(2, 1, size), rng.gamma(2, 1, size)
    return r.astype(np.float32), (np.log(c) - r).astype(np.float32), rng.random(size).astype(np.float32)


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, seed: int = 20_011) -> np.ndarray:
    """Samples of a set; two sets share each with a probability equal to their weighted similarity."""
    r, c, beta = _draws(seed)
    rows = (hashes & np.uint64(DRAWS - 1)).astype(np.int64)
    logs = np.log(weights)[:, None]
    least, at, level = None, None, None
    for i in range(0, len(hashes), 256):
        part = rows[i:i + 256]
        step, shift = r[part], beta[part]
        t = np.floor(logs[i:i + 256] / step + shift)
        a = c[part] - step * (t - shift)
        best = a.argmin(0)
        lowest = np.take_along_axis(a, best[None], 0)[0]
        steps = np.take_along_axis(t, best[None], 0)[0]
        if least is None:
            least, at, level = lowest, best + i, steps
        else:
            won = lowest < least
            least, at, level = np.where(won, lowest, least), np.where(won, best + i, at), np.where(won, steps, level)
    return mixed(hashes[at] + level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def bands(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A hash for each band of weighted samples from a set."""
    samples, out = weighted_samples(hashes, weights), np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(PER_BAND):
        out = mixed(out * np.uint64(0xD6E8FEB86659FD93) + samples[k::PER_BAND])
    return out


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity, or the plain one if that is higher.

    An edit's shingles often hold rarer words than the text around them, so
    that in a large group of copies one changed word would weigh too much.
    """
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = float(np.minimum(a[1][i], b[1][j]).sum())
    whole = float(a[1].sum() + b[1].sum()) - common
    return max(common / whole if whole else 1.0, len(i) / max(1, len(a[0]) + len(b[0]) - len(i)))


def _version() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))


def sketches(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, ``version``, ``copy`` (equal for texts with the same words) and ``bands`` of each document.

    ``version`` is the same for rows of equal doc_id and text alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)     # half a megabyte

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, found = [], []
            for text in batch["text"]:
                text = text.as_py()
                copies.append(xxhash.xxh3_128_digest(b" ".join(words_of(text))))
                hashes, weight = shingles(text, shared.value)
                found.append(bands(hashes, weight).view(np.int64) if len(hashes) else np.empty(0, np.int64))
            yield pa.record_batch([batch["doc_id"], batch["version"], pa.array(copies, pa.binary()),
                                   pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "version", "copy", "bands"])

    return documents.select(F.col("doc_id").cast("long"), _version().alias("version"), "text").mapInArrow(
        sketch, "doc_id long, version long, copy binary, bands array<bigint>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose ``texts`` (copy, text) are at least ``least`` similar."""
    shared = pairs.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, of_last = None, None
        for batch in batches:
            same = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"], strict=True):
                if of_last is None or a.as_py() != last:
                    last, of_last = a.as_py(), shingles(text_a.as_py(), shared.value)
                same.append(similarity(of_last, shingles(text_b.as_py(), shared.value)) >= least)
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(same, pa.bool_()))

    both = (pairs.join(texts.select(F.col("copy").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("copy").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "text_a", "b", "text_b").mapInArrow(compare, "a binary, b binary")


def _unsettled(members: DataFrame) -> DataFrame:
    """Those ``members`` (copy, component, bucket) whose bucket holds several components, with its size ``n``."""
    split = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.count("*").alias("n")).where("low < high").select("bucket", "n")
    return members.join(split, "bucket")


def _led(texts: DataFrame) -> DataFrame:
    """Every bucket's members among ``texts`` (copy, bands) and its ``leader``, the one that meets most others in all buckets."""
    members = stored(_unsettled(texts.select("copy", F.col("copy").alias("component"), F.explode("bands").alias("bucket"))), "members")
    # A text has as many buckets as there are bands at most.
    central = members.groupBy("copy").agg(F.sum("n").alias("meets"), F.collect_list("bucket").alias("buckets"))
    leaders = central.select("copy", "meets", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.max(F.struct("meets", "copy")).alias("leader")).select("bucket", "leader.copy")
    return stored(members.select("copy", "bucket").join(leaders.withColumnRenamed("copy", "leader"), "bucket").where(
        "copy <> leader").select("copy", "leader").distinct(), "led")


def shingle_rows(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """A row for each distinct shingle of ``texts`` (copy, component, text), with its weight.

    ``n`` and ``total`` are the number and the weight of all shingles of the text.
    """
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), shared.value) for text in batch["text"]]
            n = np.array([len(hashes) for hashes, _ in found])
            if n.sum():
                at = pa.array(np.repeat(np.arange(len(found)), n))
                yield pa.record_batch([
                    batch["copy"].take(at), batch["component"].take(at), pa.array(np.concatenate([h for h, _ in found]).view(np.int64)),
                    pa.array(np.concatenate([w for _, w in found]).astype(np.float64)), pa.array(np.repeat(n, n)),
                    pa.array(np.repeat([w.sum(dtype=np.float64) for _, w in found], n))],
                    names=["copy", "component", "shingle", "weight", "n", "total"])

    return texts.select("copy", "component", "text").mapInArrow(
        cut, "copy binary, component binary, shingle long, weight double, n long, total double")


def possible_pairs(texts: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """All pairs (a, b) of ``texts`` (copy, component, text) of different components that can be ``least`` similar.

    Shingles are put in one order for all texts: first those of a single
    component, then the others, rare ones first. From the first shingle that two
    texts share, both must go on for long enough to reach the similarity. That
    leaves out most pairs unseen, but none that is similar.
    """
    def across(rows: DataFrame) -> DataFrame:
        return rows.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("component").alias("low"), F.max(
            "component").alias("high")).where("low < high").select("shingle", "texts")

    def long_enough(part: float) -> Column:
        return (F.col("rest") >= part * F.col("n")) | (F.col("rest_weight") >= part * F.col("total"))

    least -= 1e-4       # sums are rounded
    of_both = least / (1 + least)     # what two similar texts share of their sizes' sum
    rows = stored(shingle_rows(texts, weights), "shingles")
    onwards = Window.partitionBy("copy").orderBy(F.desc("texts"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, 0)
    early = stored(rows.join(across(rows), "shingle").withColumn("rest", F.count("*").over(onwards)).withColumn(
        "rest_weight", F.sum("weight").over(onwards)).where(long_enough(least)), "early-shingles")
    one = stored(early.drop("texts").join(across(early), "shingle"), "early-shingles")
    # The smaller text of a similar pair has the first shared shingle even earlier.
    smaller = one.where(long_enough(2 * of_both))

    def reaches(rest: str, whole: str) -> Column:
        return (F.struct(f"two.{whole}", "two.copy") < F.struct(f"one.{whole}", "one.copy")) & (
            F.least(f"one.{rest}", f"two.{rest}") >= of_both * (F.col(f"one.{whole}") + F.col(f"two.{whole}")))

    return one.alias("one").join(smaller.alias("two"), F.col("one.shingle") == F.col("two.shingle")).where(
        "one.component <> two.component").where(reaches("rest", "n") | reaches("rest_weight", "total")).select(
        F.least("one.copy", "two.copy").alias("a"), F.greatest("one.copy", "two.copy").alias("b")).distinct()


def group_near_duplicates(documents: DataFrame, least: float = SIMILAR) -> DataFrame:
    """The group of each row of ``documents`` (doc_id, text), whole texts.

    Two texts are linked if their similarity is at least ``least``, and
    groups are what links connect. Returns doc_id, ``group_id`` (the least
    doc_id of the group), ``version``, a hash of doc_id and text, and
    ``component``, which tells groups apart even where ids are null or
    repeated. Null, empty and blank texts have the same words, none. A text
    without a near-duplicate is a group of its own. Repeated rows stay.
    """
    weights = word_weights(documents)
    rows = stored(sketches(documents, weights), "sketches")
    nodes = stored(rows.groupBy("copy").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "version")).alias("shown"),
        F.first("bands").alias("bands")), "copies")

    led = _led(nodes)
    met = stored(led.select(F.explode(F.array("copy", "leader")).alias("copy")).distinct().join(nodes, "copy"), "candidates")
    # A merge join at every size: the candidates grow with the corpus. Ids may be
    # null or repeated, so a text is found by its version too.
    texts = stored(documents.select(F.col("doc_id").cast("long").alias("id"), _version().alias("version"), "text").hint(
        "merge").join(met.select("copy", "shown"), (F.col("version") == F.col("shown.version"))
                      & F.col("id").eqNullSafe(F.col("shown.doc_id"))).select("copy", "text").dropDuplicates(["copy"]), "texts")

    alone, links = met.select("copy", "bands"), None
    while True:
        pairs = led.select(F.least("copy", "leader").alias("a"), F.greatest("copy", "leader").alias("b")).distinct()
        found = stored(similar_pairs(pairs, texts, weights, least), "similar")
        links = links.union(found) if links else found
        if found.isEmpty():
            break
        # Leaders were compared with their whole bucket, so others take their turn.
        done = found.select(F.explode(F.array("a", "b")).alias("copy")).union(led.select("leader"))
        alone = stored(alone.join(done.distinct(), "copy", "left_anti"), "alone")
        led = _led(alone)

    linked = connected_components(links)
    placed = stored(met.select("copy", "bands").join(linked.withColumnRenamed("node", "copy"), "copy", "left").select(
        "copy", "bands", F.coalesce("component", "copy").alias("component")), "placed")
    open_ = _unsettled(placed.select("copy", "component", F.explode("bands").alias("bucket"))).select("copy", "component").distinct()
    rest = similar_pairs(stored(possible_pairs(texts.join(open_, "copy"), weights, least), "pairs"), texts, weights, least)
    linked = connected_components(linked.toDF("a", "b").union(rest))

    named = nodes.select("copy", "doc_id").join(linked.withColumnRenamed("node", "copy"), "copy", "left").withColumn(
        "component", F.coalesce("component", "copy"))
    least_id = named.groupBy("component").agg(F.min("doc_id").alias("group_id"))
    return rows.select("doc_id", "version", "copy").join(named.select("copy", "component"), "copy").join(
        least_id, "component").select("doc_id", "group_id", "version", "component")


def keep_one_of_each_group(documents: DataFrame, least: float = SIMILAR) -> DataFrame:
    """``documents`` with one row of every group of near-duplicates, the one with the least doc_id.

    All columns stay. Of rows that share doc_id and text, one stays.
    """
    no_id = F.lit(-1).cast("long")
    chosen = group_near_duplicates(documents, least).groupBy("component").agg(
        F.min(F.struct(F.coalesce("doc_id", no_id).alias("id"), "version")).alias("kept")).select("kept.*")
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), no_id).alias("id"),
                            _version().alias("version"))
    return rows.join(chosen, ["id", "version"]).dropDuplicates(["id", "version"]).select("row.*")
