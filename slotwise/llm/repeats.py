"""Remove passages that occur more than once in the corpus, word by word.

Level-wise doubling: windows of words are looked up at a short length first,
and only where one is repeated are windows of twice the length looked up,
until the asked length is reached or none is left. At the first length not
every window counts: of all those within a window of the next length, the one
with the least hash does. Equal passages choose equal ones, so nothing is
missed, and about a tenth of the positions has to be shuffled. Of texts that
occur several times as a whole, one takes part from the second length on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.expressions import BLANK, words
from slotwise.llm.words import window_hashes, word_hashes, words_of
from slotwise.sources.sinks import stored

WINDOW = 35
SHORTEST = 20
# Words whose windows are hashed together: starting an array operation takes longer than running it on one short text.
BLOCK = 50_000


def lengths(window: int) -> list[int]:
    """The levels up to ``window``, each at most twice the one before."""
    found = [window]
    while found[0] > SHORTEST:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _sliding(values: np.ndarray, width: int, of: Callable) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = of(values[:-step], values[step:])
        done += step
    return values


def chosen_windows(hashes: np.ndarray, within: int, whole: np.ndarray) -> np.ndarray:
    """Positions whose hash is the least of some ``within`` consecutive ones.

    ``whole`` tells for each position whether the ones that begin there lie in one text; others don't count.
    """
    if len(hashes) < within:
        return np.empty(0, np.int64)
    least = _sliding(hashes, within, np.minimum)
    least = np.where(whole[:len(least)], least, np.uint64(0))
    edge = np.zeros(within - 1, hashes.dtype)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), within, np.maximum) == hashes)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time: the hashes of their texts' words, where each text starts, and the words from each to its text's end."""
    hashes, size, first = [], 0, 0
    for i, text in enumerate(batch["text"], 1):
        hashes.append(word_hashes(words_of(text.as_py())))
        size += len(hashes[-1])
        if i == len(batch) or size >= BLOCK:
            sizes = np.array([len(h) for h in hashes])
            ends = np.cumsum(sizes)
            yield batch.slice(first, i - first), np.concatenate(hashes), ends - sizes, np.repeat(ends, sizes) - np.arange(ends[-1])
            hashes, size, first = [], 0, i


def _windows(ids: pa.Array, hashes: np.ndarray, starts: np.ndarray, at: np.ndarray, name: str) -> pa.RecordBatch:
    """The windows ``at`` some places of a block, with the id of their text and the place in it."""
    text = np.searchsorted(starts, at, "right") - 1
    return pa.record_batch([pa.array(hashes[at].view(np.int64)), ids.take(pa.array(text)),
                            pa.array((at - starts[text]).astype(np.int32))], names=["hash", name, "at"])


def _repeated(windows: DataFrame, *row: str) -> DataFrame:
    """For each row the positions ``found`` of its ``windows`` (hash, at) that occur more than once."""
    several = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return windows.join(several, "hash", "left_semi").groupBy(*row).agg(F.collect_set("at").alias("found"))


def _first_level(rows: DataFrame, length: int, following: int) -> DataFrame:
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, hashed, starts, left in _blocks(batch):
                hashes = window_hashes(hashed, length)
                at = chosen_windows(hashes, following - length + 1, left >= following)
                if len(at):
                    yield _windows(block["id"], hashes, starts, at, "id")

    return rows.select("id", "text").mapInArrow(windows, "hash long, id long, at int")


def _next_level(rows: DataFrame, length: int, before: int) -> DataFrame:
    """All windows of ``length`` words in ``rows`` (row, text, found) that hold a repeated one of ``before`` words."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, hashed, starts, left in _blocks(batch):
                found, start = block["found"].flatten().to_numpy(), np.repeat(starts, block["found"].value_lengths())
                size = np.repeat(np.diff(starts, append=len(hashed)), block["found"].value_lengths())
                # Rows that share an id share their finds, which may lie beyond a shorter text.
                found, start = found[found + before <= size], start[found + before <= size]
                near = np.zeros(len(hashed) + 1, np.int64)
                np.add.at(near, start + np.maximum(found - (length - before), 0), 1)
                np.add.at(near, start + found + 1, -1)
                at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (left >= length))
                if len(at):
                    yield _windows(block["row"], window_hashes(hashed, length), starts, at, "row")

    return rows.select("row", "text", "found").mapInArrow(windows, "hash long, row long, at int")


def _without(rows: DataFrame, length: int) -> DataFrame:
    """Take the words under the windows ``found`` out of ``rows`` (doc_id, text, found)."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found in zip(batch["text"], batch["found"], strict=True):
                all_words = words_of(text.as_py())
                cover = np.zeros(len(all_words) + 1, np.int64)
                if found.is_valid:
                    starts = found.values.to_numpy()
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, starts + length, -1)
                covered = np.cumsum(cover)[:-1] > 0
                counts.append(len(all_words))
                removed.append(int(covered.sum()))
                kept.append(b" ".join([all_words[i] for i in np.flatnonzero(~covered)]).decode())
            yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return rows.select("doc_id", "text", "found").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def _copies(texts: DataFrame) -> DataFrame:
    """For each id the texts (``same``) that other rows have too; one row of them counts as the ``first``."""
    keys = texts.select("id", "same")
    several = keys.groupBy("same").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1")
    return keys.join(several, "same").groupBy("id").agg(F.collect_set(F.struct(
        "same", (F.col("id") == F.col("least")).alias("first"))).alias("copies"))


def remove_repeats(documents: DataFrame, window: int = WINDOW,
                   result: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """Remove every word of ``documents`` (doc_id, text) that a repeated window covers.

    A window is ``window`` consecutive words of one document; it is repeated
    if the same words also start anywhere else in the corpus, the same
    document included. Windows are judged on the input, so no occurrence
    stays. Returns doc_id, n_words, n_removed and ``kept``: the other words
    joined by single spaces, or what ``result`` makes of them, such as a
    digest, which spares storing texts that lose nothing. A null text has no
    words. Rows that repeat a whole row make each other's passages repeated.
    """
    levels = lengths(window)
    if len(levels) < 2:
        raise ValueError(f"a window has more than {SHORTEST} words")
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("*", F.coalesce("doc_id", F.lit(-1)).alias("id"),
                         F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text")).alias("same"))
    # Rows that share an id share their finds here; the next level sorts them out.
    found = _repeated(stored(_first_level(texts, levels[0], levels[1]), "windows"), "id")
    marks = found.join(_copies(texts), "id", "full")

    split, whole = words(F.col("text")), F.regexp_replace(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), BLANK + "+", " ")
    mark = F.get(F.filter("copies", lambda c: c["same"] == F.col("same")), F.lit(0))
    copied = F.col("copy").isNotNull() & (F.col("n_words") >= window)
    searched = F.col("found").isNotNull() & F.coalesce(F.col("copy.first"), F.lit(True))
    settled = copied | F.col("found").isNull()
    rows = stored(texts.join(marks, "id", "left").withColumns({
        "copy": mark, "n_words": F.size(split).cast("long")}).select(
        "doc_id", "n_words", "found", settled.alias("settled"), F.when(searched | ~settled, F.col("text")).alias("text"),
        F.when(copied, F.col("n_words")).otherwise(0).alias("n_removed"),
        F.when(settled, result(F.when(copied, F.lit("")).otherwise(whole))).alias("kept"),
        F.monotonically_increasing_id().alias("row")), "passages")

    open_ = rows.where("text is not null").select("row", "doc_id", "settled", "text", "found")
    for before, length in zip(levels, levels[1:], strict=False):
        found = _repeated(_next_level(open_.where("found is not null"), length, before), "row")
        open_ = open_.drop("found").join(found, "row", "left")
    cut = _without(open_.where(~F.col("settled")), window)
    return rows.where("settled").select("doc_id", "n_words", "n_removed", "kept").union(
        cut.select("doc_id", "n_words", "n_removed", result(F.col("kept")).alias("kept")))
