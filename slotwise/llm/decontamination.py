"""Find benchmark items in documents, small edits included.

An item that occurs with at most k edits has, cut into k + 1 pieces, at least
one piece that occurs unchanged. So all pieces are searched at once with an
Aho-Corasick automaton, and around each hit the edit distance is computed
with Myers' bit-parallel algorithm. Texts are compared in lower case with
runs of blanks as one space.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.sources.sinks import stored

ERROR_SHARE = 0.08
BLOCK_CHARS = 8_000_000

LEAKS = "doc_id long, version long, item_id long, distance int, start int, end int"
_LEAK_NAMES = ["doc_id", "version", "item_id", "distance", "start", "end"]
_LEAK_TYPES = [pa.int64()] * 3 + [pa.int32()] * 3


def comparable(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def nearest_end(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """Where ``text`` comes closest to ``pattern``: (distance, end of the match), or None beyond ``most``."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance, best = full, 0, len(pattern), None
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        plus, minus = down | (full & ~(across | up)), up & across
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = minus | (full & ~(vertical | plus)), plus & vertical
        if distance <= most and (best is None or distance < best[0]):
            best = (distance, end)
            if not distance:
                break
    return best


class ItemFinder:
    """Searches texts for a block of (item_id, text) items."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        import ahocorasick

        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self.items = []
        for item_id, text in items:
            errors = int(len(text) * error_share)
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces[text[a:b]].append((len(self.items), b))
            self.items.append((item_id, text, errors))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, original: str | None) -> list[dict]:
        """The closest occurrence of every item found, with its words' place in the original text."""
        text = comparable(original)
        tried: dict[int, list[int]] = defaultdict(list)
        best: dict[int, tuple[int, int, int]] = {}
        for last, places in self.automaton.iter(text):
            for n, piece_end in places:
                _, item, errors = self.items[n]
                at = last + 1 - piece_end
                if best.get(n, (1,))[0] == 0 or any(abs(at - x) <= errors for x in tried[n][-4:]):
                    continue
                tried[n].append(at)
                low = max(0, at - 2 * errors)
                found = nearest_end(item, text[low:at + len(item) + 2 * errors], errors)
                if found and (n not in best or found[0] < best[n][0]):
                    end = low + found[1]
                    back = nearest_end(item[::-1], text[max(0, end - len(item) - errors):end][::-1], found[0])
                    best[n] = (found[0], end - (back[1] if back else len(item)), end)
        if not best:
            return []
        spans = [m.span() for m in re.finditer(r"\S+", original)]
        starts, at = [], 0
        for a, b in spans:
            starts.append(at)
            at += len(original[a:b].lower()) + 1
        return [{"item_id": self.items[n][0], "distance": distance,
                 "start": spans[bisect_right(starts, start) - 1][0], "end": spans[bisect_right(starts, end - 1) - 1][1]}
                for n, (distance, start, end) in sorted(best.items())]


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of at most about ``block_chars`` characters, one after the other."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        text = comparable(row.text)
        if not text:
            continue
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, text))
        size += len(text)
    if block:
        yield block


def _search_for(block: list[tuple[int, str]], error_share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(block, error_share)
        for batch in batches:
            found = [(doc_id, version, *leak.values()) for doc_id, version, text in zip(
                batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["text"], strict=True)
                for leak in finder.find(text.as_py())]
            if found:
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                    zip(*found, strict=True), _LEAK_TYPES, strict=True)], names=_LEAK_NAMES)

    return search


def _leaks(documents: DataFrame, benchmark: DataFrame, error_share: float, block_chars: int) -> DataFrame:
    """``LEAKS`` of all ``documents``; ``version`` is a hash of the text.

    Each block of the benchmark is searched in a pass of its own, whose leaks
    are stored, so that neither the driver nor a task holds more than one.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    found = documents.sparkSession.createDataFrame([], LEAKS)
    for block in item_blocks(benchmark, block_chars):
        found = found.union(stored(rows.mapInArrow(_search_for(block, error_share), LEAKS), "leaks"))
    return found


def find_leaks(documents: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row for each benchmark item in each of ``documents`` (doc_id, text), at its closest occurrence.

    An item of n characters may differ in up to ``error_share * n`` edits. The
    whole text is searched. A null or empty text holds none, and an empty
    table of documents or benchmark items gives no rows. Items with equal texts
    are all reported, and repeated documents each. Other columns are not read.
    """
    return _leaks(documents, benchmark, error_share, block_chars).drop("version")


def without_leaks(documents: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``documents`` without those that hold a benchmark item; columns and repeated rows stay."""
    leaky = _leaks(documents, benchmark, error_share, block_chars).select("version").distinct()
    return documents.join(leaky, F.xxhash64(documents["text"]) == leaky["version"], "left_anti")
