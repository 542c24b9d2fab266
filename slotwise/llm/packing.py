"""Pack tokenized documents into fixed-length training sequences, in order.

Sequences are windows over the documents laid end to end. Where to cut is
chosen by dynamic programming over the possible cut positions: document
ends (free), sentence ends (a small penalty) and, in long stretches without
either, positions at regular steps (a larger one). A window costs its
padding, its cut's penalty and a small fixed amount. For a window from i to
j the padding part is ``width - (j - i)``, so the best i is the one with the
least ``cost(i) + i`` among the last ``width`` tokens, which a monotone queue
yields in constant time. Windows whose length is a power of two need no
padding and are tried besides.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The rule by which byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SENTENCE_CUT, INNER_CUT, PER_SEQUENCE = 2.0, 16.0, 32.0
INNER_STEP = 32
BLOCK_TOKENS = 1 << 18

# The fast encoder's pattern matcher fails on longer runs of blanks.
LONG_BLANKS = 100_000

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long")


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_pair_encoder(path: str):
    """An encoder for a byte-level BPE tokenizer file (JSON) and texts without special strings.

    In such a vocabulary ids follow the order of merges, which is all that
    ``tiktoken`` needs to give the same ids several times faster.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    code = _byte_characters()
    ranks = {bytes(code[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def special_strings(path: str) -> dict[str, int]:
    """Strings that the tokenizer reads as one token wherever they stand, such as an end-of-text mark."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file).get("added_tokens", [])}


@lru_cache(maxsize=2)
def _library_encoder(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The ids of ``text``, with none added around it."""
    if any(special in text for special in special_strings(path)) or (
            len(text) > LONG_BLANKS and re.search(rf"\s{{{LONG_BLANKS}}}", text)):
        return _library_encoder(path).encode(text, add_special_tokens=False).ids
    return byte_pair_encoder(path).encode_ordinary(text)


@lru_cache(maxsize=2)
def sentence_ends(path: str) -> np.ndarray:
    """Whether a token of the vocabulary ends a sentence or a line."""
    encoder = byte_pair_encoder(path)
    special = special_strings(path).values()
    ends = np.zeros(max(encoder.max_token_value, *special, 0) + 1, bool)
    for i in set(range(encoder.max_token_value + 1)) - set(special):
        text = encoder.decode_bytes([i]).rstrip(b" ")
        ends[i] = text.endswith((b".", b"!", b"?", b"\n", b"\xe3\x80\x82"))
    return ends


def choose_cuts(points: Sequence[int], penalties: Sequence[float], width: int) -> list[int]:
    """The cheapest cut positions among ``points`` (ascending, the last one is the end).

    No two chosen neighbours, nor 0 and the first, lie more than ``width``
    apart; ``points`` must leave no gap wider than that.
    """
    where, cost, back = [0, *points], [0.0], [0]
    index = {0: 0}
    queue = deque([(0.0, 0, 0)])
    powers = [1 << k for k in range(width.bit_length()) if 1 << k <= width]
    for j, (at, penalty) in enumerate(zip(points, penalties, strict=True), 1):
        while queue[0][1] < at - width:
            queue.popleft()
        key, _, best_i = queue[0]
        best = key + width - at
        for power in powers:
            i = index.get(at - power)
            if i is not None and cost[i] < best:
                best, best_i = cost[i], i
        best += penalty + PER_SEQUENCE
        cost.append(best)
        back.append(best_i)
        index[at] = j
        key = best + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, at, j))
    cuts, j = [], len(points)
    while j:
        cuts.append(where[j])
        j = back[j]
    return cuts[::-1]


def cut_points(ids: np.ndarray, doc_ends: np.ndarray, path: str) -> tuple[list[int], list[float]]:
    """Possible cuts in a block of tokens, and what each costs."""
    total = len(ids)
    sentence = np.flatnonzero(sentence_ends(path)[ids]) + 1
    marks = np.union1d(sentence, doc_ends)
    edges = np.concatenate([[0], marks])
    gaps = np.diff(edges)
    inner = [np.arange(edges[i] + INNER_STEP, edges[i + 1], INNER_STEP) for i in np.flatnonzero(gaps > INNER_STEP)]
    points = np.union1d(marks, np.concatenate([*inner, [total]]).astype(np.int64))
    penalties = np.full(len(points), INNER_CUT)
    penalties[np.isin(points, sentence)] = SENTENCE_CUT
    penalties[np.isin(points, doc_ends)] = 0.0
    return points.tolist(), penalties.tolist()


def pack_documents(documents: DataFrame, tokenizer: str, width: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``width`` tokens.

    Returns one row per piece of a document: where it starts in the document
    and how long it is, its ids (little-endian unsigned 32-bit), the document's
    length in tokens with the closing ``end_id``, the sequence and the offset
    in it. Offsets run without gaps from 0. Documents keep their order within
    an input partition, and no rows are shuffled. A null or empty text is one
    ``end_id``; repeated rows are packed each; other columns are left out.

    ``tokenizer`` is the path of a byte-level BPE file on every worker.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        held, held_tokens = [], 0

        def packed(docs: list[tuple[int | None, np.ndarray]], first: int) -> tuple[pa.RecordBatch, int]:
            ids = np.concatenate([tokens for _, tokens in docs])
            ends = np.cumsum([len(tokens) for _, tokens in docs])
            starts = ends - [len(tokens) for _, tokens in docs]
            cuts = np.array(choose_cuts(*cut_points(ids, ends, tokenizer), width))
            bounds = np.union1d(np.concatenate([[0], cuts]), ends)
            left, right = bounds[:-1], bounds[1:]
            doc = np.searchsorted(ends, left, side="right")
            seq = np.searchsorted(cuts, left, side="right")
            seq_start = np.concatenate([[0], cuts])[seq]
            raw = ids.tobytes()
            return pa.record_batch([
                pa.array([docs[d][0] for d in doc], pa.int64()), pa.array(left - starts[doc]),
                pa.array(right - left), pa.array([raw[4 * a:4 * b] for a, b in zip(left, right, strict=True)], pa.binary()),
                pa.array((ends - starts)[doc]), pa.array(seq + first), pa.array(left - seq_start),
            ], names=[part.split()[0] for part in PIECES.split(", ")]), first + len(cuts)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                tokens = token_ids(text.as_py() or "", tokenizer)
                tokens.append(end_id)
                held.append((doc_id.as_py(), np.array(tokens, "<u4")))
                held_tokens += len(tokens)
                if held_tokens >= BLOCK_TOKENS:
                    out, sequence = packed(held, sequence)
                    held, held_tokens = [], 0
                    yield out
        if held:
            yield packed(held, sequence)[0]

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
