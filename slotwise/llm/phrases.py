"""Phrases whose words stand together more often than apart.

The corpus becomes chunks of some hundred thousand words, each a row: which
word stands where. Joining a chunk with itself at adjacent positions gives its
phrases of two words, joining those gives the ones of three, and so on.

Which phrases are frequent in the whole corpus is found by hashes. A chunk
sends each different phrase once, as a few bytes, in blocks by ranges of the
hash, and gets a bit for each back, so that even the commonest phrase is
little data. There are more ranges the more chunks there are, so a task holds
as much of a large corpus as of a small one. Two phrases of one hash can only
keep each other longer; numbers come from the phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.words import mixed
from slotwise.sources.sinks import stored

LONGEST, LEAST, ABSORBED, TOP = 4, 30, 80, 2000
CHUNK = 500_000
NO_LANG = "und"

# Lower case for A-Z, and one mark for all characters that end a piece.
_LOWER = bytes(range(97, 123))
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\n\x0b\x0c\r", _LOWER + b"." * 10)
_RELATION = "at binary, phrases array<string>, n array<int>"
_KEY = 30           # bits of a hash that tell phrases of one range apart


class _Codes(dict):
    """Numbers a language's words in the order they are met; the mark between pieces is -1.

    Phrases carry their language before a line feed. The empty phrase comes
    first and stands for every word of the language.
    """

    def __init__(self, lang: str, entries: list[bytes]):
        super().__init__({b".": -1})
        self.prefix, self.entries = lang.encode() + b"\n", entries
        self.empty, self.words = self[b""], 0

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self.entries)
        self.entries.append(self.prefix + word)
        return code


def _packed(at: np.ndarray) -> bytes:
    """Codes with their first bytes together, then their second ones and so on, which compresses well."""
    return (at.astype("<i4") + 1).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(at: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(at.as_buffer(), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel() - 1


def _relation_row(at: np.ndarray, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    def one(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    return pa.record_batch([pa.array([_packed(at)], pa.binary()), one(phrases), one(pa.array(n, pa.int32()))],
                           names=["at", "phrases", "n"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of the relation of single words; -1 stands between pieces."""
    entries, codes, parts, size = [], {}, [], 0

    def chunk() -> pa.RecordBatch:
        at = np.concatenate(parts)
        n = np.bincount(at[at >= 0], minlength=len(entries))
        for of_lang in codes.values():
            n[of_lang.empty] = of_lang.words
        return _relation_row(at, pa.array(entries, pa.binary()).cast(pa.string()), n)

    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"], strict=True):
            found = (text.as_py() or "").encode().translate(_PLAIN).replace(b".", b" . ").split()
            lang = lang.as_py() or NO_LANG
            if lang not in codes:
                codes[lang] = _Codes(lang, entries)
            parts.append(np.fromiter(map(codes[lang].__getitem__, [*found, b"."]), np.int64, len(found) + 1))
            codes[lang].words += int((parts[-1] >= 0).sum())
            size += len(found)
            if size >= CHUNK:
                yield chunk()
                entries, codes, parts, size = [], {}, [], 0
    if size:
        yield chunk()


def _hashes(phrases: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, phrases.cast(pa.binary()).to_pylist()), np.uint64, len(phrases))


def adjacent_pairs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join an occurrence array with itself at neighbouring positions.

    Returns the two codes of every different pair, how often it occurs, and
    which pair starts at each position, -1 for none.
    """
    both = np.flatnonzero((at[:-1] >= 0) & (at[1:] >= 0))
    base = int(at.max(initial=0)) + 1
    pairs, index, n = np.unique(at[both].astype(np.int64) * base + at[both + 1], return_inverse=True, return_counts=True)
    starts = np.full(max(len(at) - 1, 0), -1, np.int64)
    starts[both] = index
    return pairs // base, pairs % base, n, starts


def _pair_hashes(left: np.ndarray, right: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes[left] * np.uint64(0x9E3779B97F4A7C15) + hashes[right])


def _phrases(batch: pa.RecordBatch, i: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length in words the different phrases of a chunk: hash, how often they occur, and which starts where."""
    at, hashes = _unpacked(batch["at"][i]), _hashes(batch["phrases"][i].values)
    yield hashes, batch["n"][i].values.to_numpy(), at
    for _ in range(1, longest):
        left, right, n, at = adjacent_pairs(at)
        hashes = _pair_hashes(left, right, hashes)
        del left, right
        yield hashes, n, at


def relation_of(documents: DataFrame) -> DataFrame:
    """The stored chunks of ``documents`` (text, lang): which word stands where."""
    return stored(documents.select("text", F.col("lang").cast("string")).mapInArrow(_words, _RELATION).withColumn(
        "chunk", F.monotonically_increasing_id()), "words")


def range_bits(relation: DataFrame) -> int:
    """Hashes are dealt to two to the power of this many ranges for each length, more the more chunks there are."""
    return max(3, (relation.count() // 8).bit_length())


def asked(relation: DataFrame, longest: int, least: int, bits: int) -> DataFrame:
    """The different phrases of every chunk in blocks by ``range`` of the hash: ``steps`` from hash to hash, and counts ``n``."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                for length, (hashes, n, _) in enumerate(_phrases(batch, i, longest)):
                    order = np.argsort(hashes)
                    keys, n = (hashes[order] >> np.uint64(64 - bits - _KEY)).astype(np.int64), np.minimum(n[order], least)
                    ends = np.searchsorted(keys, np.arange(1, (1 << bits) + 1) << _KEY)
                    used = np.flatnonzero(np.diff(ends, prepend=0))
                    blocks = list(zip(used, np.append(0, ends)[used], ends[used], strict=True))
                    yield pa.record_batch([
                        batch["chunk"].take(pa.array(np.full(len(used), i))), pa.array(used + (length << bits), pa.int32()),
                        pa.array([_packed(np.diff(keys[a:b], prepend=k << _KEY)) for k, a, b in blocks], pa.binary()),
                        pa.array([_packed(n[a:b]) for _, a, b in blocks], pa.binary())], names=["chunk", "range", "steps", "n"])

    return relation.mapInArrow(ask, "chunk long, range int, steps binary, n binary")


def _frequent(blocks: DataFrame, least: int) -> DataFrame:
    """For every chunk which of its phrases, by hash, occur at least ``least`` times in the corpus.

    Returns chunk and ``ranges``, an array with a bit for each phrase, by length and ascending hash.
    """
    def answer(blocks: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(steps), dtype=np.int32) for steps in blocks["steps"]]
        ends = np.cumsum([len(k) for k in keys])
        keys, n = np.concatenate(keys), np.concatenate([_unpacked(n) for n in blocks["n"]])
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        enough = np.add.reduceat(n[order], starts, dtype=np.int64) >= least
        stay = np.empty(len(keys), bool)
        stay[order] = np.repeat(enough, np.diff(starts, append=len(keys)))
        return pa.table([blocks["chunk"], blocks["range"], pa.array(
            [np.packbits(part).tobytes() for part in np.split(stay, ends[:-1])], pa.binary())], names=["chunk", "range", "stay"])

    return blocks.groupBy("range").applyInArrow(answer, "chunk long, range int, stay binary").groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("range", "stay"))).alias("ranges"))      # a bit for each phrase of the chunk


def _named(relation: DataFrame, longest: int, bits: int) -> DataFrame:
    """The phrases of each chunk that its ``ranges`` mark, in words, and how often the chunk holds them."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                entries, marks = batch["phrases"][i].values, iter(batch["ranges"][i].values.field("stay"))
                words = pc.replace_substring_regex(entries, r"(?s)^.*\n", "")
                for length, (hashes, n, starts) in enumerate(_phrases(batch, i, longest), 1):
                    sizes = np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64))
                    stay = [np.unpackbits(np.frombuffer(next(marks).as_buffer(), np.uint8), count=size) for size in sizes[sizes > 0]]
                    if not stay:
                        break
                    kept = np.sort(np.argsort(hashes)[np.concatenate(stay) > 0])
                    if length == 1:
                        phrases, at = entries.take(pa.array(kept)), starts
                    else:
                        places, one = np.flatnonzero(starts >= 0), np.empty(len(n), np.int64)
                        one[starts[places]] = places        # any place will do
                        phrases = pc.binary_join_element_wise(entries.take(pa.array(at[one[kept]])), *[
                            words.take(pa.array(at[one[kept] + k])) for k in range(1, length)], " ")
                    yield pa.record_batch([phrases, pa.array(n[kept], pa.int64())], names=["phrases", "n"])

    return relation.select("at", "phrases", "n", "ranges").mapInArrow(name, "phrases string, n long")


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """All phrases that occur at least ``least`` times in a language: lang, phrase, ``length`` in words and ``f``.

    The empty phrase of length 0 counts every word of a language.
    """
    relation = relation_of(documents)
    bits = range_bits(relation)
    frequent = _frequent(asked(relation, longest, least, bits), least)
    counts = _named(relation.join(frequent, "chunk"), longest, bits).groupBy("phrases").agg(
        F.sum("n").alias("f")).where(F.col("f") >= least)
    phrase = F.substring_index("phrases", "\n", -1)
    return stored(counts.select(
        F.expr("left(phrases, length(phrases) - length(substring_index(phrases, '\n', -1)) - 1)").alias("lang"),
        phrase.alias("phrase"), F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("length"), "f"), "phrase-counts")


def _part(phrase: str, start: Column, length: Column) -> Column:
    """``length`` words of a phrase after its first ``start`` ones."""
    return F.call_function("substring_index", F.call_function("substring_index", F.col(phrase), F.lit(" "), start + length),
                           F.lit(" "), -length)


def find_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, absorbed: int = ABSORBED,
                 top: int = TOP) -> DataFrame:
    """The ``top`` collocations of every language in ``documents`` (text, lang).

    Texts are lower-cased (A-Z only) and end a piece at ``.,;:!?`` and at line
    ends; phrases are two to ``longest`` words of one piece that occur
    at least ``least`` times. A phrase is cut in two where its parts bind
    least; its score is twice its count over the sum of the parts' counts, in
    millionths, rounded down. Phrases are left out if a longer one holds them
    and occurs at least ``absorbed`` per cent as often.

    Returns lang, ``rank``, phrase, its count ``a``, the counts ``l`` and ``r``
    of its parts, ``n`` words of the language, and ``score``. Ties rank by
    count, then by the phrase's bytes. A null text is empty, a null lang
    counts as ``und``. Repeated rows count each time. Other columns are
    ignored; an empty table gives no rows.
    """
    counts = frequent_phrases(documents, longest, least)
    totals = counts.where("length = 0").select("lang", F.col("f").alias("n"))
    candidates = counts.where("length > 1")
    cuts = candidates.select("lang", "phrase", "length", "f", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("(2000000BD * cast(f as decimal(19, 0))) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    scored = cuts.withColumn("first", _part("phrase", F.lit(0), F.col("cut"))).withColumn(
        "rest", _part("phrase", F.col("cut"), F.col("length") - F.col("cut"))).join(first, ["lang", "first"]).join(
        rest, ["lang", "rest"]).groupBy("lang", "phrase", "f").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))

    inner = candidates.where("length > 2").select("lang", "phrase", "length", "f", F.explode(
        F.sequence(F.lit(2), F.col("length") - 1)).alias("size")).select("*", F.explode(
            F.sequence(F.lit(0), F.col("length") - F.col("size"))).alias("start"))
    longer = inner.groupBy("lang", _part("phrase", F.col("start"), F.col("size")).alias("phrase")).agg(
        F.max("f").alias("within"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(
        f"within is null or 100BD * within < {int(absorbed)}BD * f")
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("f"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias(
        "a"), "at.l", "at.r", "n", "at.score")
