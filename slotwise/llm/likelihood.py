"""How likely each text is under a language model trained on the corpus.

All training texts are counted, word by word. The commonest words become
tokens of a recurrent model; the others share tokens by their frequency, and
within such a token a word's part follows from its count. The model is then
trained in rounds, each on another part of the training texts, until all were
read: every task goes through those it holds, starting from the same weights, and
the results are averaged. Finally each text is scored as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm import recurrent
from slotwise.sources.sinks import stored

VOCABULARY = 2048
CHUNK = 500_000         # tokens whose words are looked up together
ROUNDS = 4
BLOCK = 1 << 17         # tokens of whole texts that a task learns from at a time
SLICE = 4096            # weights that are averaged together

END = "\n"              # no word holds one
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_CHUNKS = "ids array<bigint>, training array<boolean>, ends array<int>, at binary, words array<string>, n array<bigint>"
_COUNTED = "chunk long, range int, c array<bigint>, top array<struct<word: string, c: bigint>>, tokens array<bigint>, types array<bigint>"
_ENCODED = ("doc_id long, training boolean, n_tokens long, n_known long, base_score double, shared_score double, "
            "tokens binary")


def _codes() -> dict[bytes, int]:
    """Numbers words as they are looked up."""
    return defaultdict(count().__next__)


def _one(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole texts in chunks: the code of each token, and how often training texts hold each word."""
    def chunk() -> pa.RecordBatch:
        lengths = [len(p) for p in parts]
        at = np.concatenate(parts)
        n = np.bincount(at[np.repeat(training, lengths)], minlength=len(codes))
        return pa.record_batch([_one(pa.array(ids, pa.int64())), _one(pa.array(training, pa.bool_())), _one(pa.array(
            np.cumsum(lengths), pa.int32())), pa.array([at.astype("<i4").tobytes()], pa.binary()), _one(pa.array(
                list(codes), pa.binary()).cast(pa.string())), _one(pa.array(n, pa.int64()))],
            names=["ids", "training", "ends", "at", "words", "n"])

    codes, ids, training, parts, size = _codes(), [], [], [], 0
    for batch in batches:
        for doc_id, text, learnt in zip(batch["doc_id"], batch["text"], batch["training"], strict=True):
            words = (text.as_py() or "").encode().translate(_LOWER).split()
            parts.append(np.fromiter(map(codes.__getitem__, [*words, END.encode()]), np.int32, len(words) + 1))
            ids.append(doc_id.as_py())
            training.append(learnt.as_py())
            size += len(parts[-1])
            if size >= CHUNK:
                yield chunk()
                codes, ids, training, parts, size = _codes(), [], [], [], 0
    if parts:
        yield chunk()


def _bytes(words: pa.Array) -> list[bytes]:
    """The words as Python objects, many times faster than ``to_pylist`` makes them."""
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def _by_range(words: list[bytes], ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``words`` by the range of their hash, and where in it each range starts."""
    of = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(ranges)
    order = np.argsort(of, kind="stable")
    return order, np.flatnonzero(np.diff(of[order].astype(np.int64), prepend=-1))


def counted(chunks: DataFrame, size: int) -> DataFrame:
    """The corpus-wide count ``c`` of every word of every chunk, in blocks by ``range`` of the word's hash.

    One block of each range also names its ``size`` commonest words and the end
    of a text, and has the ``tokens`` and ``types`` of each octave of counts.
    There are more ranges the more chunks there are, so that a task holds no
    more words of a larger corpus.
    """
    ranges = max(8, chunks.count() // 2)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words, n = _bytes(batch["words"][i].values), batch["n"][i].values
                order, starts = _by_range(words, ranges)
                ends = np.append(starts[1:], len(order))
                yield pa.record_batch([
                    batch["chunk"].take(pa.array(np.full(len(starts), i))),
                    pa.array([xxhash.xxh3_64_intdigest(words[order[a]]) % ranges for a in starts], pa.int32()),
                    pa.array([b" ".join([words[j] for j in order[a:b]]) for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), n.take(pa.array(order)))],
                    names=["chunk", "range", "words", "n"])

    def answer(blocks: pa.Table) -> pa.Table:
        words = pa.array(b" ".join(blocks["words"].to_pylist()).split(b" "), pa.binary()).dictionary_encode()
        index, c = words.indices.to_numpy(), np.zeros(len(words.dictionary), np.int64)
        np.add.at(c, index, pc.list_flatten(blocks["n"]).to_numpy())
        ends = np.cumsum(pc.list_value_length(blocks["n"]).to_numpy())
        learnt = pa.table([words.dictionary, pa.array(c)], names=["word", "c"]).filter(pa.array(c > 0))
        common = learnt.sort_by([("c", "descending"), ("word", "ascending")]).slice(0, size).to_pylist()
        common += [row for row in learnt.filter(pc.equal(learnt["word"], END.encode())).to_pylist() if row not in common]
        octave, n = _octave(c[c > 0]), c[c > 0]
        tokens, types = np.zeros(64, np.int64), np.bincount(octave, minlength=64)
        np.add.at(tokens, octave, n)
        others = [None] * (len(blocks) - 1)
        named = [{"word": row["word"].decode(), "c": row["c"]} for row in common]
        return pa.table([
            blocks["chunk"], blocks["range"], pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(c[index])),
            pa.array([named, *others], pa.list_(pa.struct([("word", pa.string()), ("c", pa.int64())]))),
            pa.array([tokens, *others], pa.list_(pa.int64())), pa.array([types, *others], pa.list_(pa.int64()))],
            names=["chunk", "range", "c", "top", "tokens", "types"])

    return stored(chunks.select("chunk", "words", "n").mapInArrow(ask, "chunk long, range int, words binary, n array<bigint>").groupBy(
        "range").applyInArrow(answer, _COUNTED), "word-counts").withColumn("ranges", F.lit(ranges))


def _octave(c: np.ndarray) -> np.ndarray:
    """Words outside the vocabulary share a token with those of about their count, 0 for counts up to 1."""
    return np.where(c > 1, np.frexp(np.maximum(c, 1).astype(np.float64))[1] - 1, 0)


class _Frequencies:
    """What the driver knows of the corpus: totals, the vocabulary, and a total for each octave of counts."""

    def __init__(self, counted: DataFrame, size: int):
        words = counted.select(F.inline("top"))
        octaves = counted.select(F.posexplode(F.arrays_zip("tokens", "types")).alias("octave", "e")).groupBy("octave").agg(
            F.sum("e.tokens").alias("n"), F.sum("e.types").alias("words")).collect()
        top = words.where(F.col("word") != END).orderBy(F.desc("c"), "word").limit(size - 1).select("word", "c").collect()
        end = words.where(F.col("word") == END).select("word", "c").collect()
        common = [(END, end[0].c if end else 0), *top]
        self.tokens, self.types = sum(r.n for r in octaves), sum(r.words for r in octaves)
        self.vocabulary = pa.array([word.encode() for word, _ in common], pa.binary())
        self.rare, self.rare_words = np.zeros(64), np.zeros(64)
        for row in octaves:
            self.rare[row.octave], self.rare_words[row.octave] = row.n, row.words
        counts = np.array([c for _, c in common], np.int64)
        np.subtract.at(self.rare, _octave(counts), counts)
        np.subtract.at(self.rare_words, _octave(counts), counts > 0)
        # Octaves beyond the last one with words need no token.
        self.counts = np.append(counts, self.rare[:np.flatnonzero(self.rare_words).max(initial=0) + 1])

    def shares(self, c: np.ndarray) -> np.ndarray:
        """log10 of the part that a word with count ``c`` has in its octave.

        As many new words are expected as were seen once, each as likely as those.
        """
        octave = _octave(c)
        once = np.log10(2 * self.rare_words[0] + 1)
        return np.where(octave == 0, -once, np.log10(np.maximum(c, 1)) - np.log10(np.maximum(self.rare[octave], 1)))


def _encoded(chunks: DataFrame, known: _Frequencies) -> DataFrame:
    """One row for each text, from ``chunks`` with the corpus-wide ``counts`` of their words by range."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words = batch["words"][i].values
                order, _ = _by_range(_bytes(words), batch["ranges"][i].as_py())
                c = np.empty(len(words), np.int64)
                c[order] = batch["counts"][i].values.field("c").flatten().to_numpy()
                own = pc.index_in(words.cast(pa.binary()), known.vocabulary).fill_null(-1).to_numpy()
                token = np.where(own >= 0, own, len(known.vocabulary) + _octave(c)).astype("<u2")
                at, ends = np.frombuffer(batch["at"][i].as_buffer(), "<i4"), batch["ends"][i].values.to_numpy()
                starts = np.append(0, ends[:-1])

                def by_text(values: np.ndarray, at: np.ndarray = at, starts: np.ndarray = starts) -> np.ndarray:
                    return np.add.reduceat(values[at], starts)

                base = np.log10((c + 1.0) / (known.tokens + known.types + 1))
                shared = np.where(own >= 0, 0, known.shares(c))
                tokens = token[at]
                yield pa.record_batch([
                    batch["ids"][i].values, batch["training"][i].values, pa.array(ends - starts, pa.int64()), pa.array(
                        by_text((c > 0).astype(np.int64))), pa.array(by_text(base)), pa.array(by_text(shared)), pa.array(
                        [tokens[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    names=["doc_id", "training", "n_tokens", "n_known", "base_score", "shared_score", "tokens"])

    return chunks.mapInArrow(encode, _ENCODED)


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(tokens.as_buffer(), "<u2").astype(np.int64) for tokens in batch["tokens"]]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of all texts, some whole texts at a time."""
    held, size = [], 0
    for batch in batches:
        for text in _texts(batch):
            held.append(text)
            size += len(text)
            if size >= BLOCK:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _trained(texts: DataFrame, model: dict[str, np.ndarray], words: int) -> dict[str, np.ndarray]:
    """``model`` after each task went on along all ``texts`` that it holds, averaged over the tasks."""
    spark = texts.sparkSession
    shared, shapes = spark.sparkContext.broadcast(model), {name: value.shape for name, value in model.items()}

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, seen = recurrent.train(shared.value, _blocks(batches), words)
        if seen:
            flat = np.concatenate([found[name].ravel() for name in shapes])
            for i in range(0, len(flat), SLICE):
                yield pa.record_batch([pa.array([i]), pa.array([float(seen)]), pa.array([flat[i:i + SLICE].tobytes()])],
                                      names=["slice", "weight", "part"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for i, weight, part in zip(batch["slice"].to_pylist(), batch["weight"].to_pylist(), batch["part"], strict=True):
                value = np.frombuffer(part.as_buffer(), np.float32) * weight
                sums[i] = (sums[i][0] + weight, sums[i][1] + value) if i in sums else (weight, value)
        for i, (weight, value) in sums.items():
            yield pa.record_batch([pa.array([i]), pa.array([(value / weight).astype(np.float32).tobytes()])], names=["slice", "part"])

    parts = texts.select("tokens").mapInArrow(go_on, "slice long, weight double, part binary").repartition(
        F.col("slice")).mapInArrow(add_up, "slice long, part binary").collect()      # one model in all
    if not parts:
        return model
    flat = np.frombuffer(b"".join(bytes(p.part) for p in sorted(parts, key=lambda p: p.slice)), np.float32)
    ends = np.cumsum([value.size for value in model.values()])[:-1]
    return {name: part.reshape(shapes[name]) for name, part in zip(shapes, np.split(flat, ends), strict=True)}


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """The probability of each text of ``documents`` (doc_id, text), learning from those where ``training`` holds.

    Words are what stands between blanks, lower-cased (A-Z only), and the end
    of a text is a token too. Returns doc_id, ``training``, n_tokens, n_known
    (tokens that training texts hold), ``train_tokens`` in all, ``base_score``
    and ``score``, the log10 probability of the whole text by word frequency
    alone and by the recurrent model. Both take all words that no training
    text holds for equally likely.

    Null and empty texts are a single end; a null ``training`` is false.
    Repeated rows count each time, ids may be null or repeated, and other
    columns are ignored. Without training texts all words are new ones. An
    empty table gives no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    chunks = stored(rows.mapInArrow(_chunks, _CHUNKS).withColumn("chunk", F.monotonically_increasing_id()), "token-chunks")
    counts = counted(chunks, VOCABULARY)
    known = _Frequencies(counts, VOCABULARY)
    of_chunk = counts.groupBy("chunk", "ranges").agg(F.array_sort(F.collect_list(F.struct("range", "c"))).alias("counts"))
    encoded = stored(_encoded(chunks.drop("n").join(of_chunk, "chunk"), known), "encoded-texts")

    words = len(known.vocabulary)
    model = recurrent.new_model(known.counts, words)
    for turn in range(ROUNDS):
        share = F.pmod(F.xxhash64("tokens"), F.lit(ROUNDS)) == turn
        model = _trained(encoded.where(F.col("training") & share), model, words)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = recurrent.score(shared.value, _texts(batch), words) / np.log(10)
            columns = [batch[name] for name in ("doc_id", "training", "n_tokens", "n_known", "base_score")]
            yield pa.record_batch([*columns, pa.array(found + batch["shared_score"].to_numpy())], names=[
                "doc_id", "training", "n_tokens", "n_known", "base_score", "score"])

    return encoded.mapInArrow(score, "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"
                              ).withColumn("train_tokens", F.lit(int(known.tokens)).cast("long"))
