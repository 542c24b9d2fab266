"""Drop poor documents by rules whose limits follow the corpus.

Two fixed rules reject texts that are too short or mostly repetition. All
other limits are adaptive: quantile sketches of each measure are kept per
language and source, and a document fails if it lies far from the median of
its group. How far is told by the quartile nearer to the median, which
poor texts do not move while they are fewer than half. Sketches merge: the
fewer texts a source has, the more its limits follow its language, and those
of a rare language the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.joins import checked_broadcast
from slotwise.llm.expressions import let, words
from slotwise.sources.sinks import stored

LEAST_WORDS = 50
MOST_REPEATED = 50          # per cent of the words
WINDOW = 3

# Measures with adaptive limits, and the distance from the median that is
# always allowed, so that a group of equal values does not reject every other.
MEASURES = {"symbol_share": 0.02, "capital_share": 0.1, "word_length": 1.0, "dup_line_share": 0.02, "repeat_share": 0.15}
SPREADS = 12.0
# Most texts repeat nothing, so quartiles tell little: twice the distance of the corpus' last hundredth is allowed too.
TAILED = {"repeat_share": 2.0}
# A group of so many texts counts as much as the larger group around it.
EVEN_SIZE = 200
SKETCH_SIZE = 400

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more in the array."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(places: Column) -> Column:
        return F.aggregate(F.transform(places, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda s, x: s + x)

    def repeats(windows: Column) -> Column:
        return F.sort_array(F.transform(F.filter(windows, lambda w, i: (
            F.coalesce(F.get(windows, i - 1)["h"] == w["h"], F.lit(False))
            | F.coalesce(F.get(windows, i + 1)["h"] == w["h"], F.lit(False)))), lambda w: w["at"]))

    def counted(found: Column) -> Column:
        by_hash = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            let(let(by_hash, repeats), covered))

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(let(hashes, counted))


def measured(text: str | Column) -> Column:
    """What the rules look at in a text, as a struct of longs; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals")))


def _shares(m: Column) -> dict[str, Column]:
    has = m["n_words"] > 0
    per = lambda part, whole: F.when(has, m[part] / m[whole])
    return {"symbol_share": per("n_symbols", "word_chars"), "capital_share": per("n_capitals", "word_chars"),
            "word_length": per("word_chars", "n_words"), "dup_line_share": per("n_dup_lines", "n_words"),
            "repeat_share": per("n_repeat_words", "n_words")}


def base_failed(m: Column) -> Column:
    """The fixed rules: too few words, or more than half of them in repeated windows."""
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"])


def adaptive_limits(rows: DataFrame) -> DataFrame:
    """The least and most allowed value of each measure for every (lang, source) of ``rows`` (lang, source, m).

    Only texts that pass the fixed rules shape the limits.
    """
    shares = rows.where(~base_failed(F.col("m"))).select("lang", "source", *[
        c.alias(name) for name, c in _shares(F.col("m")).items()])
    own = stored(shares.groupBy("lang", "source").agg(F.count("*").alias("n"), *[
        F.kll_sketch_agg_double(name, SKETCH_SIZE).alias(name) for name in MEASURES]), "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in MEASURES]]

    def usual(level: str) -> Column:
        """Per measure the median, the distance of the nearer quartile and that of the last hundredth."""
        found = []
        for name in MEASURES:
            low, middle, high, last = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.5, 0.75, 0.99))
            found.append(F.struct(middle.alias("median"), F.least(middle - low, high - middle).alias("spread"),
                                  (last - middle).alias("tail")).alias(name))
        return F.struct((F.col("n") / (F.col("n") + EVEN_SIZE)).alias("weight"), *found).alias(level)

    by_lang = own.groupBy("lang").agg(*merged).select("lang", usual("of_lang"))
    overall = own.agg(*merged).select(usual("of_all"))
    levels = (own.select("lang", "source", usual("own")).alias("o")
              .join(by_lang.alias("l"), F.col("o.lang").eqNullSafe(F.col("l.lang"))).drop(F.col("l.lang"))
              .join(F.broadcast(overall)))     # one row

    def blended(name: str, part: str) -> Column:
        value = F.col(f"of_all.{name}.{part}")
        for level in ("of_lang", "own"):
            value = value + F.col(f"{level}.weight") * (F.col(f"{level}.{name}.{part}") - value)
        return value

    limits = []
    for name, slack in MEASURES.items():
        reach = SPREADS * blended(name, "spread") + slack + TAILED.get(name, 0.0) * F.col(f"of_all.{name}.tail")
        least = blended(name, "median") - reach if name == "word_length" else F.lit(0.0)     # no share is too small
        limits.append(F.struct(least.alias("least"),
                               (blended(name, "median") + reach).alias("most")).alias(name))
    return levels.select("lang", "source", F.struct(*limits).alias("limits"))


def judged(rows: DataFrame) -> DataFrame:
    """Add ``kept`` to ``rows`` (lang, source, m and others): the fixed rules, then the adaptive limits."""
    limits = checked_broadcast(stored(adaptive_limits(rows), "quality-limits").alias("l"))
    inside = reduce(lambda a, b: a & b, [
        F.coalesce(value.between(F.col("l.limits")[name]["least"], F.col("l.limits")[name]["most"]), F.lit(True))
        for name, value in _shares(F.col("r.m")).items()])
    same = F.col("r.lang").eqNullSafe(F.col("l.lang")) & F.col("r.source").eqNullSafe(F.col("l.source"))
    return rows.alias("r").join(limits, same, "left").select("r.*", (~base_failed(F.col("r.m")) & inside).alias("kept"))


def score_quality(documents: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``documents`` (doc_id, text, lang, source), whole texts.

    A null text has no words and fails. Null languages and sources form
    groups of their own. Repeated rows stay, other columns are left out. An
    empty table gives none. A text right at a limit may change sides between
    runs, because the sketches draw at random.
    """
    rows = stored(documents.select(F.col("doc_id").cast("long"), "lang", "source", measured("text").alias("m")),
                  "quality-measures")
    return judged(rows).select("doc_id", *[F.col("m")[c].alias(c) for c in COUNTS],
                               base_failed(F.col("m")).alias("base_failed"), "kept")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns."""
    rows = stored(documents.select("lang", "source", F.struct("*").alias("row"), measured("text").alias("m")),
                  "quality-documents")
    return judged(rows).where("kept").select("row.*")
