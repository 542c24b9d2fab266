"""Find credentials in texts, by pattern and by how random a string is.

Three patterns give the plain finds. Besides, every long string without
blanks whose characters fit an encoding (hexadecimal, base 32, letters of one
case with digits, base 64) goes through a battery of tests for the narrowest
alphabet that it fits: is each character of the alphabet equally
frequent (chi-squared), does the string switch between the halves of the
alphabet as often as chance would (runs), and are neighbours independent
(serial correlation)? It has to pass all of them together, and its evenness
and mixture of letters and digits must be unlikely for written text of its
length. Among the strings of one
document that second probability is held to a false discovery rate, so short
strings, of which text makes even ones by accident, do not count.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.expressions import let, running_totals

ASSIGN = (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
          r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
LEAST_VALUE = 8

DIGITS, UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Narrowest first. Encoding: the strings it fits, its characters in order, and how much more
# than evenly written text uses them (size * sum of squared shares - 1).
ENCODINGS = {
    "hex": (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", DIGITS + "abcdef", 0.6),
    "upper_hex": (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", DIGITS + "ABCDEF", 0.6),
    "base32": (r"^(?=.*[2-7])(?=.*[A-Z])[2-7A-Z]+$", UPPER + "234567", 1.1),
    "lower_base32": (r"^(?=.*[2-7])(?=.*[a-z])[2-7a-z]+$", UPPER.lower() + "234567", 1.1),
    "upper": (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", DIGITS + UPPER, 1.4),
    "lower": (r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", DIGITS + UPPER.lower(), 1.4),
    "base64": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+$", UPPER + UPPER.lower() + DIGITS + "+/", 2.8),
}
RANDOM_ENOUGH = 0.001
FALSE_FINDS = 0.01

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start: bigint, kind_order: int, kind: string, end: bigint>>"
MASK = "[SECRET]"


def below(z: Column) -> Column:
    """The share of a normal distribution below ``z``, to three digits."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(-(1.5976 * z + 0.070566 * z * z * z)))


def _either_way(z: Column) -> Column:
    return F.greatest(2 * below(-F.abs(z)), F.lit(1e-12))


def _battery(string: Column, alphabet: str, written: float) -> Column:
    """(p_random, p_text) of one string: how well it passes as random, how easily text would be as even."""
    k = len(alphabet)
    half = f"[{alphabet[k // 2:].replace('+/', '+/_-')}]"
    letters = F.split(F.translate(string, "_-", "/+"), "")
    spread = 2 / (9 * (k - 1))

    def of_places(v: Column, n: Column) -> Column:
        mean = F.aggregate(v, F.lit(0.0), lambda s, x: s + x) / n
        squares = F.aggregate(v, F.lit(0.0), lambda s, x: s + (x - mean) * (x - mean))
        together = F.aggregate(F.transform(v, lambda x, i: (x - mean) * (F.coalesce(F.get(v, i + 1), mean) - mean)),
                               F.lit(0.0), lambda s, x: s + x)
        return F.when(squares > 0, together / squares * F.sqrt(n)).otherwise(F.lit(8.0))

    def of_evenness(chi: Column, n: Column) -> Column:
        high = F.length(F.regexp_replace(string, f"(?!{half}).", "")).cast("double")
        low = n - high
        runs = 1.0 + F.regexp_count(string, F.lit(f"(?<={half})(?!{half}).|(?<!{half})(?<!^){half}"))
        expected = 2 * high * low / n + 1
        varies = (expected - 1) * (expected - 2) / (n - 1)
        z_runs = F.when(varies > 0, (runs - expected) / F.sqrt(varies)).otherwise(F.lit(8.0))
        z_even = (F.pow(chi / (k - 1), F.lit(1 / 3)) - (1 - spread)) / spread ** 0.5
        places = F.transform(letters, lambda c: F.instr(F.lit(alphabet), c).cast("double"))
        z_serial = let(places, lambda v: of_places(v, n))
        # Fisher's sum of three tests, whose distribution has a closed form.
        x = -F.log(_either_way(z_even)) - F.log(_either_way(z_runs)) - F.log(_either_way(z_serial))
        p_random = let(x, lambda h: F.exp(-h) * (1 + h + h * h / 2))
        as_text = (k - 1) + (n - 1) * written
        p_text = below((chi - as_text) / F.sqrt(2 * (k - 1) + 4 * (n - 1) * written))
        # Words need more letters than hexadecimal has, and numbers hold few. In
        # names with digits, letters and digits seldom take turns. Both: a tenth at most.
        mixed = F.length(F.translate(string, DIGITS, "")) if k == 16 else F.regexp_count(
            string, F.lit("(?<=[0-9])[^0-9]|(?<=[^0-9])[0-9]"))
        p_text = p_text * below((0.1 * n - mixed) / F.sqrt(0.09 * n))
        return F.struct(p_random.alias("p_random"), p_text.alias("p_text"))

    n = F.length(string).cast("double")
    counts = F.transform(F.split(F.lit(alphabet), ""), lambda a: n - F.length(F.replace(
        F.translate(string, "_-", "/+"), a, F.lit(""))))
    chi = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c * c) * k / n - n
    return let(chi, lambda c: of_evenness(c, n))


def random_strings(strings: Column) -> Column:
    """For each string of an array, whether it looks like a generated secret."""
    def tested(string: Column) -> Column:
        result = F.lit(None).cast("struct<p_random: double, p_text: double>")
        for fits, alphabet, written in reversed(ENCODINGS.values()):
            result = F.when(string.rlike(fits), _battery(string, alphabet, written)).otherwise(result)
        return result

    def within_rate(tests: Column) -> Column:
        # Benjamini and Hochberg: the largest p that is still under its rank's share of the rate.
        tried = F.sort_array(F.transform(F.filter(tests, lambda t: t["p_random"] >= RANDOM_ENOUGH),
                                         lambda t: t["p_text"]))
        limit = let(tried, lambda ps: F.array_max(F.transform(ps, lambda p, i: F.when(
            p <= FALSE_FINDS * (i + 1) / F.size(ps), p).otherwise(F.lit(-1.0)))))
        return let(F.coalesce(limit, F.lit(-1.0)), lambda most: F.transform(tests, lambda t: F.coalesce(
            (t["p_random"] >= RANDOM_ENOUGH) & (t["p_text"] <= most), F.lit(False))))

    return let(F.transform(strings, tested), within_rate)


def _long_enough(matches: Column) -> Column:
    return F.transform(matches, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= LEAST_VALUE)


def _all(matches: Column) -> Column:
    return F.transform(matches, lambda m: F.lit(True))


# For each kind its pattern and which of the matches count.
RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "assign": (ASSIGN, _long_enough), "access": (ACCESS, _all), "hex": (HEX, _all), "random": (STRING, random_strings)}


def _spans(text: Column, kind: str) -> Column:
    """Where one kind of secret lies: matches and the text between them, added up."""
    pattern, counts = RULES[kind]

    def placed(matches: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern), F.lit(1), F.size(matches)), matches,
                             lambda between, m: (F.length(between) + F.length(m)).cast("long"))
        return let(running_totals(lengths), lambda before: let(lengths, lambda size: let(
            counts(matches), lambda good: F.filter(F.transform(matches, lambda m, i: F.when(F.get(good, i), F.struct(
                (F.get(before, i) + F.get(size, i) - F.length(m)).alias("start"),
                F.lit(KINDS.index(kind)).alias("kind_order"), F.lit(kind).alias("kind"),
                (F.get(before, i) + F.get(size, i)).alias("end")))), lambda s: s.isNotNull()))))

    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(
        F.array()).cast(SPANS)


def secret_spans(text: str | Column) -> Column:
    """All secrets of a text as (start, kind_order, kind, end) in code points, by start, then kind.

    Matches of one kind never overlap; different kinds may cover the same
    characters. A null or empty text has none. The whole text is searched.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return let(text, lambda t: F.sort_array(F.concat(*[_spans(t, kind) for kind in KINDS])))


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and ``spans`` of each row of ``documents`` (doc_id, text); repeated rows stay."""
    return documents.select(F.col("doc_id").cast("long"), secret_spans("text").alias("spans"))


def _masked(text: Column, kind: str) -> Column:
    pattern, counts = RULES[kind]

    def joined(matches: Column) -> Column:
        shown = let(counts(matches), lambda good: F.transform(
            matches, lambda m, i: F.when(F.get(good, i), F.lit(MASK)).otherwise(m)))
        return F.array_join(F.zip_with(F.split(text, pattern), shown, lambda between, m: F.concat(
            between, F.coalesce(m, F.lit("")))), "")

    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), joined)).otherwise(text)


def _let_masked(text: Column, kind: str) -> Column:
    return let(text, lambda t: _masked(t, kind))


def masked(text: str | Column) -> Column:
    """The text with every secret replaced by ``MASK``; null stays null."""
    text = F.col(text) if isinstance(text, str) else text
    for kind in KINDS:
        text = _let_masked(text, kind)
    return text
