"""Secrets in documents: known forms, and strings that look random.

Three known forms are found by pattern.  Beyond them, long unbroken strings
of an inferred encoding (hexadecimal, base32 or base64) go through a battery
of randomness tests: chi-squared uniformity over the encoding's alphabet, a
runs test and a lag-one serial correlation.  The squared deviates add up to
one score, small for random strings.

How small a score must be is decided against running prose of about the same
length: pieces of the documents' own text and of a few built-in sentences, so
that a single document has a reference too.  The logarithms of their scores
give every string a p-value, the chance that prose scores as low.  Strings
are reported by the Benjamini-Hochberg rule, which keeps the expected share
of false ones under ``FALSE_SHARE``; one clearly random string passes alone.

Everything is column expressions: one pass over the texts yields the spans
and scores, and only one limit per length band returns to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from math import log
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import read_documents, text_or_empty
from ordermart.session import ensure_checkpoint_dir

#: Known forms, in the order in which spans at one place are listed: the
#: pattern, the group whose length counts, and its least length.
KNOWN_FORMS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CODED = r"[A-Za-z0-9+/_-]{20,}"
#: Alphabets by encoding, and the half of each whose runs are counted.
ENCODINGS = {
    "hex": ("0123456789ABCDEF", "0-9"),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "A-M"),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "a-z"),
}
#: Largest expected share of ordinary prose among the strings reported.
FALSE_SHARE = 0.05
#: The 0.999 quantile of the score of truly random strings (chi-squared, 3 degrees).
LARGEST_SCORE = 16.27
SCORE_STEPS_PER_UNIT = 4
#: Bounds the step number of very long strings.
MOST_STEPS = 1_000_000_000
#: Ordinary sentences that serve as reference beside the documents' own prose.
SENTENCES = (
    "The ferry leaves at nine and reaches the island before noon. Most visitors walk from the harbour to the old "
    "mill, where bread is still baked on Fridays. In 1987 the road was widened, but Mr Hill kept his garden. "
    "Am Abend sitzen die Nachbarn vor dem Haus und reden \u00fcber das Wetter. Der Zug nach Bremen hat wieder Versp\u00e4tung. "
    "Los domingos la familia come en la terraza y los ni\u00f1os juegan junto al r\u00edo. "
    "Le march\u00e9 ouvre \u00e0 sept heures, et Marie y ach\u00e8te toujours des pommes."
)
#: Pieces of them for each length band, and the longest piece; longer prose only scores higher.
PIECES, LONGEST_PIECE = 64, 4096
SPANS = "array<struct<start:int,end:int,body:string>>"
#: Matches that are gathered at a time.
RUN = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Successive matches as ``(start, end, body)``; code points, end exclusive."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("body"),
    )
    nothing = F.array().cast(SPANS)

    def add(done, piece):
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["body"].alias("body"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def locate(pieces):
        # Every step copies the spans so far, so they are gathered in runs of bounded length.
        def add_run(done, first):
            run = F.aggregate(
                F.slice(pieces, first, RUN), F.struct(done["at"].alias("at"), nothing.alias("spans")), add
            )
            return _once(
                run, lambda r: F.struct(r["at"].alias("at"), F.concat(done["runs"], F.array(r["spans"])).alias("runs"))
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.size(pieces), F.lit(RUN)),
            F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("runs")),
            add_run,
            lambda done: F.flatten(done["runs"]),
        )

    # The last gap has no match behind it.
    spans = _once(F.slice(pieces, 1, F.size(pieces) - 1), locate)
    return F.when(text.rlike(pattern), spans).otherwise(nothing)


def _overlaps(span: Column, spans: str) -> Column:
    """Whether ``span`` overlaps one of the column ``spans``, which are in order and apart from each other."""
    # Binary search for the last one that starts before the span's end.
    last = F.aggregate(
        F.array(*[F.lit(2**i) for i in reversed(range(30))]),
        F.lit(0),
        lambda at, step: F.when(
            F.get(spans, at + step - 1)["start"] < span["end"], at + step
        ).otherwise(at),
    )
    return F.coalesce(F.get(spans, last - 1)["end"] > span["start"], F.lit(False))


def _known(text: Column, kind: str) -> Column:
    pattern, group, least = KNOWN_FORMS[kind]
    found = F.filter(_matches(text, pattern, group), lambda m: F.length(m["body"]) >= least)
    rank = list(KNOWN_FORMS).index(kind)
    return F.transform(
        found, lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind).alias("kind"))
    )


def _deviates(token: Column, alphabet: str, half: str) -> Column:
    """Sum of the squared deviates of the three tests; about chi-squared with 3 degrees if random."""
    n = F.length(token).cast("double")
    letters = F.array(*map(F.lit, alphabet))
    squares = F.aggregate(
        letters, F.lit(0.0), lambda sum_, c: sum_ + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0))
    )
    free = float(len(alphabet) - 1)
    chi = F.greatest(squares * len(alphabet) / n - n, F.lit(0.0))
    # Wilson-Hilferty: the cube root of a chi-squared value is nearly normal.
    uniform = (F.cbrt(chi / free) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5

    inside = F.length(F.regexp_replace(token, f"[^{half}]", "")).cast("double")
    outside = n - inside
    runs = F.length(F.regexp_replace(F.regexp_replace(token, f"[{half}]+", "!"), f"[^{half}!]+", "#"))
    mean = 2 * inside * outside / n + 1
    spread = (mean - 1) * (mean - 2) / (n - 1)
    # All characters in one half leave nothing to run-test; such a string is not random.
    alternating = F.when(spread > 0, (runs - mean) / F.sqrt(spread)).otherwise(F.sqrt(n))

    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double"))
    codes = F.filter(codes, lambda c: c > 0)
    size = F.size(codes)
    sums = F.aggregate(
        codes,
        F.struct(*[F.lit(0.0).alias(x) for x in ("last", "lagged", "sum", "squares")], F.lit(0).alias("n")),
        lambda s, c: F.struct(
            c.alias("last"),
            F.when(s["n"] > 0, s["lagged"] + s["last"] * c).otherwise(0.0).alias("lagged"),
            (s["sum"] + c).alias("sum"),
            (s["squares"] + c * c).alias("squares"),
            (s["n"] + 1).alias("n"),
        ),
        lambda s: F.when(
            s["squares"] * s["n"] > s["sum"] * s["sum"],
            (s["lagged"] / (s["n"] - 1) - F.pow(s["sum"] / s["n"], F.lit(2.0)))
            / (s["squares"] / s["n"] - F.pow(s["sum"] / s["n"], F.lit(2.0))),
        ).otherwise(1.0),
    )
    serial = sums * F.sqrt(size.cast("double"))
    return F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2.0)) + alternating * alternating + serial * serial


def _score(token: Column) -> Column:
    """The score in steps under the encoding that the characters allow."""
    # The URL-safe form of base64 writes other signs for the last two letters.
    standard = F.translate(token, "-_", "+/")
    by_encoding = {name: _deviates(standard, *ENCODINGS[name]) for name in ENCODINGS}
    score = (
        F.when(token.rlike("^[0-9A-F]+$"), by_encoding["hex"])
        .when(token.rlike("^[A-Z2-7]+$"), by_encoding["base32"])
        .otherwise(by_encoding["base64"])
    )
    return F.floor(F.least(score * SCORE_STEPS_PER_UNIT, F.lit(float(MOST_STEPS)))).cast("int")


def _sentence_pieces(band: int) -> list[tuple[int, str]]:
    """Pieces of the built-in sentences with lengths of the band."""
    letters = re.sub("[^A-Za-z0-9]+", "", SENTENCES)
    lengths = [min(LONGEST_PIECE, max(20, 2**band + i * 2**band // PIECES)) for i in range(PIECES)]
    starts = [i * len(letters) // PIECES for i in range(PIECES)]
    return [(band, (letters * (2 + n // len(letters)))[at : at + n]) for at, n in zip(starts, lengths)]


def _limits(found: DataFrame, false_share: float) -> dict[int, int]:
    """Highest score, in steps, that counts as random in each length band."""
    largest = int(LARGEST_SCORE * SCORE_STEPS_PER_UNIT)
    strings = (
        found.select(F.explode("strings").alias("x"))
        .groupBy("x.band", F.least("x.score", F.lit(largest + 1)).alias("score"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    if not strings:
        return {}
    pieces = [piece for band in {r["band"] for r in strings} for piece in _sentence_pieces(band)]
    built_in = found.sparkSession.createDataFrame(pieces, "band int, piece string")
    reference = (
        found.select(F.explode("prose").alias("x"))
        .select("x.band", "x.score")
        .unionByName(built_in.select("band", _score(F.col("piece")).alias("score")))
        .groupBy("band")
        .agg(F.avg(F.log(F.col("score") + 1.0)).alias("mean"), F.stddev(F.log(F.col("score") + 1.0)).alias("spread"))
    )
    prose = {r["band"]: NormalDist(r["mean"], max(r["spread"], 1e-6)) for r in reference.collect()}
    # Benjamini-Hochberg over all strings; those of one band and score share a p-value.
    total, passed, limits, waiting = sum(r["n"] for r in strings), 0, {}, {}
    low = [r for r in strings if r["score"] <= largest]
    for p, band, score, n in sorted((prose[r["band"]].cdf(log(r["score"] + 1)), r["band"], r["score"], r["n"]) for r in low):
        passed += n
        waiting[band] = max(score, waiting.get(band, score))
        if p <= false_share * passed / total:
            limits = dict(waiting)
    return limits


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            F.array_sort(spans),
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = FALSE_SHARE
) -> DataFrame:
    """One row per input row with an array ``secrets`` of ``(start, rank, end, kind)``.

    Kinds are the known forms and ``random``; random strings that overlap a
    known form are not listed again.  NULL text is read as empty and has no
    secrets; repeated rows each get a row; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text_or_empty(text_col).alias("text"))
    coded = F.filter(
        _matches(F.col("text"), CODED), lambda m: m["body"].rlike("[0-9]") & m["body"].rlike("[A-Za-z]")
    )
    forms = {f"known_{kind}": _known(F.col("text"), kind) for kind in KNOWN_FORMS}
    separate = F.filter("coded", lambda m: ~reduce(Column.__or__, [_overlaps(m, form) for form in forms]))
    prose = F.when(F.size("coded") > 0, F.regexp_replace(F.regexp_replace("text", CODED, ""), "[^A-Za-z0-9]+", ""))

    def tested(start, end, token, is_prose):
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            F.floor(F.log2(F.length(token).cast("double"))).cast("int").alias("band"),
            _score(token).alias("score"),
            F.lit(is_prose).alias("prose"),
        )

    def same_length(m):
        spare = F.greatest(F.length("running") - F.length(m["body"]), F.lit(0))
        start = F.pmod(F.xxhash64(m["body"]), spare + 1).cast("int") + 1
        return F.substr("running", start, F.length(m["body"])).cast("string")

    found = (
        texts.withColumns(forms)
        .withColumn("coded", coded)
        .withColumn("coded", separate)
        # As bytes, of which any part is read directly; it holds letters and digits only.
        .withColumn("running", prose.cast("binary"))
        .select(
            "doc_id",
            F.concat(*forms).alias("known"),
            F.transform("coded", lambda m: tested(m["start"], m["end"], m["body"], False)).alias("strings"),
            F.transform(
                F.filter(F.transform("coded", same_length), lambda p: F.length(p) >= 20),
                lambda p: tested(F.lit(0), F.lit(0), p, True),
            ).alias("prose"),
        )
        .checkpoint()
    )
    limits = _limits(found, false_share)
    accepted = F.lit(False)
    random = F.col("strings")
    if limits:
        by_band = F.create_map(*[F.lit(v) for pair in limits.items() for v in pair])
        random = F.filter(random, lambda s: F.coalesce(s["score"] <= F.element_at(by_band, s["band"]), accepted))
    else:
        random = F.filter(random, lambda s: accepted)
    extra = F.transform(
        random,
        lambda s: F.struct(s["start"], F.lit(len(KNOWN_FORMS)).alias("rank"), s["end"], F.lit("random").alias("kind")),
    )
    return found.select("doc_id", F.concat("known", extra).alias("secrets"))


def run_find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest and all spans."""
    found = find_secrets(read_documents(spark, source_dir))
    known = F.filter("secrets", lambda s: s["rank"] < len(KNOWN_FORMS))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in KNOWN_FORMS],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
