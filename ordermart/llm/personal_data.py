"""Personal data in documents, and the words that give it away.

Addresses, numbers and cards are found by form.  Words in the same text can reveal
as much: a name that appears only with one e-mail address identifies its owner
even when the address is removed.  The corpus itself shows which words do.
For a word and a protected value, their pointwise mutual information is
compared with the information in the value: at a ratio of 1 the word settles
the value completely.  Words above ``DISCLOSURE`` are reported wherever they
stand in any text, and removed when it is sanitised, while the value itself is
generalised to its kind.

A word and a value occur together when they are in one document, however far
apart.  Pairs are formed only for values that recur, as no other value can have
evidence.  Evidence has to come from differing surroundings, so copies of one
text prove nothing.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import islice
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import read_documents, text_or_empty
from ordermart.session import ensure_checkpoint_dir

#: Kinds of protected values, in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
#: Words on either side that make up the surroundings of a value or word.
NEARBY_WORDS = 4
#: Different surroundings in which a word and a value have to occur together.
LEAST_SURROUNDINGS = 3
#: Least share of the value's information that a word gives away.
DISCLOSURE = 0.9
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 300_000
#: Pairs of a word and a value that a task holds before it passes them on.
HELD_PAIRS = 50_000
#: Bits that tell tasks which strings are looked for, and those of one aggregated part.
FILTER_BITS, PART_BITS = 1 << 23, 1 << 15

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that fails at its start fails at every later digit too.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"\w+")

Span = tuple[int, int]


def _emails(text: str) -> Iterator[Span]:
    """Addresses around each at sign; linear in the text, however long its words."""
    done = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def passes_luhn(digits: str) -> bool:
    odd, even = map(int, digits[-1::-2]), (2 * int(d) for d in digits[-2::-2])
    return (sum(odd) + sum(d - 9 if d > 9 else d for d in even)) % 10 == 0


def protected_values(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every value, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-9:]) < 256 for p in m.groups())]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _free_words(text: str, values: list[tuple[int, int, int]]) -> list[re.Match]:
    """The words of ``text`` that no value covers."""
    taken = sorted((start, end) for _, start, end in values)
    free, passed, covered = [], 0, 0
    for word in _WORD.finditer(text):
        while passed < len(taken) and taken[passed][0] < word.end():
            covered = max(covered, taken[passed][1])
            passed += 1
        if word.start() >= covered:
            free.append(word)
    return free


def _digest(words: list[str]) -> int:
    return crc32(" ".join(words).encode("utf-8", "replace"))


def _surrounded(text: str, values: list[tuple[int, int, int]], free: list[re.Match]) -> Iterator[tuple[str, list[str]]]:
    """Each value with the words around it."""
    starts = [word.start() for word in free]
    for kind, start, end in values:
        at = bisect(starts, start)
        yield f"{kind}:{text[start:end]}", [w[0].lower() for w in free[max(0, at - NEARBY_WORDS) : at + NEARBY_WORDS]]


_SPANS = "array<struct<kind:int,start:int,end:int>>"
_FOUND = f"{_SPANS}, surrounded array<struct<value:string,surroundings:bigint,first:boolean>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    near = pa.struct([("value", pa.string()), ("surroundings", pa.int64()), ("first", pa.bool_())])
    for batch in batches:
        values, surrounded = [], []
        for text in batch.column("text").to_pylist():
            found = protected_values(text)
            values.append([dict(zip(("kind", "start", "end"), v)) for v in found])
            seen: dict[str, set[int]] = defaultdict(set)
            for value, words in _surrounded(text, found, _free_words(text, found)) if found else ():
                seen[value].add(_digest(words))
            surrounded.append([dict(zip(near.names, (v, d, not i))) for v, ds in seen.items() for i, d in enumerate(ds)])
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(values, pa.list_(span)), pa.array(surrounded, pa.list_(near))],
            ["doc_id", "text_key", "found", "surrounded"],
        )


def _one_of(strings: DataFrame) -> Callable[[str], bool] | None:
    """A test that holds for every string of the only column and for few others; None without strings.

    Its size is fixed, so any number of strings can be looked for in all tasks.
    """
    bit = F.crc32(F.col(strings.columns[0]).cast("binary")) % FILTER_BITS
    parts = strings.groupBy(F.floor(bit / PART_BITS).alias("part")).agg(F.bitmap_construct_agg(bit % PART_BITS).alias("bits"))
    bits = bytearray(FILTER_BITS // 8)
    size, found = PART_BITS // 8, parts.collect()
    for row in found:
        bits[row.part * size : (row.part + 1) * size] = row.bits
    bits = bytes(bits)

    def test(string: str) -> bool:
        at = crc32(string.encode()) % FILTER_BITS
        return bool(bits[at >> 3] >> (at & 7) & 1)

    return test if found else None


def _together(text: str, recurs: Callable[[str], bool]) -> Iterator[tuple[str, str, int, bool]]:
    """``(word, value, surroundings, first)`` of all words and recurring values of a text.

    Words by the value count in each of its surroundings.  Others count once, in
    the value's and their own.  ``first`` is true once for each word and value.
    """
    found = protected_values(text)
    if not any(recurs(f"{kind}:{text[start:end]}") for kind, start, end in found):
        return
    free = _free_words(text, found)
    words = [word[0].lower() for word in free]
    own = {}
    for i, word in enumerate(words):
        if word not in own:
            own[word] = words[max(0, i - NEARBY_WORDS) : i + NEARBY_WORDS + 1]
    around: dict[str, list[list[str]]] = defaultdict(list)
    for value, near in _surrounded(text, found, free):
        if recurs(value):
            around[value].append(near)
    for value, places in around.items():
        beside: dict[str, set[int]] = defaultdict(set)
        for near in places:
            for word in near:
                beside[word].add(_digest(near))
        for word, context in own.items():
            for i, surroundings in enumerate(beside.get(word) or [_digest(places[0] + context)]):
                yield word, value, surroundings, not i


def _pairs(texts: DataFrame, recurs: Callable[[str], bool]) -> DataFrame:
    """``word, value, together`` of the pairs with evidence; ``together`` counts documents."""
    names = ["word", "value", "surroundings", "first"]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.string(), pa.int64(), pa.bool_())
        for batch in batches:
            rows = (row for text in batch.column("text") for row in _together(text.as_py(), recurs))
            while held := list(islice(rows, HELD_PAIRS)):
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    return (
        texts.select("text")
        .mapInArrow(pair, "word string, value string, surroundings bigint, first boolean")
        .groupBy("word", "value")
        .agg(F.count_distinct("surroundings").alias("surroundings"), F.sum(F.col("first").cast("int")).alias("together"))
        .where(F.col("surroundings") >= LEAST_SURROUNDINGS)
        .drop("surroundings")
    )


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each word occurs, summed within the task."""

    def flush() -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update({word.lower() for word in set(_WORD.findall(text.as_py()))})
            if len(counts) > COUNTED_WORDS:
                yield flush()
                counts = Counter()
    yield flush()


def _revealing(found: DataFrame, texts: DataFrame, disclosure: float) -> DataFrame | None:
    """Each ``word`` that gives a value away; None if no value recurs."""
    with_value = (
        found.select("text_key", F.explode("surrounded").alias("s"))
        .groupBy("s.value")
        .agg(
            F.count_distinct("text_key", "s.surroundings").alias("places"),
            F.sum(F.col("s.first").cast("int")).alias("with_value"),
        )
        .where(F.col("places") >= LEAST_SURROUNDINGS)
        .drop("places")
        .checkpoint()
    )
    recurs = _one_of(with_value.select("value"))
    if not recurs:
        return None
    pairs = _pairs(texts, recurs).checkpoint()
    words = texts.select("text").mapInArrow(_count_documents, "word string, n bigint")
    with_word = words.groupBy("word").agg(F.sum("n").alias("with_word"))
    # Only pairs with evidence need their word's count.
    with_word = with_word.join(pairs.select("word").distinct(), "word", "left_semi")
    documents = F.lit(float(max(found.count(), 2)))
    information = F.log(documents / F.col("with_value"))
    mutual = F.log(documents * F.col("together") / F.col("with_value") / F.col("with_word"))
    return (
        pairs.join(with_value, "value")
        .join(with_word, "word")
        .where((information > 0) & (mutual >= disclosure * information))
        .select("word")
        .distinct()
        .checkpoint()
    )


def _marked(texts: DataFrame, words: DataFrame) -> DataFrame | None:
    """Where each of ``words`` stands outside the values of a text: one row per identifier and text that has any."""
    wanted = _one_of(words)
    if not wanted:
        return None
    id_field = texts.schema["doc_id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                if any(wanted(word.lower()) for word in set(_WORD.findall(text))):
                    hits = [m for m in _free_words(text, protected_values(text)) if wanted(m[0].lower())]
                    rows += [row] * len(hits)
                    places += [(m[0].lower(), *m.span()) for m in hits]
            word, start, end = zip(*places) if places else ((), (), ())
            ids = batch.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int64()))
            yield pa.record_batch(
                [*ids.columns, pa.array(word, pa.string()), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                ["doc_id", "text_key", "word", "start", "end"],
            )

    return (
        texts.mapInArrow(mark, f"doc_id {id_field}, text_key bigint, word string, start int, end int")
        .join(words, "word", "left_semi")
        .groupBy(F.col("doc_id").alias("marked_id"), F.col("text_key").alias("marked_key"))
        .agg(F.collect_set(F.struct(F.lit(len(KINDS)).alias("kind"), "start", "end")).alias("words"))
    )


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", disclosure: float = DISCLOSURE
) -> DataFrame:
    """One row per identifier with an array ``spans`` of ``(kind, start, end)``.

    Kinds number ``KINDS``, then revealing words; positions are code points,
    ends exclusive.  NULL text is read as empty and has no spans.  Repeated
    rows each get a row, and other columns of the input are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text_or_empty(text_col).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_find, f"doc_id {id_type}, text_key bigint, found {_FOUND}").checkpoint()
    revealing = _revealing(found, texts, disclosure)
    marked = None if revealing is None else _marked(texts, revealing)
    if marked is None:
        return found.select("doc_id", F.array_sort("found").alias("spans"))
    same_row = F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.col("text_key") == F.col("marked_key"))
    return found.join(marked, same_row, "left").select(
        "doc_id", F.array_sort(F.concat("found", F.coalesce("words", F.array().cast(_SPANS)))).alias("spans")
    )


def with_sanitised(spanned: DataFrame, text_col: str = "text", column: str = "sanitised") -> DataFrame:
    """``spanned``, which has texts and their ``spans``, with the sanitised texts.

    Values are generalised to their kind, as in ``[email]``; revealing words are removed.
    """

    @F.arrow_udf("string")
    def sanitise(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, at = [], 0
            for span in sorted(found or [], key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= at:
                    parts += [text[at : span["start"]], *(f"[{kind}]" for kind in KINDS[span["kind"] : span["kind"] + 1])]
                at = max(at, span["end"])
            out.append("".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    return spanned.withColumn(column, sanitise(text_or_empty(text_col), F.col("spans")))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, (*KINDS, "word")))
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(
                ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")
            ),
        ),
        ",",
    )


def _count(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def run_find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of their spans and all spans."""
    return find_personal_data(read_documents(spark, source_dir)).select(
        "doc_id",
        *[_count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < len(KINDS))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
