"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint takes a majority vote, bit by bit, over the hashes of
its word shingles.  Documents are near duplicates when their fingerprints
differ in few bits, directly or through other documents.

Pairs are found by indexing both halves of every fingerprint.  Of two
fingerprints within four bits, one half differs in at most two bits, so the
small balls of values one bit away from those halves meet.  Every fingerprint
is listed under all values in its two balls; fingerprints listed under one
value are candidates, and their complete distance is checked.

Under one value only a spanning tree of each cluster is reported, never all
pairs.  Values with more than ``CROWD`` fingerprints are not compared at all:
their fingerprints are listed again by every 64-bit value two bits away.
Sharing one of those proves a distance of at most four, and every such pair
shares one, so a star around the smallest fingerprint links exactly the
fingerprints that belong together.  Equal fingerprints are merged first, so a
text with any number of copies is one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.row_choice import keep_chosen
from ordermart.llm.text import read_documents, text_or_empty
from ordermart.operators.graph import connected_components
from ordermart.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints under one index value that are compared with each other.
CROWD = 8192
#: Shingles whose bits are counted at a time.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 without any word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    cuts = map(slice, starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist())
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(HASH_SEED)),
        np.uint64,
        len(words) - width + 1,
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        block = hashes[at : at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def simhash_of(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a bigint."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle_words) for x in texts.cast(pa.binary())], pa.int64())

    return simhash(text_or_empty(text_col))


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", column: str = "fingerprint", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``docs`` with the fingerprint of each text as a bigint column."""
    return docs.withColumn(column, simhash_of(text_col, shingle_words))


def _tree(cluster: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join what is connected among distinct fingerprints within ``max_bits``."""
    # bitwise_count takes signed numbers by their absolute value.
    left = cluster.view(np.uint64)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            for other in left[near]:
                yield at.view(np.int64), other.view(np.int64)
            reached.extend(left[near])
            left = left[~near]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int, crowd: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal keys; members of crowded runs come back without a partner.

    Rows arrive sorted by key.  A run that goes on into the next batch is
    carried over, at most ``crowd`` fingerprints of it.
    """
    carried_key, carried = None, np.empty(0, np.int64)
    crowded = None

    def close(members: np.ndarray, found: list) -> None:
        if len(members) > 1:
            found.extend(_tree(members, max_bits))

    def out(found: list, alone: list) -> pa.RecordBatch:
        a = [x for x, _ in found] + alone
        b = [y for _, y in found] + [None] * len(alone)
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        keys, values = (batch.column(i).to_numpy() for i in range(2))
        if not len(keys):
            continue
        found, alone = [], []
        edges = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(keys)]))
        # Runs of one fingerprint have no partner; the first and the last may go on.
        for i in np.union1d(np.flatnonzero(ends - starts > 1), [0, len(starts) - 1]):
            key, members = keys[starts[i]], values[starts[i] : ends[i]]
            if key == carried_key:
                members = np.concatenate((carried, members))
            elif carried_key is not None:
                close(carried, found)
            carried_key, carried = key, members
            if crowded == key or len(members) > crowd:
                crowded, carried = key, members[:0]
                alone.extend(members.tolist())
        if found or alone:
            yield out(found, alone)
    found = []
    close(carried, found)
    if found:
        yield out(found, [])


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has one bigint column ``fingerprint`` without repeats.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4: the index finds up to four bits, and halves them")
    ball = F.array(*[F.lit(x).cast("bigint") for x in (0, *(1 << i for i in range(32)))])
    value, flip = F.col("fingerprint"), F.col("flip")
    lower = value.bitwiseAND(F.lit((1 << 32) - 1)).bitwiseXOR(flip)
    # A further bit tells the upper half's values from the lower half's.
    upper = F.shiftrightunsigned(value, 32).bitwiseXOR(flip).bitwiseOR(F.lit(1 << 32))
    listed = (
        fingerprints.select(value, F.explode(ball).alias("flip"))
        .select(F.explode(F.array(lower, upper)).alias("key"), value)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    found = (
        listed.mapInArrow(lambda batches: _links(batches, max_bits, crowd), "a bigint, b bigint")
        .distinct()
        .checkpoint()
    )

    flips = [sum(1 << i for i in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    flips = F.array(*[F.lit(x - (1 << 64) if x >> 63 else x).cast("bigint") for x in flips])
    halfway = found.where(F.col("b").isNull()).select(
        F.col("a").alias("member"), F.explode(F.transform(flips, lambda x: x.bitwiseXOR(F.col("a")))).alias("middle")
    )
    hubs = halfway.groupBy("middle").agg(F.min("member").alias("hub"), F.max("member").alias("other"))
    stars = (
        halfway.join(hubs.where("hub < other").select("middle", "hub"), "middle")
        .where("member > hub")
        .select(F.col("member").alias("a"), F.col("hub").alias("b"))
    )
    return found.where(F.col("b").isNotNull()).unionByName(stars)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    The component is the smallest identifier that can be reached over
    documents within ``max_bits`` of each other.  NULL text is read as empty;
    texts without words share fingerprint 0 and are linked like any others.
    Repeated rows each get a row, an empty table gives none, and other columns
    of the input are ignored.
    """
    return _clustered(docs, id_col, text_col, shingle_words, max_bits).drop("cluster")


def _clustered(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``near_duplicates`` with a ``cluster`` that also tells components with one identifier apart."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    marked = with_fingerprint(texts, shingle_words=shingle_words).select("doc_id", "fingerprint").checkpoint()
    entries = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    linked = connected_components(near_links(entries.select("fingerprint"), max_bits), "a", "b")
    linked = linked.join(entries, F.col("node") == F.col("fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("fingerprint", "component", "component_id")

    components = entries.join(linked, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("component_id", "first_id").alias("component_id"),
        F.coalesce("component", "fingerprint").alias("cluster"),
    )
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id", "cluster")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each component, that with the smallest identifier, with all its columns."""
    found = _clustered(docs, id_col, text_col, SHINGLE_WORDS, MAX_BITS).checkpoint()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")
    first = found.groupBy("cluster").agg(F.min_by(F.struct("doc_id", "fingerprint"), order).alias("first"))
    # Rows alike in identifier and fingerprint are one entry here, of which one row stays.
    rows = found.groupBy("doc_id", "fingerprint", "cluster").agg(F.count(F.lit(1)).alias("rows")).join(first, "cluster")
    is_first = F.struct("doc_id", "fingerprint").eqNullSafe(F.col("first"))
    choice = rows.select(
        "doc_id",
        F.col("fingerprint").alias("key"),
        F.explode(F.when(is_first & (F.col("rows") > 1), F.array(F.lit(True), F.lit(False))).otherwise(F.array(is_first))).alias("kept"),
    )
    return keep_chosen(docs, choice, id_col, simhash_of(text_col))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and component of every document."""
    found = near_duplicates(read_documents(spark, source_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
