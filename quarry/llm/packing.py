"""Packing documents into training sequences of a fixed window with next to no padding.

Every document gives whole windows and a rest. Combinations of two or three
rest lengths that fill a window exactly are repeated as often as a non-negative
least-squares fit to the histogram of rests says. What rounding leaves over is
packed greedily, largest first, and gaps are closed with rests cut at powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.groups import map_groups
from quarry.llm.tokens import encoder, read_vocabulary
from quarry.session import cut_lineage, read_table, ship_package

WINDOW = 1024
SHARD_ROWS = 200_000
PLACE = "row long, start long, length long, sequence_id long, offset long"
PIECE = "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"


def binary_parts(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << k for k in range(n.bit_length() - 1, -1, -1) if n >> k & 1]


def fit_combinations(histogram: np.ndarray, sweeps: int = 50) -> list[tuple[tuple[int, ...], float]]:
    """Combinations of rest lengths that fill a window, each with how often to use it.

    ``histogram[r]`` counts rests of length r. Minimises the squared difference
    between the lengths used and the histogram over counts of zero or more, by
    coordinate descent: pairs first, then triples.
    """
    window = len(histogram)
    there = [r for r in range(1, window) if histogram[r]]
    held = set(there)
    combos = [(a, window - a) for a in there if 2 * a <= window and window - a in held]
    combos += [(a, b, window - a - b) for i, a in enumerate(there) if 3 * a <= window
               for b in there[i:] if 2 * b <= window - a and window - a - b in held]
    rest = histogram.astype(float).tolist()
    counts = [0.0] * len(combos)
    uses = [[(r, c.count(r)) for r in set(c)] for c in combos]
    norms = [sum(n * n for _, n in u) for u in uses]
    least = 1e-3 * max(1.0, float(histogram.sum()) / window)
    for _ in range(sweeps):
        moved = 0.0
        for k, u in enumerate(uses):
            step = max(-counts[k], sum(n * rest[r] for r, n in u) / norms[k])
            if step:
                counts[k] += step
                moved = max(moved, abs(step))
                for r, n in u:
                    rest[r] -= n * step
        if moved < least:
            break
    return [(c, x) for c, x in zip(combos, counts, strict=True) if x >= 0.5]


def pack_rests(lengths: list[int], plan: list[tuple[tuple[int, ...], float]], share: float,
               window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (rest, start in it, length) that hold all of ``lengths`` once, each full but for the last.

    ``plan`` is the fit for all rests, ``share`` the part of them given here.
    """
    waiting: list[list[int]] = [[] for _ in range(window)]
    for k, n in enumerate(lengths):
        waiting[n].append(k)
    sequences = []
    for combo, count in sorted(plan, key=lambda x: -x[1]):
        for _ in range(round(count * share)):
            if any(len(waiting[r]) < combo.count(r) for r in combo):
                break
            sequences.append([(waiting[r].pop(), 0, r) for r in combo])
    some = sum(1 << r for r in range(window) if waiting[r])
    parts: dict[int, list[tuple[int, int, int]]] = {}
    while some or any(parts.values()):
        pieces, gap = [], window
        while gap:
            fits = some & ((1 << gap + 1) - 1)
            part = max((p for p, x in parts.items() if x and p <= gap), default=0)
            if fits and (r := fits.bit_length() - 1) >= part:
                pieces.append((waiting[r].pop(), 0, r))
            elif part:
                pieces.append(parts[part].pop())
                gap -= part
                continue
            elif some:
                r = (some & -some).bit_length() - 1
                k, start = waiting[r].pop(), 0
                for p in binary_parts(r):
                    parts.setdefault(p, []).append((k, start, p))
                    start += p
            else:
                break
            if not waiting[r]:
                some ^= 1 << r
            gap -= r if fits and r >= part else 0
        sequences.append(pieces)
    return sequences


def pack_documents(docs: DataFrame, window: int = WINDOW, end_id: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Deal the token ids of all documents, each followed by ``end_id``, over sequences of at most ``window`` ids.

    Returns a row per piece: doc_id, start (its document's ids before it),
    length, ids (its token ids), doc_tokens (ids of the document with the end id), sequence_id and offset
    (ids before it in the sequence). Only the last sequence of every 200,000
    documents or so needs padding. A null text is an empty one: its document is
    the end id alone. Repeated rows and rows without doc_id are packed like
    any other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    end = end_id.to_bytes(4, "little")

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value)
        for batch in batches:
            ids = [encode(text.as_py() or "") + end for text in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                                  ["row", "doc_id", "doc_tokens", "ids"])

    # Rows have numbers of their own, as doc_id may be null or repeated.
    encoded = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        encode_all, "row long, doc_id long, doc_tokens long, ids binary"))
    rest = F.col("doc_tokens") % window
    histogram = np.zeros(window, np.int64)
    for row in encoded.where(rest > 0).groupBy(rest.cast("int").alias("r")).count().collect():
        histogram[row["r"]] = row["count"]
    total = int(histogram.sum())
    plan, shards = fit_combinations(histogram), -(-total // SHARD_ROWS)

    def pack(group: pa.Table) -> Iterator[pa.RecordBatch]:
        rows, sizes = (group[k].to_pylist() for k in ("row", "doc_tokens"))
        shard, out = group["shard"][0].as_py(), []
        for number, pieces in enumerate(pack_rests([n % window for n in sizes], plan, len(rows) / total, window)):
            offset = 0
            for k, start, length in pieces:
                out.append((rows[k], sizes[k] - sizes[k] % window + start, length, 2 * ((shard << 32) + number) + 1, offset))
                offset += length
        yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], [x.split()[0] for x in PLACE.split(", ")])

    def cut(first: Column, length: Column) -> Column:
        return F.substring("ids", (4 * first + 1).cast("int"), (4 * length).cast("int")).alias("ids")

    # Only lengths are planned in one task; the ids join their places afterwards.
    dealt = F.pmod(F.xxhash64("doc_id", "ids"), F.lit(max(1, shards))).alias("shard")
    places = map_groups(encoded.where(rest > 0).select(dealt, "row", "doc_tokens"), ["shard"], PLACE, pack)
    rests = encoded.where(rest > 0).select("row", "doc_id", "doc_tokens", cut(F.col("doc_tokens") - rest, rest))
    packed = rests.join(places, "row").select(
        "doc_id", "start", "length", cut(F.col("start") - (F.col("doc_tokens") - rest), F.col("length")), "doc_tokens", "sequence_id", "offset")
    size = F.lit(window).cast("long")
    whole = encoded.where(F.col("doc_tokens") >= window).select(
        "doc_id", "doc_tokens", F.posexplode(F.transform(
            F.sequence(F.lit(0).cast("long"), F.floor(F.col("doc_tokens") / window) - 1), lambda k: cut(k * window, size))).alias("k", "ids")).select(
        "doc_id", (F.col("k") * size).alias("start"), size.alias("length"), "ids", "doc_tokens",
        (2 * F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(packed).mapInArrow(_as_numbers, PIECE)


def _as_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token ids from bytes to lists of numbers, which share the memory of the bytes."""
    for batch in batches:
        ids = batch.column("ids").cast(pa.large_binary())
        _, ends, data = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[ids.offset:ids.offset + len(ids) + 1]
        raw = np.frombuffer(data, np.uint8)[cuts[0]:cuts[-1]] if len(ids) else np.zeros(0, np.uint8)
        numbers = pa.ListArray.from_arrays(pa.array((cuts - cuts[0]) // 4 if len(ids) else [0], pa.int32()), pa.array(raw.view("<i4")))
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", numbers)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ids_crc32, the CRC32 of the ids as little-endian unsigned 32-bit integers, in place of the ids."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            raw, cuts = ids.values.to_numpy().astype("<i4", copy=False).view(np.uint8), ids.offsets.to_pylist()
            crc = pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.int64())
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", crc)

    return pieces.mapInArrow(sums, PIECE.replace("ids array<int>", "ids_crc32 long"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with checksums of the pieces."""
    return with_checksums(pack_documents(read_table(spark, root, "documents", ["doc_id", "text"])))
