"""Quality of documents by the perplexity of an n-gram model trained on trusted text, and by abusive words.

The model is an interpolated modified Kneser-Ney model of order four over
characters (UTF-16 units), one for each language. An n-gram is one 64-bit
number, so a shift gives its context and a mask gives its suffix. Counts and
probabilities are tables that grow with the corpus; joins on the n-gram, spread
over all tasks, bring them together:

1. Documents are dealt over blocks. A block asks once for each n-gram in it.
2. The n-grams asked for are joined with the counts, order by order.
3. The probabilities go back to the block, where its documents are scored.

Perplexity averages over a text, so single words hardly move it. Words that
labelled toxic documents use and trusted ones don't are learned beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import hash_words, text_chunks
from quarry.session import cut_lineage, read_table, ship_package

ORDER = 4
QUANTILE = 0.99
MARGIN = 1.5
BLOCK_DOCS = 1 << 15
HELD_GRAMS = 1 << 21
PACKED_BYTES = 1 << 22
BROADCAST_IDS = 5_000_000  # about 100 MB
BROADCAST_LANGUAGES = 10_000
# A word is abusive if toxic documents use it so often, and so many times as often as trusted ones.
TOXIC_USES = 5
TOXIC_RATIO = 20
TOXIC_WORDS = 100_000

_REPEAT = 1  # stands for the white space before a word that repeats the one before it
_UNITS = np.arange(1 << 16, dtype=np.uint64)
_UNITS[0x09:0x0E] = 0x20
_UNITS[0x30:0x3A] = 0x30
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[k for k in range(128) if not chr(k).isalnum()]] = 0x20


def text_grams(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of UTF-8 texts laid end to end, one for each character, and where each text's begin.

    Digits count as 0, and a text starts after white space.
    """
    width = ((text & 0xC0) != 0x80).astype(np.int64) + (text >= 0xF0)
    before = np.r_[0, np.cumsum(width)]
    units = _UNITS[np.frombuffer(text.tobytes().decode("utf-8").encode("utf-16-le"), np.uint16)]
    starts, _, words = hash_words(text, offsets)
    row = np.searchsorted(offsets, starts, side="right")
    units[before[starts[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])]] - 1] = _REPEAT
    cuts = before[offsets]
    grams = units.copy()
    at = np.arange(len(units)) - np.repeat(cuts[:-1], np.diff(cuts))
    for k in range(1, ORDER):
        earlier = np.full(len(units), 0x20, np.uint64)
        earlier[k:] = units[:-k]
        earlier[at < k] = 0x20
        grams |= earlier << np.uint64(16 * k)
    return grams.view(np.int64), cuts


def _groups(batch: pa.RecordBatch, keys: int) -> Iterator[tuple[list, pa.RecordBatch]]:
    """The rows of a batch by the values of its first columns."""
    names = batch.schema.names[:keys]
    places = pa.Table.from_batches([batch.select(names)]).append_column("at", pa.array(range(batch.num_rows))).group_by(names).aggregate([("at", "list")])
    for row in places.to_pylist():
        yield [row[k] for k in names], batch.take(pa.array(row["at_list"]))


def _add_up(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Distinct n-grams and their counts by the first columns of (..., text); those held may come out in parts."""
    held: dict[tuple, list] = {}
    size, most = 0, HELD_GRAMS // 8

    def flush():
        for key, parts in held.items():
            grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            yield list(key), grams, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)
        held.clear()

    for batch in batches:
        for key, rows in _groups(batch, keys) if batch.num_rows else ():
            for _, text, offsets in text_chunks(rows.column(keys)):
                if len(text):
                    found = np.unique(text_grams(text, offsets)[0], return_counts=True)
                    held.setdefault(tuple(key), []).append(found)
                    size += len(found[0])
                if size > most:
                    merged = list(flush())
                    size = sum(len(g) for _, g, _ in merged)
                    # What is held stays in proportion to the distinct n-grams.
                    most = min(HELD_GRAMS, max(HELD_GRAMS // 8, 3 * size))
                    if size > HELD_GRAMS // 2:
                        yield from merged
                        size = 0
                    else:
                        held.update({tuple(k): [(g, n)] for k, g, n in merged})
    yield from flush()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, block, text, doc_id) as one compressed run of rows for each language and block of a batch, or more if texts are long."""
    for batch in batches:
        for (lang, block), rows in _groups(batch, 2) if batch.num_rows else ():
            for at, _, offsets in text_chunks(rows.column(2), PACKED_BYTES):
                sink = pa.BufferOutputStream()
                part = rows.slice(at, len(offsets) - 1).select(["text", "doc_id"])
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                yield pa.record_batch([pa.array([lang], pa.string()), pa.array([block], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                      ["lang", "block", "docs"])


def count_grams(trusted: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the texts of each language: (lang, gram, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang,), grams, n in _add_up(batches, 1):
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    return trusted.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _suffix(order: int):
    """The last ``order`` characters of a gram."""
    return F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1))


def probabilities(counts: DataFrame, asked: DataFrame, order: int = ORDER) -> DataFrame:
    """Probability of the last character of each n-gram in ``asked`` (lang, gram) given the others: (lang, gram, p).

    Shorter n-grams are counted by how many different characters stand before
    them, as Kneser and Ney have it; the discounts for counts of one, two, and
    three or more follow Chen and Goodman. Characters that the language's
    trusted text lacks share what the discounts leave with all 65,536 others.
    """
    by_lang = counts.groupBy("lang").agg(*(F.greatest(F.lit(1), F.count_if(F.col("n") == k)).alias(f"n{k}") for k in range(1, 5)))
    share = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    discounts = by_lang.select("lang", *(
        F.least(F.lit(float(k)), F.greatest(F.lit(0.1), k - (k + 1) * share * F.col(f"n{k + 1}") / F.col(f"n{k}"))).alias(f"d{k}") for k in (1, 2, 3)))
    counted = counts.join(_broadcast_up_to(BROADCAST_LANGUAGES, discounts), "lang").select(
        "lang", "gram", F.shiftrightunsigned("gram", 16).alias("context"), "n",
        F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3")).alias("taken"))
    contexts = counted.groupBy("lang", "context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("left"))
    if order > 1:
        fewer = counts.groupBy("lang", _suffix(order - 1).alias("gram")).agg(F.count("*").alias("n"))
        shorter = probabilities(fewer, asked.select("lang", _suffix(order - 1).alias("gram")).distinct(), order - 1)
        asked = asked.withColumn("suffix", _suffix(order - 1)).join(shorter.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("lower")), ["lang", "suffix"])
    else:
        asked = asked.withColumn("lower", F.lit(1 / (1 << 16)))
    seen = counted.select("lang", "gram", (F.col("n") - F.col("taken")).alias("seen"))
    rows = asked.withColumn("context", F.shiftrightunsigned("gram", 16)).join(seen, ["lang", "gram"], "left").join(contexts, ["lang", "context"], "left")
    return rows.select("lang", "gram", (F.coalesce(F.col("seen") / F.col("total"), F.lit(0.0)) + F.coalesce("left", F.lit(1.0)) * F.col("lower")).alias("p"))


def perplexities(docs: DataFrame, counts: DataFrame, abusive: DataFrame) -> DataFrame:
    """Perplexity and number of abusive words of each document: (doc_id, lang, perplexity, abusive).

    ``counts`` comes from :func:`count_grams`, ``abusive`` from :func:`abusive_words`.
    Perplexity is null for texts without words and for languages without counts.
    A block holds the documents of a language whose ids, or texts if they have
    none, fall together; its task keeps the block's probabilities and streams its texts.
    """
    block = F.coalesce(F.floor(F.col("doc_id") / BLOCK_DOCS), F.pmod(F.xxhash64("text"), F.lit(1 << 20)))
    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), block.alias("block"), "text", "doc_id")
    listed: dict[str, list[int]] = {}
    for r in abusive.collect():
        listed.setdefault(r["lang"], []).append(r["word"])
    words = docs.sparkSession.sparkContext.broadcast({k: np.array(v, np.int64).view(np.uint64) for k, v in listed.items()})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang, at), grams, _ in _add_up(batches, 2):
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array([at] * len(grams), pa.int64()), pa.array(grams)], ["lang", "block", "gram"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, grams, logs = None, [], None, None
        for batch in batches:
            for key, rows in _groups(batch, 2) if batch.num_rows else ():
                if key != now:
                    now, parts, grams = key, [], None
                known = rows.filter(pc.is_null(rows.column(2)))
                if known.num_rows:
                    parts.append((known.column(3).to_numpy(), known.column(4).to_numpy()))
                if grams is None and parts and known.num_rows < rows.num_rows:
                    grams, first = np.unique(np.concatenate([g for g, _ in parts]), return_index=True)
                    logs, parts = np.log(np.concatenate([p for _, p in parts])[first]), []
                for packed in rows.column(2).drop_null():
                    yield judge(pa.ipc.open_stream(packed.as_buffer()).read_next_batch(), key[0], grams, logs)

    def judge(rows: pa.RecordBatch, lang: str, grams: np.ndarray | None, logs: np.ndarray | None) -> pa.RecordBatch:
        scores, found = [None] * rows.num_rows, np.zeros(rows.num_rows, np.int64)
        for at, text, offsets in text_chunks(rows.column(0)):
            starts, _, hashes = hash_words(_LETTERS[text], offsets)
            bad = starts[np.isin(hashes, words.value.get(lang, hashes[:0]))]
            found[at:at + len(offsets) - 1] = np.diff(np.searchsorted(bad, offsets))
            if grams is None or not len(text):
                continue
            wanted, cuts = text_grams(text, offsets)
            wanted, place = np.unique(wanted, return_inverse=True)
            total = np.r_[0, np.cumsum(logs[np.searchsorted(grams, wanted)][place], dtype=np.float64)]
            filled = np.diff(np.searchsorted(hash_words(text, offsets)[0], offsets))
            for k in np.flatnonzero(filled):
                scores[at + k] = float(np.exp((total[cuts[k]] - total[cuts[k + 1]]) / (cuts[k + 1] - cuts[k])))
        return pa.record_batch([rows.column(1), pa.array([lang] * len(found), pa.string()), pa.array(scores, pa.float64()), pa.array(found)],
                               ["doc_id", "lang", "perplexity", "abusive"])

    asked = texts.select("lang", "block", "text").mapInArrow(ask, "lang string, block long, gram long")
    asked = cut_lineage(asked.join(_broadcast_up_to(BROADCAST_LANGUAGES, counts.select("lang").distinct()), "lang", "left_semi"))
    known = asked.join(probabilities(counts, asked.select("lang", "gram").distinct()), ["lang", "gram"])
    packed = texts.mapInArrow(_pack, "lang string, block long, docs binary")
    rows = packed.select("*", F.lit(None).cast("long").alias("gram"), F.lit(None).cast("float").alias("p")).union(
        known.select("lang", "block", F.lit(None).cast("binary"), "gram", F.col("p").cast("float")))
    return rows.repartition("lang", "block").sortWithinPartitions("lang", "block", F.col("gram").isNull()).mapInArrow(
        score, "doc_id long, lang string, perplexity double, abusive long")


def abusive_words(labelled: DataFrame) -> DataFrame:
    """Words typical of toxic documents: (lang, word), a word as its hash.

    ``labelled`` has lang, toxic (0 for trusted text, 1 for toxic) and text.
    Words are runs of letters and digits. A toxic document may have thousands of
    copies, so toxic uses of a word count once for each word that stands before
    it; trusted ones count by document. The ``TOXIC_WORDS`` words with the
    highest ratios are returned if there are more.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (lang, toxic), rows in _groups(batch, 2) if batch.num_rows else ():
                for _, text, offsets in text_chunks(rows.column(2)):
                    starts, _, words = hash_words(_LETTERS[text], offsets)
                    row = np.searchsorted(offsets, starts, side="right")
                    before = np.r_[np.uint64(0), words[:-1]][:len(words)] * np.uint64(toxic)
                    before[np.r_[True, row[1:] != row[:-1]][:len(row)]] = 0
                    other = before if toxic else row
                    order = np.lexsort((other, words))
                    words, before, other = words[order], before[order], other[order]
                    once = np.r_[True, (words[1:] != words[:-1]) | (other[1:] != other[:-1])][:len(words)]
                    words, before = words[once], before[once]
                    n = np.ones(len(words), np.int64)
                    if not toxic:
                        words, n = np.unique(words, return_counts=True)
                        before = words * np.uint64(0)
                    yield pa.record_batch([pa.array([lang] * len(words), pa.string()), pa.array([toxic] * len(words), pa.int32()),
                                           pa.array(words.view(np.int64)), pa.array(before.view(np.int64)), pa.array(n)], ["lang", "toxic", "word", "before", "n"])

    toxic = F.col("toxic") == 1
    sizes = labelled.groupBy("lang").agg(F.count_if(toxic).alias("all_toxic"), F.count_if(~toxic).alias("all_trusted"))
    uses = labelled.select("lang", F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(count, "lang string, toxic int, word long, before long, n long")
    often = cut_lineage(uses.where(toxic).select("lang", "word", "before").distinct().groupBy("lang", "word").agg(
        F.count("*").alias("toxic")).where(F.col("toxic") >= TOXIC_USES))
    trusted = uses.where(~toxic).join(_broadcast_up_to(BROADCAST_IDS, often.select("lang", "word")), ["lang", "word"], "left_semi").groupBy(
        "lang", "word").agg(F.sum("n").alias("trusted"))
    counts = often.join(trusted, ["lang", "word"], "left").na.fill(0, ["trusted"])
    ratio = (F.col("toxic") / F.col("all_toxic")) / ((F.col("trusted") + 1) / F.col("all_trusted"))
    return counts.join(sizes.where("all_trusted > 0"), "lang").withColumn("ratio", ratio).where(
        F.col("ratio") >= TOXIC_RATIO).orderBy(F.desc("ratio"), "lang", "word").limit(TOXIC_WORDS).select("lang", "word", "toxic", "trusted", "ratio")


def _broadcast_up_to(rows: int, table: DataFrame) -> DataFrame:
    """Broadcast a table of so many rows at most, so that what it is joined with stays in place; larger ones are left to the planner."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def judge_documents(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """Score documents and reject those less like trusted text than nearly all trusted text is, and those with abusive words.

    Trusted are documents that ``labels`` (doc_id, quality, toxic) calls good
    and never bad or toxic. A language's threshold is ``margin`` times the
    ``quantile`` of its trusted perplexities. Returns a row for each row of
    ``docs``: doc_id, lang, perplexity, threshold, abusive (how many abusive
    words it has), keep. Documents without words are kept, and those in
    languages without trusted text too. A null language is a language of its own, returned as ''.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "lang", "text")
    known = cut_lineage(labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic")).where("toxic = 1 or quality = 1").select("doc_id", "toxic"))
    known = _broadcast_up_to(BROADCAST_IDS, known)
    good = known.where("toxic = 0").select("doc_id")
    labelled = docs.join(known, "doc_id").select(F.coalesce("lang", F.lit("")).alias("lang"), "toxic", "text")
    counts = cut_lineage(count_grams(labelled.where("toxic = 0")))
    scores = cut_lineage(perplexities(docs, counts, abusive_words(labelled)))
    limits = cut_lineage(scores.join(good, "doc_id", "left_semi").groupBy("lang").agg(
        (F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("threshold")))
    return scores.join(_broadcast_up_to(BROADCAST_LANGUAGES, limits), "lang", "left").select(
        "doc_id", "lang", "perplexity", "threshold", "abusive",
        (F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)) & (F.col("abusive") == 0)).alias("keep"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`judge_documents` rejects. Of rows that repeat a doc_id, all go if one is rejected."""
    bad = judge_documents(docs, labels).where("not keep").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity and verdict of all documents."""
    return judge_documents(read_table(spark, root, "documents", ["doc_id", "lang", "text"]), read_table(spark, root, "labels"))
