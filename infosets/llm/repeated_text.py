"""Removal of long strings that an earlier document already holds.

Documents are parsed into phrases around triggers (see ``phrase_parsing``).  First only the triggers' hashes travel;
those that occur in one document alone prove their phrases unique.  The other phrases, distinct ones of each shard of
documents, meet others with the same trigger bytes, where every string of 50 bytes learns the smallest document
that holds it.  The answers go back to the shard, which removes what belongs to a smaller document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.llm.columns import written
from infosets.llm.phrase_parsing import LENGTH, NOBODY, ROW, Phrases, contexts, distinct_rows, earliest, parse
from infosets.llm.shards import text_shards
from infosets.session import table

SHARD = 4 << 20
# Bytes of text for each task that compares phrases.
TASK_BYTES = 16 << 20


def _packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in shards: ``shard``, their ids (null as the largest number) and byte counts, and their texts end to
    end, compressed."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_shards(batches, "text", SHARD):
            data = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            ids = [NOBODY if i is None else i for i in batch.column("id").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([ids], pa.list_(pa.int64())), pa.array([list(map(len, data))], pa.list_(pa.int64())),
                pa.array([pa.compress(b"".join(data), "zstd", asbytes=True)], pa.binary())], ["ids", "sizes", "data"])

    packed = texts.mapInArrow(pack, "ids array<bigint>, sizes array<bigint>, data binary")
    return written(packed.withColumn("shard", F.monotonically_increasing_id()))


def _unpacked(ids: np.ndarray, sizes: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, document ends and ids of a shard."""
    ends = np.cumsum(np.asarray(sizes, np.int64))
    text = pa.decompress(data, int(ends[-1]), "zstd", asbytes=True) if ends[-1] else b""
    return np.frombuffer(text, np.uint8), ends, np.asarray(ids, np.int64)


def _triggers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct trigger hashes of each shard; the lowest bit says whether two of its documents have it."""
    for batch in batches:
        for shard in batch.to_pylist():
            data, ends, ids = _unpacked(shard["ids"], shard["sizes"], shard["data"])
            phrases = parse(data, ends)
            order = np.lexsort((phrases.doc, phrases.gram))
            gram, doc = phrases.gram[order] >> 1 << 1, phrases.doc[order]
            new = np.flatnonzero(np.diff(gram, prepend=gram[:1] + 2) != 0)
            last = np.append(new[1:], len(gram))[:len(new)] - 1
            gram = gram[new] | (doc[new] != doc[last])
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(np.full(len(gram), shard["shard"]))], ["gram", "shard"])


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of all trigger hashes of a task, those that more than one document has, for each shard with them."""
    found = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if found is None or not found.num_rows:
        return
    gram, shard = found["gram"].to_numpy(), found["shard"].to_numpy()
    order = np.argsort(gram)
    gram, shard = gram[order], shard[order]
    new = np.flatnonzero(np.diff(gram >> 1, prepend=~(gram[0] >> 1)) != 0)
    count = np.diff(np.append(new, len(gram)))
    several = np.repeat((count > 1) | (np.maximum.reduceat(gram & 1, new) > 0), count)
    yield pa.RecordBatch.from_arrays([pa.array(gram[several] >> 1), pa.array(shard[several])], ["gram", "shard"])


def _phrases_of(phrases: Phrases, data: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases with these trigger hashes, their distinct contexts, and which of them each has."""
    some = np.flatnonzero(np.isin(phrases.gram >> 1, grams))
    return some, *distinct_rows(contexts(data, phrases[some]))


def _send(packed: pd.DataFrame, grams: pd.DataFrame, parts: int) -> pd.DataFrame:
    """The distinct shared phrases of a shard, each by one of its places, with their smallest and largest document.

    Phrases that go to the same part by their trigger share a row, in which their sorted bytes compress well.
    """
    shard = packed.iloc[0]
    data, ends, ids = _unpacked(shard.ids, shard.sizes, shard.data)
    phrases = parse(data, ends)
    some, rows, which = _phrases_of(phrases, data, grams["gram"].to_numpy())
    least, most, nth = np.full(len(rows), NOBODY), np.full(len(rows), -NOBODY), np.zeros(len(rows), np.int32)
    np.minimum.at(least, which, ids[phrases.doc[some]])
    np.maximum.at(most, which, ids[phrases.doc[some]])
    nth[which] = some
    part = (phrases.gram[nth].view(np.uint64) >> np.uint64(1)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    new = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1) != 0)
    out = [(int(part[some[0]]), shard.shard, pa.compress(rows[some].tobytes(), "zstd", asbytes=True), nth[some], least[some], most[some])
           for some in np.split(order, new[1:]) if len(some)]
    return pd.DataFrame(out, columns=["part", "shard", "rows", "nth", "least", "most"])


def _answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the phrases of a task: the strings that a smaller document than one of theirs holds."""
    found = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if found is None or not found.num_rows:
        return
    count = pc.list_value_length(found["nth"]).to_numpy()
    texts = [pa.decompress(r, int(n) * ROW, "zstd", asbytes=True) for r, n in zip(found["rows"].to_pylist(), count)]
    rows = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, ROW)
    shard = np.repeat(found["shard"].to_numpy(), count)
    nth, least, most = (pc.list_flatten(found[c]).to_numpy() for c in ("nth", "least", "most"))
    distinct, which = distinct_rows(rows)
    owner = np.full(len(distinct), NOBODY)
    np.minimum.at(owner, which, least)
    row, first, last, best = earliest(distinct, owner)
    # Back from distinct contexts to those of each shard.
    begin = np.searchsorted(row, np.arange(len(distinct)))
    count = np.bincount(row, minlength=len(distinct))[which]
    phrase = np.repeat(np.arange(len(rows)), count)
    run = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + begin[which][phrase]
    useful = best[run] < most[phrase]
    phrase, run = phrase[useful], run[useful]
    yield pa.RecordBatch.from_arrays([
        pa.array(shard[phrase]), pa.array(nth[phrase]),
        pa.array(first[run].astype(np.int32)), pa.array(last[run].astype(np.int32)), pa.array(best[run])],
        ["shard", "nth", "first", "last", "owner"])


def _remove(packed: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Each document of a shard with its removed spans."""
    shard = packed.iloc[0]
    data, ends, ids = _unpacked(shard.ids, shard.sizes, shard.data)
    cover = np.zeros(len(data) + 1, np.int64)
    if len(answers):
        phrases, nth = parse(data, ends), answers["nth"].to_numpy()
        some, rows, which = _phrases_of(phrases, data, phrases.gram[nth] >> 1)
        order = np.argsort(which, kind="stable")
        bounds = np.searchsorted(which[order], np.arange(len(rows) + 1))
        nth = which[np.searchsorted(some, nth)]
        count = np.diff(bounds)[nth]
        answer = np.repeat(np.arange(len(nth)), count)
        phrase = some[order[np.arange(len(answer)) - np.repeat(np.cumsum(count) - count, count) + bounds[nth][answer]]]
        later = ids[phrases.doc[phrase]] > answers["owner"].to_numpy()[answer]
        phrase, answer = phrase[later], answer[later]
        np.add.at(cover, phrases.trigger[phrase] - answers["last"].to_numpy()[answer], 1)
        np.add.at(cover, phrases.trigger[phrase] - answers["first"].to_numpy()[answer] + LENGTH, -1)
    gone = np.cumsum(cover[:-1]) > 0
    out, start = [], 0
    for i, end in zip(ids, ends.tolist()):
        own = gone[start:end]
        edge = np.flatnonzero(np.diff(own, prepend=False, append=False)) if own.any() else np.zeros(0, np.int64)
        kept = data[start:end][~own]
        out.append((int(i), end - start, edge[::2].tolist(), edge[1::2].tolist(),
                    hashlib.sha256(kept.tobytes()).hexdigest()))
        start = end
    return pd.DataFrame(out, columns=["id", "n_bytes", "starts", "ends", "kept_sha256"])


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: the id, ``n_bytes``, the removed spans as ``starts`` and ``ends`` in bytes (end exclusive), and
    the SHA-256 of the remaining bytes.

    A byte goes if a string of 50 bytes over it also starts in a document with a smaller id, judged by the texts as they
    are.  Null texts count as empty and a null id as the largest; rows with the same id do not affect each other.
    """
    packed = _packed(docs, id_col, text_col)
    size = packed.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    tasks = max(size // TASK_BYTES, 8)
    parts = 4 * tasks
    longs = "gram bigint, shard bigint"
    triggers = packed.select("shard", "ids", "sizes", "data").mapInArrow(_triggers, longs)
    shared = written(triggers.repartition(tasks, F.shiftright("gram", 1)).mapInArrow(_repeated, longs))
    by_shard = packed.groupBy("shard")
    phrases = by_shard.cogroup(shared.groupBy("shard")).applyInPandas(
        lambda packed, grams: _send(packed, grams, parts),
        "part bigint, shard bigint, rows binary, nth array<int>, least array<bigint>, most array<bigint>")
    answers = written(phrases.repartition(tasks, "part").mapInArrow(
        _answer, "shard bigint, nth int, first int, last int, owner bigint"))
    kept = by_shard.cogroup(answers.groupBy("shard")).applyInPandas(
        _remove, "id bigint, n_bytes bigint, starts array<bigint>, ends array<bigint>, kept_sha256 string")
    return kept.select(F.when(F.col("id") < NOBODY, F.col("id")).alias(id_col), "n_bytes", "starts", "ends", "kept_sha256")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats smaller documents, and a digest of what is left."""
    spans = find_repeats(table(spark, folder, "documents"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return spans.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), "kept_sha256")
