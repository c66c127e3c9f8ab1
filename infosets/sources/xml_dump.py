"""Wiki dump records: one ``<page>`` element per row, parsed with a declared schema.

Each record is parsed by Spark's built-in ``from_xml`` with an explicit
schema (no inference), so the parse is a projection inside the scan's task.
Numbers and times are read as strings and converted afterwards: a page whose
``ns`` is not a number is still a page, with a null there.
Records that are null or not one well-formed ``page`` element are set aside
with their shard and offset instead of failing the job or disappearing.
Revisions are exploded with their position in the record; a revision that
lands in several rows (exact copies, re-deliveries, the next shard) is kept
once, at its first occurrence in document order (shard name, byte offset,
revision position) or, for streams, arrival order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infosets.session import materialize_small, spread

_REVISION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("contributor", T.StructType([
        T.StructField("username", T.StringType()),
        T.StructField("ip", T.StringType()),
    ])),
    T.StructField("text", T.StructType([
        T.StructField("_VALUE", T.StringType()),
        T.StructField("_deleted", T.StringType()),
    ])),
])

PAGE_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("ns", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("revision", T.ArrayType(_REVISION)),
])

# A record is parsed inside a made root element, where several pages in it would show.
_RECORD_SCHEMA = T.StructType([
    T.StructField("page", T.ArrayType(PAGE_SCHEMA)),
    T.StructField("_corrupt_record", T.StringType()),
])

# Surrounding whitespace of the text is content and must survive the parse.
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

RECORD_KEYS = ["shard", "byte_offset", "ingested_at", "page_id"]


# Comments and processing instructions, with CDATA sections kept as they are (group 1).
_NOT_CONTENT = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--[^-]*+(?:-[^-]++)*+-->|<\?.*?\?>"
_TEXT_START = r"(<text(?:\s[^<>]*+)?(?<!/)>)"
# The parser drops texts of white space only, so every text starts with this mark while it is parsed.
_TEXT_MARK = "\ue000\uf8ff"


def _content(xml: Column) -> Column:
    """The record without comments, processing instructions and white space around it."""
    # Searching for them is slow beside the parse, and few records hold any.
    bare = F.when(xml.contains("<!--") | xml.contains("<?"), F.regexp_replace(xml, _NOT_CONTENT, "$1")).otherwise(xml)
    return F.btrim(bare, F.lit(" \t\n\x0b\f\r"))


def _revision_columns() -> list[Column]:
    """Typed columns of the exploded revision ``rev``; what cannot be converted is null."""
    text = F.replace(F.col("rev.text._VALUE"), F.lit(_TEXT_MARK), F.lit(""))
    return [
        F.col("rev.id").try_cast("bigint").alias("rev_id"), F.col("page_id").try_cast("bigint").alias("page_id"), "title",
        F.col("ns").try_cast("int").alias("ns"),
        F.try_to_timestamp("rev.timestamp", F.lit("yyyy-MM-dd'T'HH:mm:ssX")).alias("rev_ts"),
        F.coalesce("rev.contributor.username", "rev.contributor.ip").alias("contributor"),
        F.nullif(text, F.lit("")).alias("text"),
    ]


def parse_page_records(records: DataFrame) -> DataFrame:
    """Parse every record: adds ``page`` (struct), ``bad_reason`` (null when good) and ``_row``.

    ``bad_reason`` is ``'null'`` for a null record and ``'malformed'`` when
    the text is not one well-formed ``page`` element.  ``_row`` tells apart
    records that are exact copies of each other; it is stable for a given
    input layout, so recomputing a lost partition gives the same ids.
    """
    # The id is taken on the scan's own partitions, before any shuffle, where row order is fixed.
    numbered = spread(records.withColumn("_row", F.monotonically_increasing_id()))
    marked = F.concat(F.lit("<r>"), F.regexp_replace("_content", _TEXT_START, f"$1{_TEXT_MARK}"), F.lit("</r>"))
    parsed = numbered.withColumn("_content", _content(F.col("xml"))) \
        .withColumn("_record", F.from_xml(marked, _RECORD_SCHEMA, _XML_OPTIONS))
    # Beside one page that the record starts and ends with, there is room for nothing else.
    # The usual tags are looked for first, as regular expressions take much longer.
    content = F.col("_content")
    starts = content.startswith("<page>") | content.rlike(r"^<page[\s>]")
    ends = content.endswith("</page>") | content.rlike(r"</page\s*>\z")
    one_page = (starts & ends & (F.size("_record.page") == 1)) | (content.endswith("/>") & content.rlike(r"^<page(\s[^<>]*+)?/>\z"))
    malformed = F.col("_record._corrupt_record").isNotNull() | ~F.coalesce(one_page, F.lit(False))
    reason = F.when(F.col("xml").isNull(), F.lit("null")).when(malformed, F.lit("malformed"))
    return parsed.select(*records.columns, "_row", F.get("_record.page", F.lit(0)).alias("page"), reason.alias("bad_reason"))


def parsed_once(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``parse_page_records`` without the records' text, or only its columns ``keep``, persisted for all that reads it.

    Conditions on rows that are not persisted are moved below the step that spreads the records, where each of them
    parses every record again, in as few tasks as the scan has.
    """
    parsed = parse_page_records(records)
    return (parsed.select(*keep) if keep else parsed.drop("xml")).persist(StorageLevel.MEMORY_AND_DISK)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad records, one row per distinct (shard, byte_offset, ingested_at): keys and reason."""
    bad = parsed.where(F.col("bad_reason").isNotNull())
    return bad.select(*RECORD_KEYS, F.col("bad_reason").alias("reason")) \
        .dropDuplicates(["shard", "byte_offset", "ingested_at"])


def revision_rows(parsed: DataFrame) -> DataFrame:
    """One row per revision of every good record, and one without a revision for each other record.

    The columns are those of ``revisions`` and ``bad_reason``; the ``page_id`` of a bad record is the one it came with.
    So a single pass over the records serves both ``quarantine`` and ``good_revisions``.
    """
    good = F.col("bad_reason").isNull()
    exploded = parsed.select("shard", "byte_offset", "ingested_at", "_row", "bad_reason",
                             F.when(good, F.col("page.id")).otherwise(F.col("page_id").cast("string")).alias("page_id"),
                             F.col("page.title").alias("title"), F.col("page.ns").alias("ns"),
                             F.posexplode_outer(F.when(good, F.col("page.revision"))).alias("rev_pos", "rev"))
    return exploded.select(*_revision_columns(), "shard", "byte_offset", "ingested_at",
                           F.col("rev_pos").cast("int").alias("rev_pos"), "_row", "bad_reason")


def good_revisions(rows: DataFrame) -> DataFrame:
    """The revisions among ``revision_rows``."""
    return rows.where(F.col("bad_reason").isNull() & F.col("rev_id").isNotNull()).drop("bad_reason")


def revisions(parsed: DataFrame) -> DataFrame:
    """One row per revision of every good record, with its order keys.

    Columns: ``rev_id, page_id, title, ns, rev_ts, contributor, text,
    shard, byte_offset, ingested_at, rev_pos, _row``.  ``text`` is the decoded
    character data (null for empty, self-closed or deleted elements).
    """
    return good_revisions(revision_rows(parsed.where(F.col("bad_reason").isNull())))


# Lists of redundant copies up to this many keys are broadcast into the anti join that drops them.
COPIES_BROADCAST_MAX = 5_000_000


def first_copies(revs: DataFrame, order: list[str]) -> DataFrame:
    """Keep each revision id once: its copy that comes first under ``order``.

    Only keys move: a key-only aggregation finds, for every revision with
    several copies, the copies that are not first, and an anti join drops
    them (broadcast while that list is within a checked bound).  Revision
    text is never shuffled for de-duplication.
    """
    rank_key = F.struct(*[F.col(c) for c in order], F.col("_row"))
    keys = revs.select("rev_id", "_row", "rev_pos", rank_key.alias("_k"))
    firsts = keys.groupBy("rev_id").agg(F.min("_k").alias("_first"), F.count(F.lit(1)).alias("_copies")) \
        .where(F.col("_copies") > 1).select("rev_id", "_first")
    extra = keys.join(firsts, "rev_id").where(F.col("_k") != F.col("_first")).select("_row", "rev_pos")
    extra = materialize_small(extra, COPIES_BROADCAST_MAX)
    drop = F.broadcast(extra) if extra.count() <= COPIES_BROADCAST_MAX else extra
    return revs.join(drop, ["_row", "rev_pos"], "left_anti")


DOCUMENT_ORDER = ["shard", "byte_offset", "rev_pos"]
ARRIVAL_ORDER = ["ingested_at", "shard", "byte_offset", "rev_pos"]


def documents(revs: DataFrame) -> DataFrame:
    """Revisions whose text holds at least one character: the documents to clean."""
    return revs.where(F.length(F.coalesce(F.col("text"), F.lit(""))) >= 1)


def read_dump_records(spark: SparkSession, path: str) -> DataFrame:
    """Read XML dump files as one row per page: ``shard, byte_offset, ingested_at, page_id, xml``.

    ``shard`` is the file's name, or its folder's where a job wrote it as ``<name>/part-...``.  ``byte_offset`` only
    orders the pages of a file.  Files are cut at every ``</page>``, which well-formed text content cannot hold, so
    that a large file is read by many tasks; comments and CDATA sections must not hold it either.
    """
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # A task reads at most one block's bytes, so a row's number in its task stays below the next block's start.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    pieces = spark.read.option("lineSep", "</page>").option("recursiveFileLookup", "true").text(path).select(
        F.regexp_extract(file, r"([^/]+)(?:/part-[^/]*)?\z", 1).alias("shard"),
        (F.col("_metadata.file_block_start") + row).alias("byte_offset"),
        F.regexp_extract("value", r"(?s)<page(?=[\s>]).*", 0).alias("page"))
    return pieces.where("page != ''").select(
        "shard", "byte_offset", F.lit(None).cast("timestamp").alias("ingested_at"),
        F.lit(None).cast("bigint").alias("page_id"), F.concat("page", F.lit("</page>")).alias("xml"))
