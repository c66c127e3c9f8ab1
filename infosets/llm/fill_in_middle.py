"""Fill-in-the-middle examples: a text is cut twice and its middle moves to the end, for a model to learn to insert.

Cuts fall between units, a word with the white space before it, so that no word is torn.  Their places are drawn as
ranks among a text's units, while the text itself is cut by code points.  An indexable skip list translates one into
the other: its lowest lane has one node for each unit, every lane above one for ``STRIDE`` nodes below it, and every
node carries how many units and how many code points it spans.  A descent that adds up both widths reaches any rank in
a few steps a lane.  Only the two offsets come back from the tasks' Python workers; the text is put together by Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.llm.shards import byte_slices
from infosets.session import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Nodes of a lane that one node of the lane above spans.
STRIDE = 32
SPACE = np.zeros(256, bool)
SPACE[[*range(0x09, 0x0E), 0x20]] = True


class UnitLanes:
    """The skip list over the units of one text, given as UTF-8 bytes."""

    def __init__(self, text: np.ndarray):
        space = SPACE[text]
        # A unit ends with its word; white space behind the last word is a unit of its own.
        ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
        if len(text) and space[-1]:
            ends = np.append(ends, len(text))
        before = np.append(0, ends[:-1])
        chars = np.add.reduceat((text & 0xC0) != 0x80, before, dtype=np.int64) if len(ends) else np.zeros(0, np.int64)
        self.units = len(ends)
        self.lanes = [(np.ones(self.units, np.int64), chars)]
        while len(self.lanes[-1][0]) > STRIDE:
            starts = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(widths, starts) for widths in self.lanes[-1]))

    def offset(self, rank: int) -> int:
        """The number of code points in the first ``rank`` units."""
        node = passed = chars = 0
        for unit_widths, char_widths in reversed(self.lanes):
            node *= STRIDE
            while node < len(unit_widths) and passed + unit_widths[node] <= rank:
                passed += int(unit_widths[node])
                chars += int(char_widths[node])
                node += 1
        return chars


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """``n, start, end`` for each text: its units and the code points before its middle and before its suffix."""
    out = []
    for text, a, b in zip(byte_slices(texts), first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)):
        lanes = UnitLanes(text)
        ranks = sorted((int(a) % (lanes.units + 1), int(b) % (lanes.units + 1)))
        out.append((lanes.units, lanes.offset(ranks[0]), lanes.offset(ranks[1])))
    columns = np.array(out, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "start", "end"])


def _draws(seed: int, id_col: str) -> list[Column]:
    """Four numbers below 2**32 that depend on nothing but the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to ``docs``.

    Of 100 documents, ``rate`` are cut; of 100 cut ones, ``suffix_first`` take the form ``spm`` (suffix, prefix,
    middle), the others ``psm``.  The rest is ``plain`` and keeps its text, as do empty texts and those that hold one of
    the markers, so that ``restored`` always finds the parts again; their lengths are null.  A null text counts
    as empty.  Rows that share id and text are cut alike, a null id counts as an empty one.  Existing columns of
    these names are replaced, other columns stay as they are.
    """
    cuts = F.arrow_udf(_cuts, "struct<n:bigint,start:bigint,end:bigint>")
    given = F.coalesce(F.col(text_col), F.lit(""))
    first, second, cut, order = _draws(seed, id_col)
    marked = F.contains(given, F.lit(PREFIX)) | F.contains(given, F.lit(SUFFIX)) | F.contains(given, F.lit(MIDDLE))
    form = (F.when((given == "") | marked | (cut % 100 >= rate), "plain")
            .when(order % 100 < suffix_first, "spm").otherwise("psm"))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), cuts(given, first, second).alias("cut"),
                        form.alias("form"))
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    start, end = F.col("cut.start").cast("int"), F.col("cut.end").cast("int")
    prefix, middle = F.substring(text, F.lit(1), start), F.substring(text, start + 1, end - start)
    suffix = F.substring(text, end + 1, F.length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    was_cut = F.col("form") != "plain"
    new = {"n_units": F.col("cut.n"), "form": F.col("form"), "prefix_chars": F.when(was_cut, F.col("cut.start")),
           "middle_chars": F.when(was_cut, F.col("cut.end") - F.col("cut.start")), "output": output}
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in new]
    return found.select(*own, *[column.alias(name) for name, column in new.items()])


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    rest = "(?s)^{}(.*){}(.*){}(.*)$"
    return (F.when(form == "plain", output)
            .when(form == "psm", F.regexp_replace(output, rest.format(PREFIX, SUFFIX, MIDDLE), "$1$3$2"))
            .otherwise(F.regexp_replace(output, rest.format(SUFFIX, PREFIX, MIDDLE), "$2$3$1")))


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for infilling, with digests of the example and of the text restored from it."""
    made = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
