"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Patterns give the well-formed ones.  A character tagger, trained on those and on looser spellings of them, adds
spans that no pattern covers.  It reads overlapping windows around digits and at signs, without one of which none
of the four kinds is possible.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.llm.shards import text_shards, with_columns
from infosets.llm.span_tagger import WINDOW, SpanTagger, encode
from infosets.session import table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
# The most that an address with blanks around its signs can span.
LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]++\s?@\s?[\w-]+(?:\s?\.\s?[\w-]+)*")
# Pieces of texts to train on, and what one with personal data holds.
PIECE = "(?s).{1,2000}"
LIKELY = r"@|([0-9][ ().-]{0,2}){8}"
SPANS = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = [int(c) for c in reversed(_digits(text))]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, each found from its at sign, which takes long words in one step."""
    floor, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = floor + len(text[floor:at].rstrip(LOCAL))
        floor = at + 1
        if domain and start < at:
            yield "email", start, domain.end()
            floor = domain.end()
        at = text.find("@", floor)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data by kind and start; a match that fails its kind's test is dropped."""
    spans = list(_emails(text))
    if re.search("[0-9]", text):
        tests: tuple[tuple[str, re.Pattern, Callable[[str], bool]], ...] = (
            ("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, lambda x: 9 <= len(_digits(x)) <= 15))
        spans += [(kind, m.start(), m.end()) for kind, p, ok in tests for m in p.finditer(text) if ok(m[0])]
    return spans


def window_starts(text: str) -> list[int]:
    """Starts of windows, each half over the next, that cover every address and the neighbourhood of every digit and at sign."""
    half = WINDOW // 2
    cells = {m.start() // half for m in SIGN.finditer(text)}
    cells |= {c - 1 for c in cells if c}
    for m in LOOSE_EMAIL.finditer(text) if "@" in text else ():
        cells.update(range(max(m.start() - 2, 0) // half, m.end() // half + 1))
    return [c * half for c in sorted(cells)]


def _windows(codes: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.concatenate((codes, np.zeros(WINDOW, np.int64)))
    return padded[np.array(starts)[:, None] + np.arange(WINDOW)]


def loosen(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """Rewrite some spans in ways that patterns miss: blanks around signs, phone numbers without a plus."""
    out, found, last = [], [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < last:
            continue
        said = text[start:end]
        if rng.random() < 0.5:
            said = {"email": said.replace("@", " @ "), "ip": said.replace(".", " . "),
                    "card": ".".join(re.findall(".{1,4}", _digits(said))), "phone": said.lstrip("+")}[kind]
        out.append(text[last:start])
        at = sum(map(len, out))
        out.append(said)
        found.append((kind, at, at + len(said)))
        last = end
    return "".join(out) + text[last:], found


def training_texts(docs: DataFrame, text_col: str = "text", max_texts: int = 500, seed: int = 11) -> DataFrame:
    """About ``max_texts`` distinct pieces with a digit or at sign, drawn by hash from texts of any length.

    Half of them, where there are as many, hold something like an address or a long number.
    """
    pieces = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(PIECE), F.lit(0))).alias("text"))
    pieces = pieces.where(F.col("text").rlike("[0-9@]")).select(
        "text", F.col("text").rlike(LIKELY).alias("likely"), F.xxhash64(F.lit(seed), "text").alias("draw"))
    counts = pieces.groupBy("likely").agg(F.approx_count_distinct("draw").alias("n")).collect()
    share = {r["likely"]: max_texts / 2 / max(r["n"], 1) for r in counts}
    drawn = F.pmod("draw", F.lit(1 << 30)) / (1 << 30) < F.when(F.col("likely"), share.get(True, 0.0)).otherwise(share.get(False, 0.0))
    return pieces.where(drawn).select("draw", "text").distinct().orderBy("draw", "text").select("text")


def fit_tagger(docs: DataFrame, text_col: str = "text", max_texts: int = 500, seed: int = 11) -> SpanTagger:
    """Train the tagger on ``training_texts``, labelled by the patterns.

    Each is read as it is and, if it holds spans, twice with some of them loosened.
    """
    few = training_texts(docs, text_col, max_texts, seed).toLocalIterator()
    rng, tagger = np.random.default_rng(seed), SpanTagger(KINDS)
    ids, gold = [], []
    for row in few:
        spans = pattern_spans(row["text"])
        for text, own in ((row["text"], spans), *(loosen(row["text"], spans, rng) for _ in range(2 if spans else 0))):
            tags = np.zeros(len(text) + WINDOW, np.int64)
            for kind, start, end in own:
                tags[start:end] = 2 * KINDS.index(kind) + 2
                tags[start] -= 1
            starts = window_starts(text)
            ids.append(_windows(encode(text), starts))
            gold.append(tags[np.array(starts)[:, None] + np.arange(WINDOW)])
    if ids:
        tagger.fit(np.concatenate(ids), np.concatenate(gold))
    return tagger


def _plausible(kind: str, text: str) -> bool:
    """Whether an added span can be what its tag says."""
    if kind == "email":
        return bool(re.fullmatch(r"[\w.%+-]+\s?@\s?[\w-]+(\s?\.\s?[\w-]+)+", text))
    if kind == "ip":
        return _is_ip(re.sub(r"\s", "", text)) if re.fullmatch(r"[0-9.\s]+", text) else False
    return _is_card(text) if kind == "card" else 9 <= len(_digits(text)) <= 15 and bool(re.search(r"[ ().-]", text))


def _tidied(text: str, kind: str, start: int, end: int) -> Span:
    """A tagged span without blanks at its ends; an address with all of its local part."""
    said = text[start:end]
    start, end = end - len(said.lstrip()), start + len(said.rstrip())
    while kind == "email" and start and text[start - 1] in LOCAL:
        start -= 1
    return kind, start, end


def added_spans(texts: list[str], known: list[list[Span]], tagger: SpanTagger) -> list[list[Span]]:
    """What the tagger finds beside the known spans.

    Tags of neighbouring windows are joined in the middle of their overlap, so that a span may cross windows.  Spans
    are read from joined and from single windows and count where these hold them whole with a margin or at the text's
    edge.  Where readings disagree, the longer span wins; spans that touch a known one or are no plausible value are dropped.
    """
    starts = [window_starts(t) for t in texts]
    out: list[list[Span]] = [[] for _ in texts]
    cuts = [_windows(encode(t), s) for t, s in zip(texts, starts) if s]
    if not cuts:
        return out
    owner = [(d, s) for d, each in enumerate(starts) for s in each]
    windows = np.concatenate(cuts)

    def read(d: int, at: int, tags: np.ndarray) -> None:
        for kind, a, b in tagger.spans(tags):
            if (a > 1 or at == 0) and (b < len(tags) - 1 or at + len(tags) >= len(texts[d])) and at + b <= len(texts[d]):
                out[d].append((kind, at + a, at + b))

    # Neighbouring windows with tags: where each starts, and its tags.
    chain: list[tuple[int, int, np.ndarray]] = []

    def read_chain() -> None:
        if len(chain) > 1:
            seam = WINDOW // 4
            inner = [tags[seam:-seam] for _, _, tags in chain[1:-1]]
            read(*chain[0][:2], np.concatenate((chain[0][2][:-seam], *inner, chain[-1][2][seam:])))
        chain.clear()

    for first in range(0, len(windows), 4096):
        tags = tagger.tag(windows[first:first + 4096])
        for row in np.flatnonzero(tags.any(axis=1)):
            d, at = owner[first + row]
            read(d, at, tags[row])
            if chain and chain[-1][:2] != (d, at - WINDOW // 2):
                read_chain()
            chain.append((d, at, tags[row]))
    read_chain()
    for d, found in enumerate(out):
        taken = [(a, b) for _, a, b in known[d]]
        out[d] = []
        for kind, a, b in sorted({_tidied(texts[d], *s) for s in found}, key=lambda s: (s[1] - s[2], s)):
            if all(b <= x or y <= a for x, y in taken) and _plausible(kind, texts[d][a:b]):
                taken.append((a, b))
                out[d].append((kind, a, b))
    return out


def find_personal_data(docs: DataFrame, tagger: SpanTagger, text_col: str = "text") -> DataFrame:
    """Add ``pattern_spans`` and ``tagged_spans``: kind, start and end in code points, end exclusive.

    Spans are ordered by kind (email, ip, card, phone) and start.  Null texts count as empty.  Existing
    columns of the two names are replaced.
    """
    own = docs.drop("pattern_spans", "tagged_spans")
    empty = F.array().cast(SPANS)
    schema = own.select("*", empty.alias("pattern_spans"), empty.alias("tagged_spans")).schema
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def column(spans: list[list[Span]]) -> pa.Array:
        ordered = [sorted(s, key=lambda x: (KINDS.index(x[0]), x[1])) for s in spans]
        return pa.array([[dict(zip(("kind", "start", "end"), x)) for x in s] for s in ordered], kind)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_shards(batches, text_col):
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            known = [pattern_spans(t) for t in texts]
            yield with_columns(batch, {"pattern_spans": column(known),
                                       "tagged_spans": column(added_spans(texts, known, shared.value))})

    return own.mapInArrow(find, schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the well-formed values, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_tagger(docs))
    kinds = F.col("pattern_spans.kind")
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    ranked = F.transform(F.concat("pattern_spans", "tagged_spans"), lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s.kind), s.start, s.end, s.kind.alias("kind"), s.start.alias("a"), s.end.alias("b")))
    joined = lambda spans, a, b: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s[a], s[b])), ",")
    return found.select("doc_id", *count, F.sha2(joined("pattern_spans", "start", "end"), 256).alias("base_sha256"),
                        joined(F.array_sort(ranked), "a", "b").alias("spans"))
