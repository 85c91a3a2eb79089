"""Secret scans: find credentials in texts by keyword first, then by pattern near the keyword, then by checksum."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of span in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "github", "npm", "private_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX_24 = re.compile(r"[0-9a-f]{24,}")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----")
#: Keywords, lower-cased, and the kind whose pattern is tried where one starts.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign", "api_key": "assign",
    "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
    "npm_": "npm", "-----begin ": "private_key",
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def has_checksum(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in base 62, six digits."""
    value = 0
    for c in check:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


def _accepts(kind: str, found: re.Match) -> bool:
    if kind == "assign":
        return len(found[2]) >= 6
    if kind == "access":
        return len(found[0]) >= 20
    return kind == "private_key" or has_checksum(found[1], found[2])


PATTERNS = {"assign": ASSIGN, "access": ACCESS, "github": GITHUB, "npm": NPM, "private_key": PRIVATE_KEY}


def keyword_automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        words.add_word(word, (len(word), kind))
    words.make_automaton()
    return words


def find_secrets(text: str, words: ahocorasick.Automaton) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every span in code points, by start and then kind.

    Per kind the leftmost match wins and spans never overlap: a match also uses up its
    text when it is then rejected for its length or checksum.
    """
    spans, free = [], dict.fromkeys(KINDS, 0)
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only, so positions stay
    for last, (size, kind) in words.iter(lowered):
        start = last - size + 1
        if start >= free[kind] and (found := PATTERNS[kind].match(text, start)):
            free[kind] = found.end()
            if _accepts(kind, found):
                spans.append((start, kind, found.end()))
    spans += [(m.start(), "hex", m.end()) for m in HEX_24.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def secret_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``(start, kind, end)``, for every document row.

    Whole texts are scanned; a NULL text is empty and has no secrets. Repeated rows are
    scanned each; other columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = keyword_automaton()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        for batch in batches:
            found = [
                [{"start": i, "kind": k, "end": j} for i, k, j in find_secrets(t.as_py() or "", words)] for t in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, secrets array<struct<start: long, kind: string, end: long>>"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document, without the secrets themselves."""
    found = secret_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans")
    )
