"""Find credentials in texts, and confirm encoded ones by what they decode to."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import tables

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
TOKEN_MIDDLE = re.compile(r"\.[A-Za-z0-9_-]+\.")
HEX_BYTES = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{2}){24,}(?![0-9A-Za-z])")
LINE_BREAK = re.compile(r"\r?\n|(?:\\+r)?\\+n")
"""A line break, or one escaped as in JSON strings."""
BASE64 = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/](?:[A-Za-z0-9+/]|\r?\n(?=[A-Za-z0-9+/=])){31,}={0,2}")
ESCAPED_BASE64 = re.compile(
    r"(?:(?<=\\n)|(?<![A-Za-z0-9+/])(?!(?<=\\)n))[A-Za-z0-9+/]"
    rf"(?:[A-Za-z0-9+/]|(?:{LINE_BREAK.pattern})(?=[A-Za-z0-9+/=])){{31,}}={{0,2}}"
)
"""The same with escaped line breaks, whose letter is no part of the base64 text; slower."""
KEY_START = re.compile(r"M[A-P]|AAAA[A-Z](?:3NzaC1|2VjZHNh|nNrL)|b3BlbnNzaC1r")
"""Base64 of the first bytes of a DER sequence, of an SSH public key and of an SSH private key."""

KINDS = ("assign", "access", "hex", "signed_token", "private_key", "public_key")
"""Kinds of finding; spans that start together are listed in this order."""
SSH_NAMES = re.compile(rb"(ssh-(rsa|dss|ed25519)|ecdsa-sha2-nistp\d+|sk-[\w@.-]+)$")
SSH_PRIVATE_MAGIC = b"openssh-key-v1\x00"

Span = tuple[str, int, int]


def pattern_spans(text: str) -> Iterator[Span]:
    """Assigned passwords, access key ids and long hexadecimal strings."""
    if ":" in text or "=" in text:
        for found in ASSIGNED.finditer(text):
            if len(found[2]) >= 6:
                yield "assign", *found.span()
    for found in ACCESS.finditer(text):
        if len(found[0]) >= 20:
            yield "access", *found.span()
    for found in HEX.finditer(text):
        yield "hex", *found.span()


def _decoded(text: str) -> bytes:
    """The bytes of base64 text in either alphabet, padded or not; empty if it isn't base64."""
    plain = LINE_BREAK.sub("", text).replace("=", "").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4))
    except binascii.Error:
        return b""


def _der_element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the DER element at ``at``, if it fits into ``data``."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or start + width > len(data):
            return None
        size, start = int.from_bytes(data[start : start + width], "big"), start + width
    return (tag, start, start + size) if start + size <= len(data) else None


def _der_key(data: bytes) -> str | None:
    """Kind of key in a DER sequence whose nested lengths add up exactly."""
    outer = _der_element(data, 0)
    if outer is None or outer[0] != 0x30 or outer[2] != len(data):
        return None
    tags, at = [], outer[1]
    while at < outer[2]:
        inner = _der_element(data, at)
        if inner is None:
            return None
        tags.append(inner[0])
        at = inner[2]
    if tags[:1] == [0x02] and len(tags) >= 3:  # version or modulus first, then more numbers or an algorithm
        return "private_key"
    return "public_key" if tags in ([0x30, 0x03], [0x02, 0x02]) else None


def _ssh_key(data: bytes) -> str | None:
    """Kind of key in the length-prefixed fields that SSH uses."""
    if data.startswith(SSH_PRIVATE_MAGIC):
        return "private_key"
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4], "big")
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return "public_key" if at == len(data) and len(fields) >= 2 and SSH_NAMES.match(fields[0]) else None


def _key_ends(data: bytes) -> list[int]:
    """Where a key at the start of the data can end by its own length fields."""
    if data[:1] == b"\x30":
        outer = _der_element(data, 0)
        return [outer[2]] if outer else []
    private = data.startswith(SSH_PRIVATE_MAGIC)
    ends, at, fields = [], len(SSH_PRIVATE_MAGIC) if private else 0, 0
    while at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        fields += 1
        if private and fields == 3:
            at += 4  # the number of keys
        if at <= len(data) and fields >= (5 if private else 2):
            ends.append(at)
    return ends[::-1]


def _keys_in_lines(text: str) -> Iterator[Span]:
    """Keys that take up some whole lines of a base64 text, beside lines that are something else."""
    breaks = [found.span() for found in LINE_BREAK.finditer(text)]
    starts, ends = [0, *(b for _, b in breaks)], [*(a for a, _ in breaks), len(text)]
    # Base64 characters up to the end of each line.
    sizes = list(accumulate(len(text[a:b].rstrip("=")) for a, b in zip(starts, ends, strict=True)))
    line_of = {size: i for i, size in enumerate(sizes)}
    plain, done = LINE_BREAK.sub("", text).rstrip("="), 0
    for i, start in enumerate(starts):
        if start < done or not KEY_START.match(text, start):
            continue
        before = sizes[i - 1] if i else 0
        rest = plain[before:]
        for size in _key_ends(base64.b64decode((rest + "AAA")[: (len(rest) + 3) // 4 * 4])):
            last = line_of.get(before + -(-size * 4 // 3))
            if last is None:
                continue
            data = _decoded(text[start : ends[last]])
            if kind := _der_key(data) or _ssh_key(data):
                done = ends[last]
                yield kind, start, done
                break


def _signs(header: str) -> bool:
    """Whether a token's first part is a JSON object that names its signing algorithm."""
    try:
        return isinstance(found := json.loads(_decoded(header)), dict) and isinstance(found.get("alg"), str)
    except (ValueError, RecursionError):
        return False


def confirmed_spans(text: str) -> Iterator[Span]:
    """Signed tokens and keys whose decoded bytes have the structure of one."""
    if TOKEN_MIDDLE.search(text):
        for found in SIGNED_TOKEN.finditer(text):
            if _signs(found[1]):
                yield "signed_token", *found.span()
    for found in (ESCAPED_BASE64 if "\\n" in text else BASE64).finditer(text):
        data = _decoded(found[0])
        if kind := _der_key(data) or _ssh_key(data):
            yield kind, *found.span()
        elif LINE_BREAK.search(found[0]):
            for kind, start, end in _keys_in_lines(found[0]):
                yield kind, found.start() + start, found.start() + end
    for found in HEX_BYTES.finditer(text):
        data = bytes.fromhex(found[0])
        if kind := _der_key(data) or _ssh_key(data):
            yield kind, *found.span()


def secret_spans(text: str | None) -> list[Span]:
    """All findings of a text by start, then kind; positions count characters, the end is exclusive."""
    text = text or ""
    found = {*pattern_spans(text), *confirmed_spans(text)}
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def redacted(text: str | None) -> str | None:
    """The text with each secret replaced by its kind in square brackets; overlapping ones become one."""
    parts, at = [], 0
    for kind, start, end in secret_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def find_secrets(text: Column) -> Column:
    """Array of ``kind``, ``start`` and ``end`` of the secrets in a text column; a null or empty text has none."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def found(column: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(x.as_py())] for x in column]
        return pa.array(rows, pa.list_(span))

    return found(text)


def redact(docs: DataFrame) -> DataFrame:
    """The same documents with the secrets in ``text`` replaced and ``n_chars`` counted anew.

    Null and empty texts, and all other columns, stay as they are.
    """

    @F.arrow_udf("string")
    def cleaned(column: pa.Array) -> pa.Array:
        return pa.array([redacted(x.as_py()) for x in column], pa.string())

    out = docs.withColumn("text", cleaned("text"))
    counted = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return out.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(counted))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of the secrets of every document.

    ``spans`` lists all as ``kind:start:end`` and ``base_sha256`` is the hash of
    the list of those found by pattern alone. Columns besides ``doc_id`` and
    ``text`` are ignored.
    """
    found = docs.select("doc_id", find_secrets(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(tables.read(spark, data_dir, "documents"))
