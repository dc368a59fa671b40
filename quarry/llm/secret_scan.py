"""Find secrets in whole texts and confirm them by their structure.

Assignments, access keys and runs of hex digits are told by their form alone.
Signed tokens and private keys are only reported once decoded: a token's
header must name its signature, and a key's nested lengths must fill each
other exactly. These lengths also say where a key ends, however its lines are
wrapped.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.positions import WideCharacters
from quarry.llm.substring_dedup import joined_texts
from quarry.llm.tokens import by_bytes

KINDS = ("assign", "access", "hex", "signed_token", "private_key")
BATCH_BYTES = 4 << 20
TEXT_END = "\0"  # no pattern reads over it

ASSIGN = re.compile(rb"""(?:passw(?:or)?d|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([a-z0-9+/_.=-]++)""")  # on lower-cased text
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}+")
HEX = re.compile(rb"[0-9a-f]{16,}+")
SIGNED = re.compile(rb"(eyJ(?<![A-Za-z0-9_-]...)[A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)\.[A-Za-z0-9_-]++")
OPENSSH = b"openssh-key-v1\0"
# Where a key may start: base64 of a DER sequence or of the OpenSSH name, or a sequence in hex digits.
KEY_START = re.compile(rb"M[A-P](?=[A-Za-z0-9+/]{38})(?:(?<![A-Za-z0-9+/=]..)|(?<=\\n..))|b3BlbnNzaC1rZXktdjEA")
HEX_KEY_START = re.compile(rb"30(?=[0-9A-Fa-f]{60})(?<![0-9A-Fa-f]..)")
BASE64, HEX_DIGITS = re.compile(rb"[A-Za-z0-9+/]+"), re.compile(rb"[0-9A-Fa-f]+")
LINE_WRAP = re.compile(rb"\r?\n|(?:\\r)?\\n")  # also as written inside a quoted string
MAX_KEY_BYTES = 1 << 14  # an RSA key of 16,384 bits takes under 10,000
PASSWORD_BASED = bytes.fromhex("2a864886f70d0105")  # object identifiers of encrypted keys start so

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 2, 4, 6, 0x30


def elements(der: bytes) -> list[tuple[int, bytes]]:
    """Tags and values of DER elements that fill ``der`` exactly; none if their lengths don't."""
    found, at = [], 0
    while at < len(der):
        size = element_size(der[at:at + 6])
        if not size or at + sum(size) > len(der):
            return []
        found.append((der[at], der[at + size[0]:at + sum(size)]))
        at += sum(size)
    return found


def element_size(start: bytes) -> tuple[int, int] | None:
    """Bytes of an element's tag and length, and of its value."""
    if len(start) < 2:
        return None
    if start[1] < 0x80:
        return 2, start[1]
    n = start[1] & 0x7F
    return (2 + n, int.from_bytes(start[2:2 + n])) if 0 < n <= 4 and len(start) >= 2 + n else None


def is_private_key(der: bytes) -> bool:
    """Whether a DER sequence is laid out as a private key: RSA, DSA, elliptic curve, or any kind in PKCS #8."""
    parts = elements(elements(der)[0][1]) if elements(der) else []
    tags = [tag for tag, _ in parts]
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:
        return parts[0][1] in (b"\0", b"\1") and [tag for tag, _ in elements(parts[1][1])[:1]] == [OBJECT_ID]
    if tags == [SEQUENCE, OCTETS]:
        return any(tag == OBJECT_ID and value.startswith(PASSWORD_BASED) for tag, value in elements(parts[0][1]))
    if tags[:2] == [INTEGER, OCTETS]:
        return parts[0][1] == b"\1" and len(parts[1][1]) >= 16
    return tags in ([INTEGER] * 6, [INTEGER] * 9) and parts[0][1] == b"\0"


def openssh_size(key: bytes) -> int:
    """Bytes of an OpenSSH private key; 0 if its fields don't lie in each other as they must."""
    at = len(OPENSSH)

    def field() -> bytes:
        nonlocal at
        at += 4 + int.from_bytes(key[at:at + 4])
        return key[at - 4:at] if at <= len(key) else b""

    cipher, _, _ = field(), field(), field()
    n_keys, at = int.from_bytes(key[at:at + 4]), at + 4
    if not cipher or n_keys != 1:
        return 0
    return at if field() and field() else 0


def key_size(key: bytes) -> int:
    """Bytes of the private key that ``key`` starts with; 0 if there is none."""
    if key.startswith(OPENSSH):
        return openssh_size(key)
    size = element_size(key[:6])
    return sum(size) if size and sum(size) <= len(key) and is_private_key(key[:sum(size)]) else 0


def encoded(data: bytes, start: int, digits: re.Pattern, most: int) -> tuple[bytes, int]:
    """Up to ``most`` digits from ``start`` on without the line ends between them, and where they end."""
    parts, at, end = [], start, start
    while most and (run := digits.match(data, at, at + most)):
        parts.append(run[0])
        most, end = most - len(run[0]), run.end()
        wrap = LINE_WRAP.match(data, end)
        if not wrap:
            break
        at = wrap.end()
    return b"".join(parts), end


def from_base64(text: bytes) -> bytes:
    text = text[:-1] if len(text) % 4 == 1 else text
    return base64.b64decode(text + b"=" * (-len(text) % 4))


def private_keys(data: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in base64 or hex digits."""
    for start in KEY_START.finditer(data):
        head = from_base64(data[start.start():start.start() + 8])
        size = element_size(head)
        if head[0] == SEQUENCE and not (size and sum(size) <= MAX_KEY_BYTES):
            continue
        text, _ = encoded(data, start.start(), BASE64, MAX_KEY_BYTES * 4 // 3)
        if n := key_size(from_base64(text)):
            _, end = encoded(data, start.start(), BASE64, -(-n * 8 // 6))
            yield start.start(), end + len(re.match(rb"={0,2}", data[end:end + 2])[0])
    for start in HEX_KEY_START.finditer(data):
        text, _ = encoded(data, start.start(), HEX_DIGITS, MAX_KEY_BYTES * 2)
        if n := key_size(bytes.fromhex(text[:len(text) & ~1].decode())):
            yield start.start(), encoded(data, start.start(), HEX_DIGITS, 2 * n)[1]


def is_signed(header: bytes, claims: bytes) -> bool:
    """Whether the first two parts of a token decode to a header that names a signature and to the claims it signs."""
    try:
        head, body = (json.loads(from_base64(part.translate(bytes.maketrans(b"-_", b"+/")))) for part in (header, claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(body, dict) and isinstance(head.get("alg"), str) and head["alg"].lower() != "none"


def secrets(data: bytes) -> Iterator[tuple[int, int, int]]:
    """Start, number of the kind in ``KINDS``, and end of each secret, in bytes."""
    for m in ASSIGN.finditer(data.lower()):
        if m.end(1) - m.start(1) >= 12:
            yield m.start(), 0, m.end()
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(data):
            yield m.start(), kind, m.end()
    for m in SIGNED.finditer(data):
        if is_signed(m[1], m[2]):
            yield m.start(), 3, m.end()
    for start, end in private_keys(data):
        yield start, 4, end


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text: ``doc_id, spans``, an array of ``kind, start, end`` in code points, ends exclusive.

    Spans come by start, then in the order of ``KINDS``; those of different
    kinds may overlap. Null and empty texts have none. Every input row gives
    one row, repeated ids included. Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BATCH_BYTES):
            text, ends = joined_texts(batch)
            wide = WideCharacters(text)
            start, kind, end = np.array(sorted(secrets(text.tobytes())), np.int64).reshape(-1, 3).T
            of = np.searchsorted(ends, start, "right")
            first = wide.to_chars(np.append(0, ends[:-1]))[of]
            spans = pa.StructArray.from_arrays(
                [pa.array(KINDS).take(pa.array(kind)), pa.array(wide.to_chars(start) - first), pa.array(wide.to_chars(end) - first)],
                ["kind", "start", "end"],
            )
            bounds = pa.array(np.append(0, np.cumsum(np.bincount(of, minlength=len(ends)))), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(bounds, spans)], ["doc_id", "spans"])

    rows = docs.select("doc_id", F.concat(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(TEXT_END)).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in all documents; confirmed keys and tokens join the three plain kinds in ``spans``."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plain = KINDS[:3]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in plain],
        F.sha2(written(of(*plain)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
