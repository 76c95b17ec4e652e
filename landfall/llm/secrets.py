"""Finds credentials in texts and confirms encoded ones by their structure.

Named assignments, access key ids and long hexadecimal numbers are found by pattern. Runs of base64
or hexadecimal digits are decoded and reported as keys only when the bytes are a key encoding whose
nested lengths add up (ASN.1, OpenSSH) or a PEM text that holds a private key, and dotted triples only
when their header names a signing algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.frames import widened

#: Kinds of finds, in the order in which finds with the same start are listed.
KINDS = ("assign", "access", "hex", "pem", "token", "key")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Label, header lines and body of a private key. Inside strings of JSON or source code, line ends and
#: slashes are escaped.
_PEM = re.compile(r"""-----BEGIN\x20([A-Z0-9\x20]*PRIVATE\x20KEY)-----
    ((?:(?:\s|\\+[nrt])*+[A-Za-z][A-Za-z0-9-]*+:[^\n\\]*+)*+)
    ((?:[A-Za-z0-9+/=\s]|\\+[nrt/])++)-----END\x20\1-----""", re.X)
_ESCAPED = re.compile(r"\\+(?:[nrt]|(?=/))")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
#: Encoded keys start with an ASN.1 sequence (0x30), the name openssh-key-v1 or -----BEGIN.
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNzaC1rZXktdjE|LS0tLS1CRUdJTi)[A-Za-z0-9+/_-]{30,}|(?<![0-9A-Fa-f])30[0-9A-Fa-f]{60,}")
#: The two alphabets of base64, and how either goes on in the next line.
_DIGITS = [re.compile(rf"[A-Za-z0-9{more}]+={{0,2}}") for more in ("+/", "_-")]
_NEXT_LINE = re.compile(r"(?:[\x20\t]*\r?\n|(?:\\+r)?\\+n)[\x20\t]*([A-Za-z0-9+/_-]+={0,2})(?![^\s\"'\\<,;}])")
_OPENSSH = b"openssh-key-v1\0"


def _fields(data: bytes, depth: int = 0) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive ASN.1 fields that fill data exactly, else None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at : at + n], "big"), at + n
        if at + size > len(data):
            return None
        body = data[at : at + size]
        if tag & 0x20 and depth < 8 and _fields(body, depth + 1) is None:
            return None
        out.append((tag, body))
        at += size
    return out


def is_key(data: bytes) -> bool:
    """Whether data is a private key, in ASN.1 or as OpenSSH writes it."""
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options, each with its length before it
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data) and 1 <= int.from_bytes(data[at : at + 4], "big") <= 16
    if data[:1] != b"\x30" or not (outer := _fields(data)) or len(outer) != 1:
        return False
    tags = [tag for tag, _ in _fields(outer[0][1]) or []]
    # version and numbers (RSA, DSA), version and octets (EC), version, algorithm and octets (PKCS 8)
    # or algorithm and octets (encrypted). Algorithm and bits would be a public key.
    return tags[:2] == [2, 2] and len(tags) >= 5 or tags[:2] == [2, 4] or tags[:3] == [2, 0x30, 4] or tags == [0x30, 4]


def _decoded(text: str) -> bytes:
    try:
        if re.fullmatch(r"[0-9A-Fa-f]+", text) and len(text) % 2 == 0:
            return bytes.fromhex(text)
        text = re.sub(r"\s", "", text).rstrip("=")
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if re.search("[-_]", text) else None)
    except (ValueError, binascii.Error):
        return b""


def _is_pem_key(found: re.Match) -> bool:
    """Whether the body is a key; one encrypted as its header lines say can't be looked into."""
    data = _decoded(_ESCAPED.sub("", found[3]))
    return is_key(data) or "ENCRYPTED" in found[2] and len(data) > 0


def _holds_key(data: bytes) -> bool:
    """Whether data is a key or a PEM text with a private key in it."""
    return is_key(data) or data.startswith(b"-----BEGIN") and any(map(_is_pem_key, _PEM.finditer(data.decode("latin-1"))))


def _line_ends(text: str, end: int) -> list[int]:
    """Where wrapped base64 may end whose first line ends at end, the longest stretch first. All lines
    but the first and last have the same width."""
    ends, width = [end], None
    while text[end - 1] != "=" and (line := _NEXT_LINE.match(text, end)):
        size = len(line[1])
        if width is not None and size > width:
            break
        end = line.end()
        ends.append(end)
        if width is not None and size < width:
            break
        width = size
    # A word in the line below the key may look like its last line.
    return [*ends[:-3:-1], *ends[:1]]


def _key_end(text: str, start: int) -> int | None:
    """The end of the encoded key that starts at start, if one does."""
    for digits in _DIGITS:
        for end in _line_ends(text, digits.match(text, start).end()):
            if _holds_key(_decoded(_ESCAPED.sub("", text[start:end]))):
                return end
    return None


def _is_signed(header: str) -> bool:
    try:
        found = json.loads(_decoded(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Finds (kind, start, end) in a text, in code points, by start and then as KINDS lists them."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    pems = [m.span() for m in _PEM.finditer(text) if _is_pem_key(m)] if "-----BEGIN" in text else []
    found += [("pem", *span) for span in pems]
    if "eyJ" in text:
        found += [("token", *m.span()) for m in _SIGNED.finditer(text) if _is_signed(m[1])]
    # The body of a PEM key is an encoded key, too.
    known = lambda at: (i := bisect(pems, (at,))) > 0 and at < pems[i - 1][1]
    found += [("key", m.start(), end) for m in _ENCODED.finditer(text) if not known(m.start()) and (end := _key_end(text, m.start()))]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _listed(found: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)


def redacted(text: str, found: list[tuple[str, int, int]], mark: str = "[redacted]") -> str:
    """The text with each found stretch replaced; stretches that overlap become one mark."""
    out, at = [], 0
    for _, start, end in found:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


_SCANNED = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def scan_secrets(documents: DataFrame, text: str = "text", redact: bool = False) -> DataFrame:
    """Every document with its finds: n_assign, n_access, n_hex, base_sha256 (digest of the list of
    those three kinds) and spans (all finds as kind:start:end). Columns of these names are replaced.

    redact also replaces the found stretches of the text. A null text has no finds and stays null;
    repeated rows are scanned each; an empty table gives an empty one.
    """
    rows = documents.drop("n_assign", "n_access", "n_hex", "base_sha256", "spans")
    place = rows.columns.index(text)

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            texts = t.column(place).to_pylist()
            found = [find_secrets(x) if x else [] for x in texts]
            base = [[f for f in fs if f[0] in KINDS[:3]] for fs in found]
            count = lambda kind: pa.array([sum(f[0] == kind for f in fs) for fs in base], pa.int64())
            columns = list(t.columns)
            if redact:
                columns[place] = pa.array([redacted(x, fs) if fs else x for x, fs in zip(texts, found)], columns[place].type)
            digest = [hashlib.sha256(_listed(fs).encode()).hexdigest() for fs in base]
            yield pa.RecordBatch.from_arrays(
                [*columns, *map(count, KINDS[:3]), pa.array(digest, pa.string()), pa.array(map(_listed, found), pa.string())],
                [*t.schema.names, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return rows.mapInArrow(run, widened(rows, _SCANNED))
