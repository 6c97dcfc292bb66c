"""Secret scans over whole texts.

Three patterns find credentials by their form: assignments to a password-like
name, access keys and long hex strings.  A token-efficiency test adds random
strings that have no known form: ordinary text compresses well under a
byte-pair vocabulary, random characters do not, so a run with few characters
per token is suspicious.  Digests of known lengths and identifiers (UUIDs,
numbers, path-like names of ordinary length) are left out of that test.

Spans are code point positions ``[start, end)``.
"""

import re
from base64 import b64decode
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from velotrack.functions.shipping import ship_by_value

ship_by_value(__name__)

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
MIN_VALUE = 8
# Runs are greedy, so a minimum inside the pattern keeps exactly the long runs.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Hex lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
DIGEST = re.compile(r"[0-9a-fA-F]+")
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Words and numbers joined by separators, as in slugs, paths and constants.
# Letters that run on as long as a key does may be one.
NAME = re.compile(r"(?!.*[A-Za-z]{20})[/_=+-]*(([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([/_=+-]+|$))+")
MAX_CHARS_PER_TOKEN = 2.0

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MASK = "[SECRET]"

Span = tuple[int, int, str]


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """The encoding of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def pattern_spans(text: str) -> list[Span]:
    """Spans found by form, leftmost and non-overlapping within each kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return _ordered(found)


def random_spans(text: str, known: list[Span], vocabulary: tiktoken.Encoding,
                 max_ratio: float = MAX_CHARS_PER_TOKEN) -> list[Span]:
    """Runs with at most ``max_ratio`` characters per token that no known span touches."""
    found = []
    for match in CANDIDATE.finditer(text):
        run, start, end = match[0], match.start(), match.end()
        if NAME.fullmatch(run) or UUID.fullmatch(run):
            continue
        if len(run) in DIGEST_LENGTHS and DIGEST.fullmatch(run):
            continue
        if any(a < end and start < b for a, b, _ in known):
            continue
        if len(run) <= max_ratio * len(vocabulary.encode_ordinary(run)):
            found.append((start, end, "random"))
    return found


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span, merged where they overlap, replaced by a mark."""
    parts, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """All columns of ``docs`` plus ``secret_spans`` and ``masked_text``.

    ``secret_spans`` lists (start, end, kind) by start and kind, and is empty
    for a null or clean text; ``masked_text`` is null only where the text is.
    Columns already called so are replaced.
    """
    docs = docs.drop("secret_spans", "masked_text")
    added = T.StructType.fromDDL("secret_spans array<struct<start:long,end:long,kind:string>>, masked_text string")
    schema = T.StructType([*docs.schema.fields, *added.fields])

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = load_vocabulary(vocabulary_path)
        for frame in frames:
            spans, masked = [], []
            for text in frame["text"]:
                found = pattern_spans(text or "")
                found = _ordered(found + random_spans(text or "", found, vocabulary))
                spans.append([{"start": a, "end": b, "kind": kind} for a, b, kind in found])
                masked.append(mask(text, found) if found else text)
            yield frame.assign(secret_spans=spans, masked_text=masked)

    return docs.mapInPandas(scan, schema)
