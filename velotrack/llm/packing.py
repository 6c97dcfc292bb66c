"""Pack tokenised documents into fixed-length training sequences.

Each partition packs its own documents in one pass with bounded memory: a
fixed number of windows stays open, a piece goes to the window it fits best,
and when it fits none the fullest window is topped up with the piece's head
and closed.  What is open at the end is merged into full windows, and the last
remainder is cut into sequences whose lengths are powers of two, which need no
padding.  Nothing is shuffled.

Tokens are cached per blank-separated chunk: the tokenizer drops white space
and never joins across it, so a text's ids are those of its chunks in order.
The cache holds some 60 MB at most, and waiting pieces hold only their own ids.
"""

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from velotrack.functions.shipping import ship_by_value
from velotrack.llm.words import text_slices

ship_by_value(__name__)

WINDOW = 2048
OPEN_WINDOWS = 64
END_ID = 1
CACHED_CHUNKS = 300_000
# Chunks longer than this are tokenised each time instead of being kept.
CACHED_LENGTH = 64

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


# Chunks of these characters alone are split here; each letter's lower case is one letter, and none composes with another.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_PLAIN = re.compile(f"[!-~{_LETTERS}]+")
_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")
# How the vocabulary writes the end of a word.
_WORD_END = "</w>"


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ChunkTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    The tokenizer's merges also serve as ranks for ``tiktoken``, which joins the
    same pairs several times faster; a space stands for the end of a word.
    Chunks with rarer characters go to the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        self._path = path
        self._tokenizer: Tokenizer | None = None
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary, characters = model["vocab"], _byte_characters()
        singles = [c for c in characters if c in vocabulary]
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        tokens = singles + [c + _WORD_END for c in singles] + merged
        raw = [bytes(characters[c] for c in token.removesuffix(_WORD_END)) + b" " * token.endswith(_WORD_END) for token in tokens]
        self._merger = tiktoken.Encoding(
            "chunks", pat_str="[^ ]+ ", mergeable_ranks={token: rank for rank, token in enumerate(raw)}, special_tokens={})
        self._token_ids = np.array([vocabulary[token] for token in tokens], "<u4")
        self._ends_word = np.array([token.endswith(_WORD_END) for token in tokens])
        self._known: dict[str, bytes] = {"": b""}

    def _exact(self, chunks: list[str]) -> list[bytes]:
        self._tokenizer = self._tokenizer or Tokenizer.from_file(self._path)
        coded = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in coded]

    def _learn(self, chunks: set[str]) -> None:
        """Tokenise new chunks, plain ones together in one text that is cut at word ends."""
        plain = [chunk for chunk in chunks if _PLAIN.fullmatch(chunk) and "<|" not in chunk]
        if plain:
            pieces = [_PIECE.findall(chunk.lower()) for chunk in plain]
            ranks = self._merger.encode_to_numpy(" ".join(map(" ".join, pieces)) + " ")
            ends = np.r_[0, np.flatnonzero(self._ends_word[ranks]) + 1]
            cuts = (4 * ends[np.cumsum([0, *map(len, pieces)])]).tolist()
            ids = self._token_ids[ranks].tobytes()
            self._known.update(zip(plain, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))
        other = list(chunks.difference(plain))
        if other:
            self._known.update(zip(other, self._exact(other)))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._known) > CACHED_CHUNKS:
            self._known = {"": b""}
        new = set().union(*split) - self._known.keys()
        self._learn(new)
        ids = [b"".join(map(self._known.__getitem__, chunks)) for chunks in split]
        for chunk in new:
            if len(chunk) > CACHED_LENGTH:
                del self._known[chunk]
        return ids


class Packer:
    """Places pieces (document, start, ids) into windows; ids are 4 bytes each."""

    def __init__(self, size: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> None:
        self.size, self.limit = size, open_windows
        self._windows: dict[int, list[tuple]] = {}
        self._used: dict[int, int] = {}
        self._next = 0
        self.closed: list[tuple[int, list[tuple]]] = []

    def _put(self, window: int, piece: tuple) -> None:
        self._windows[window].append(piece)
        self._used[window] += len(piece[2]) // 4
        if self._used[window] == self.size:
            self.closed.append((window, self._windows.pop(window)))
            del self._used[window]

    def add(self, doc: object, ids: bytes) -> None:
        start, length = 0, len(ids) // 4
        while start < length:
            left = length - start
            fits = [(used, w) for w, used in self._used.items() if used + left <= self.size]
            if fits:
                return self._put(max(fits)[1], (doc, start, ids[4 * start:]))
            if left >= self.size or len(self._windows) < self.limit:
                window, self._next = self._next, self._next + 1
                self._windows[window], self._used[window] = [], 0
            else:
                window = max(self._used, key=self._used.get)
            end = start + min(left, self.size - self._used[window])
            self._put(window, (doc, start, ids[4 * start: 4 * end]))
            start = end

    def finish(self) -> None:
        """Merge what is open, then close the rest at powers of two."""
        pieces = [piece for window in self._windows.values() for piece in window]
        total = sum(len(piece[2]) // 4 for piece in pieces)
        self._windows, self._used = {}, {}
        room, window = 0, []
        for doc, start, ids in pieces:
            while ids:
                if not room:
                    room = self.size if total >= self.size else 1 << (total.bit_length() - 1)
                    total -= room
                    window = []
                    self.closed.append((self._next, window))
                    self._next += 1
                head, ids = ids[: 4 * room], ids[4 * room:]
                window.append((doc, start, head))
                start, room = start + len(head) // 4, room - len(head) // 4


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = WINDOW,
                   open_windows: int = OPEN_WINDOWS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: where it came from and where it went.

    ``docs`` needs doc_id and text.  A document is its token ids and one end
    id, so a null or empty text gives a single id; repeated rows are packed
    each on their own.  ``sequence_id`` is unique over all partitions and
    ``offset`` runs from 0 without gaps inside a sequence.
    """
    # A Python worker keeps its copy from task to task, and with it the chunks it has learned.
    kept = docs.sparkSession.sparkContext.broadcast({})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        if not kept.value:
            kept.value["tokenizer"] = ChunkTokenizer(tokenizer_path)
        tokenizer = kept.value["tokenizer"]
        packer = Packer(size, open_windows)
        first = TaskContext.get().partitionId() << 40
        end = np.array([end_id], "<u4").tobytes()
        columns = [part.split()[0] for part in PIECES.split(", ")]

        def drain() -> pa.RecordBatch:
            rows = []
            for window, pieces in packer.closed:
                offset = 0
                for (doc_id, doc_tokens), start, ids in pieces:
                    rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens, first + window, offset))
                    offset += len(ids) // 4
            packer.closed.clear()
            values = zip(*rows) if rows else [[]] * len(columns)
            return pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], columns)

        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                    ids += end
                    packer.add((doc_id, len(ids) // 4), ids)
                yield drain()
        packer.finish()
        yield drain()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
