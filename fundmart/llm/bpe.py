"""Byte-pair encoding and decoding as streaming state machines.

Encoding splits a text into words, feeds each word's bytes to a transducer and emits
tokens once no later byte can change them. How many bytes that takes is computed from the
merge list (``sufficient_lookahead``), so a word of any length needs constant memory.
Decoding turns tokens into bytes and bytes into text with an incremental decoder that
keeps only an unfinished character.

A null text counts as empty and encodes to no tokens. Repeated rows each give a row."""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import repeat

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

#: How byte-level vocabularies split text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space before a space: only there a space does not begin a new word.
RUN = regex.compile(r"\s ")
WORD_START = regex.compile(r"(?<=\S)(?= )")
NEVER = 1 << 60
CACHED_WORD = 48
CACHE_SIZE = 200_000
#: Documents whose tokens are held together before they are passed on.
DOCUMENTS_AT_ONCE = 128


def byte_alphabet() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], sizes: list[int]) -> int:
    """Bytes after which text that follows can no longer change a token.

    New text changes tokens to its left only by a chain of merges of rising rank, each
    starting where the one before it ended. ``reach`` is the longest such chain by the token
    that begins at its left end; one pass in rank order finds the maximum."""
    reach = [0] * len(sizes)
    for left, right, merged in merges:
        reach[left] = max(reach[left], reach[right] + sizes[left])
        reach[merged] = max(reach[merged], reach[left])
    return max(reach, default=0)


class Vocabulary:
    """A byte-level BPE vocabulary: its merges, tokens and special tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet, ids = byte_alphabet(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            if token not in self.special:
                self.tokens[i] = bytes(alphabet[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = [ids[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in reversed([*enumerate(merges)])}
        self.merged = [merged for _, _, merged in merges]
        self.lookahead = sufficient_lookahead(merges, [len(t) for t in self.tokens])


class Encoder:
    """Text to token ids. Words seen before are looked up, in a cache of bounded size."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.after_space = _Cache(lambda piece: self._segment(f" {piece}"))
        self.words = _Cache(self._word)
        self.special = regex.compile(f"({'|'.join(map(regex.escape, vocabulary.special)) or '(?!)'})")

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a window, always the earliest in the list first."""
        rank, merged = self.vocabulary.ranks.get, self.vocabulary.merged
        found = [*map(rank, zip(ids, ids[1:]), repeat(NEVER))]
        while found and (best := min(found)) != NEVER:
            at = found.index(best)
            ids[at:at + 2] = [merged[best]]
            del found[at]
            if at:
                found[at - 1] = rank((ids[at - 1], ids[at]), NEVER)
            if at < len(found):
                found[at] = rank((ids[at], ids[at + 1]), NEVER)
        return ids

    def stable_tokens(self, word: bytes) -> list[int] | Iterator[int]:
        """Tokens of a word, each emitted when enough bytes after it have been read."""
        if len(word) <= 2 * self.vocabulary.lookahead + 64:
            return self.merge([*map(self.vocabulary.byte_ids.__getitem__, word)])
        return self._streamed(word)

    def _streamed(self, word: bytes) -> Iterator[int]:
        byte_ids, tokens, ahead = self.vocabulary.byte_ids, self.vocabulary.tokens, self.vocabulary.lookahead
        start, window = 0, 2 * ahead + 64
        while len(word) - start > window:
            stable = window - ahead
            for token in self.merge([byte_ids[b] for b in word[start:start + window]]):
                stable -= len(tokens[token])
                if stable < 0:
                    break
                start += len(tokens[token])
                yield token
        yield from self.merge([byte_ids[b] for b in word[start:]])

    def _word(self, word: str) -> bytes:
        return array("I", self.stable_tokens(word.encode())).tobytes()

    def _segment(self, segment: str) -> bytes:
        words = WORDS.findall(segment)
        if len(words) == 1:
            return self._word(segment)
        return b"".join([self.after_space[word[1:]] if word[0] == " " and not word.isspace() else self.words[word]
                         for word in words])

    def blocks(self, text: str) -> Iterator[bytes]:
        """Little-endian 32-bit ids of a text, in parts."""
        for i, part in enumerate(self.special.split(text) if "<" in text else [text]):
            if i % 2:
                yield array("I", [self.vocabulary.special[part]]).tobytes()
            elif RUN.search(part):
                for segment in WORD_START.split(part):
                    yield self.after_space[segment[1:]] if segment[:1] == " " else self._segment(segment)
            elif part:
                first, *rest = part.split(" ")
                yield self._segment(first)
                yield b"".join([self.after_space[piece] for piece in rest])


class _Cache(dict):
    """Computes missing values; short keys are kept until the cache is full, then it starts anew."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(key) <= CACHED_WORD:
            if len(self) >= CACHE_SIZE:
                self.clear()
            self[key] = value
        return value


def decoded(tokens: list[bytes], blocks: Iterable[bytes]) -> Iterator[str]:
    """Text of token ids, in parts; bytes that are no UTF-8 become replacement characters."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for block in blocks:
        ids = array("I")
        ids.frombytes(block)
        yield state.decode(b"".join([tokens[i] for i in ids]))
    yield state.decode(b"", final=True)


_encoders: dict[str, Encoder] = {}


def encode_documents(docs: DataFrame, *, tokenizer: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", with_ids: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, ids, n_tokens, ids_sha256, decoded_sha256`` and the columns to ``keep`` for every document.

    ``tokenizer`` is a byte-level BPE file; by default ``byte_bpe_50k.json`` in the folder
    that ``TOKENIZER_DIR`` names. It is read once and sent to the executors."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _encoders:  # workers are reused, and with them the words they know
            _encoders.clear()
            _encoders[path] = Encoder(vocabulary.value)
        encoder = _encoders[path]
        for batch in (whole.slice(at, DOCUMENTS_AT_ONCE) for whole in batches
                      for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE)):
            rows, ids, ends = [], bytearray(), [0]
            for text in batch.column(1):
                sent, back = hashlib.sha256(), hashlib.sha256()
                n_tokens = 0

                def counted() -> Iterator[bytes]:
                    nonlocal n_tokens
                    for block in encoder.blocks(text.as_py() or ""):
                        sent.update(block)
                        n_tokens += len(block) // 4
                        if with_ids:
                            ids.extend(block)
                        yield block

                for part in decoded(encoder.vocabulary.tokens, counted()):
                    back.update(part.encode())
                ends.append(len(ids) // 4)
                rows.append((n_tokens, sent.hexdigest(), back.hexdigest()))
            tokens = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
            lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens) if with_ids
                     else pa.nulls(len(rows), pa.list_(pa.int32())))
            counts, *digests = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists, pa.array(counts, pa.int64()), *map(pa.array, digests), *batch.columns[2:]],
                names=["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256", *keep])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *keep)
    schema = StructType.fromDDL("doc_id long, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return rows.mapInArrow(encode, StructType(schema.fields + rows.schema.fields[2:]))
