"""Packing of tokenised documents into training sequences of bounded length."""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.session import ship_package

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_tokens long")
# Cost of a cut in tokens of padding: between documents, between sentences, elsewhere.
CUT_DOCUMENT, CUT_SENTENCE, CUT_INSIDE = 0, 2, 8
# A stretch without sentence ends gets a possible cut every so many tokens.
INSIDE_EVERY = 16
CACHED_WORDS = 1_000_000
# How byte-level vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xAD) and not 0x7F <= b <= 0xA0]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _KnownIds(dict):
    """The ids of each chunk of text as bytes, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = array("I", self._encode(chunk)).tobytes()
        return ids


class CachedTokenizer:
    """Token ids of whole texts, with the ids of frequent words kept.

    Reads a byte-level vocabulary file of the ``tokenizers`` library whose ids
    follow the order of its merges, and gives the ids that library gives.
    Tokens never reach across a single space from the left, so a text can be
    encoded in chunks that start at such spaces.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        # Strings such as <|endoftext|> that are one token wherever a text holds them.
        special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items()
                 if all(c in letters for c in token)}
        for token in special:
            ranks.pop(token.encode(), None)
        encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                     special_tokens=special)
        self._ids = _KnownIds(partial(encoding.encode, allowed_special="all"))
        self.ends, self.opens = self._sentence_marks(vocabulary)

    @staticmethod
    def _sentence_marks(vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Which ids can end a sentence, and which can follow its end."""
        size = max(vocabulary.values()) + 1
        ends, opens = np.zeros(size, bool), np.zeros(size, bool)
        for token, i in vocabulary.items():
            ends[i] = token.rstrip("\"')").endswith((".", "!", "?", "Ċ"))  # Ċ stands for a line break
            opens[i] = token.startswith(("Ġ", "Ċ"))  # Ġ stands for a space
        return ends, opens

    @staticmethod
    def _chunks(text: str) -> list[str]:
        parts = text.split(" ")
        # Only single spaces and line breaks between words: every space starts a chunk.
        if (text.replace("\n", " ").isprintable() and not text[0].isspace() and not text[-1].isspace()
                and not any(pair in text for pair in ("  ", "\n ", " \n"))):
            return [parts[0], *map(" ".__add__, parts[1:])]
        chunks = [parts[0]]
        for part in parts[1:]:
            if part and not part[0].isspace() and chunks[-1] and not chunks[-1][-1].isspace():
                chunks.append(" " + part)
            else:  # white space beside the space: its tokens depend on both sides
                chunks[-1] += " " + part
        return chunks

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self._ids) > CACHED_WORDS:
            self._ids.clear()
        ids_of = self._ids.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, self._chunks(t) if t else [])), "<u4") for t in texts]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer per worker process, so that later tasks find its words."""
    return CachedTokenizer(path)


def choose_cuts(points: Sequence[int], costs: Sequence[int], width: int) -> list[int]:
    """Cut positions that minimise padding plus cut costs, in order.

    ``points`` are the possible cuts, ascending from 0, with gaps of at most
    ``width``; both ends are cuts. The best last cut before each point has the
    least ``key`` (cost so far plus position) of the points within ``width``,
    the latest of equals. Keys are found for many points at once, up to the
    first whose best last cut is among these points themselves.
    """
    at, costs = np.asarray(points, np.int64), np.asarray(costs, np.int64)
    key, back = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    first = np.searchsorted(at, at - width)  # the earliest last cut of each point
    stops = np.searchsorted(first, np.arange(len(at))).tolist()
    done = 1
    while done < len(at):
        stop = stops[done]
        before = key[first[done]:done][::-1]
        least = np.minimum.accumulate(before)
        place = np.zeros(len(before), np.int64)
        place[1:] = np.where(before[1:] < least[:-1], np.arange(1, len(before)), 0)
        reach = done - 1 - first[done:stop]
        value = least[reach]
        found = value + width + costs[done:stop]
        nearer = np.minimum.accumulate(found)[:-1] <= value[1:]
        count = int(nearer.argmax()) + 1 if nearer.any() else len(found)
        key[done:done + count] = found[:count]
        back[done:done + count] = done - 1 - np.maximum.accumulate(place)[reach[:count]]
        done += count
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(int(at[j]))
        j = int(back[j])
    return cuts[::-1]


def _cut_points(ids: np.ndarray, ends: np.ndarray, tokenizer: CachedTokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts of a token stream and their costs; ``ends`` are the documents' ends."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    sentence = tokenizer.ends[ids[:-1]] & tokenizer.opens[ids[1:]]
    cost[1:-1][sentence] = CUT_SENTENCE
    cost[ends] = CUT_DOCUMENT
    cost[0] = cost[-1] = CUT_DOCUMENT
    at = np.flatnonzero(cost >= 0)
    for start, gap in zip(at[:-1][np.diff(at) > INSIDE_EVERY], np.diff(at)[np.diff(at) > INSIDE_EVERY]):
        cost[start + INSIDE_EVERY:start + gap:INSIDE_EVERY] = CUT_INSIDE
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def _last_lengths(count: int) -> list[int]:
    """Split a task's last sequence into powers of two, which need no padding."""
    return [1 << b for b in range(count.bit_length(), -1, -1) if count >> b & 1]


def _packer(tokenizer_path: str, width: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        # Documents of the open stream: id, tokens before the stream's start, ids from there on.
        held: list[tuple[int | None, int, int, np.ndarray]] = []

        def write(lengths: list[int]) -> pa.RecordBatch:
            nonlocal sequence, held
            rows = []
            docs = deque(held)
            for length in lengths:
                offset = 0
                while offset < length:
                    doc_id, start, total, ids = docs.popleft()
                    piece = ids[:length - offset]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), total,
                                 sequence, offset, length))
                    offset += len(piece)
                    if len(piece) < len(ids):
                        docs.appendleft((doc_id, start + len(piece), total, ids[len(piece):]))
                sequence += 1
            held = list(docs)
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names=names)

        def chosen(stream: np.ndarray) -> list[int]:
            points, costs = _cut_points(stream, np.cumsum([len(h[3]) for h in held]), tokenizer)
            return np.diff([0, *choose_cuts(points, costs, width)]).tolist()

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first in range(0, len(keys), 500):
                for key, ids in zip(keys[first:first + 500], tokenizer.encode(texts[first:first + 500])):
                    held.append((key, 0, len(ids) + 1, np.append(ids, np.array([end_id], "<u4"))))
                stream = np.concatenate([h[3] for h in held])
                if len(stream) > 8 * width:
                    # The last sequences stay open: later documents may fill them better.
                    yield write(chosen(stream)[:-2])
        if held:
            *lengths, last = chosen(np.concatenate([h[3] for h in held]))
            yield write(lengths + _last_lengths(last))
    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack whole texts, in table order, into sequences of at most ``width`` tokens.

    A document is its text's token ids followed by ``end_id``; a null or empty
    text is that id alone. Sequences are cut where padding to ``width`` plus a
    cost for splitting documents and sentences is least. The last sequence of a
    task is stored in lengths that are powers of two, which need no padding.

    Returns one row per piece of a document in a sequence: ``doc_id``, ``start``
    and ``length`` in the document's tokens, ``ids_crc32`` of the piece's ids as
    little-endian 32-bit integers, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, and ``sequence_tokens``. Repeated rows and null ids are packed
    like others, an empty table gives no rows, and other columns are ignored.
    Each task packs its own part of the table, so nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(_packer(tokenizer_path, width, end_id), PIECES))
