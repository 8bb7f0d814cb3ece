"""Pack tokenised documents into training sequences of near-equal length.

Every document is tokenised whole and closed with an end id. Full windows are cut
off first. What remains is cut into pieces of at most ``piece_tokens`` and spread
over windows by multiway differencing (Karmarkar-Karp): the two partial partitions
with the largest spread are merged so that the fullest windows of one meet the
emptiest of the other, until one partition is left. If a window then exceeds the
capacity, the number of windows rises by one and the block is partitioned again.

Packing needs no shuffle: each task packs blocks of its own rows, so a block is
bounded however large a source is, and a repeated task gives the same sequences.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read
from eventide.llm.text_arrays import Words, row_batch, small_batches, text_bytes

SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def difference_partition(lengths: list[int], parts: int) -> list[list[int]]:
    """Spread items over ``parts`` windows with near-equal sums; returns item numbers."""
    heap = []
    for i, length in enumerate(lengths):
        sums = np.zeros(parts, np.int64)
        sums[0] = length
        heap.append((-length if parts > 1 else 0, i, sums, i))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, order, b, in_b = heapq.heappop(heap)
        sums = a + b[::-1]  # largest first meets smallest first
        by_size = np.argsort(-sums, kind="stable")
        sums = sums[by_size]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), order, sums, (in_a, in_b, by_size)))
    # Undo the merges from the last to the first: ``place`` is where each part ended up.
    windows = [[] for _ in range(parts)]
    left = [(heap[0][3], np.arange(parts))] if heap else []
    while left:
        merge, place = left.pop()
        if isinstance(merge, int):
            windows[place[0]].append(merge)
            continue
        in_a, in_b, by_size = merge
        before = np.empty_like(place)
        before[by_size] = place
        left += [(in_b, before[::-1]), (in_a, before)]
    return [window for window in windows if window]


def fill_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows that the differencing fits into ``capacity``."""
    parts = max(1, -(-sum(lengths) // capacity))
    while True:
        windows = difference_partition(lengths, parts)
        if all(sum(lengths[i] for i in w) <= capacity for w in windows):
            return windows
        parts += 1


def _ascii_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    for code in range(33, 127):
        kinds[code] = 1 if chr(code).isalpha() else 2 if chr(code).isdigit() else 3
    kinds[[ord("'"), ord("|")]] = 0
    return kinds


ASCII_KINDS = _ascii_kinds()
LETTERS = re.compile("[a-zà-öø-ÿ]+")


def byte_kinds(data: np.ndarray) -> np.ndarray:
    """Letters, digits and signs, between which the vocabulary's tokens always end.

    Letters are those of ASCII and Latin-1. Apostrophes (contractions), bars (special
    tokens) and other characters have no kind.
    """
    kinds = ASCII_KINDS[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kinds[accented] = kinds[accented + 1] = 1
    return kinds


@lru_cache(maxsize=1)
def word_tokens(path: str) -> "WordTokens":
    """One tokeniser per worker process, so later tasks know the words of earlier ones."""
    return WordTokens(path)


class WordTokens:
    """Token ids of texts, tokenising each distinct word once.

    The vocabulary drops white space and no token crosses it, so a text's ids are
    those of its words in order, signs and digits apart. Words are recognised by their 64-bit hash.
    """

    def __init__(self, path: str, keep: int = 1 << 18):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.keep = Tokenizer.from_file(path), keep
        self.spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.newline = self.spelling.pre_tokenize_str("\n")[0][0]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.flat = np.zeros(0, np.uint32)  # ids of all known words, one after the other
        self.count = np.zeros(0, np.int64)
        self.begin = np.zeros(0, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        """Add the ids of new words.

        Words of Latin letters go to the vocabulary's merges at once, others through the whole tokeniser.
        """
        lower = [w.lower() for w in words]
        letters = [i for i, w in enumerate(lower) if LETTERS.fullmatch(w)]
        others = sorted(set(range(len(words))) - set(letters))
        ids, counts = [], []
        if letters:
            spelled, _ = self.spelling.pre_tokenize_str("\n".join([lower[i] for i in letters]))[0]
            merged = self.tokenizer.model.tokenize
            for word in spelled.split(self.newline):
                tokens = merged(word)
                ids += [t.id for t in tokens]
                counts.append(len(tokens))
        for found in self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False):
            ids += found.ids
            counts.append(len(found.ids))
        size = len(self.count)
        self.known.update(zip([hashes[i] for i in (*letters, *others)], range(size, size + len(words))))
        self.flat = np.concatenate([self.flat, np.array(ids, np.uint32)])
        self.count = np.concatenate([self.count, np.array(counts, np.int64)])
        self.begin = np.cumsum(self.count) - self.count

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        # A combining mark can join a small letter but not its capital, so case then matters.
        data = text_bytes(texts)[0]
        words = Words(texts, lower=not np.any((data == 0xCC) | (data == 0xCD)), kinds=byte_kinds)
        hashes, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = hashes.tolist()
        if len(self.known) > self.keep:
            self._forget()
        new = [i for i, h in enumerate(keys) if h not in self.known]
        if new:
            self._learn([keys[i] for i in new], words.strings(at[new]))
        if not keys:
            return [np.zeros(0, np.uint32)] * len(texts)
        entry = np.array([self.known[h] for h in keys])
        begin = self.begin[entry][inverse]
        count = self.count[entry][inverse]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.flat[np.repeat(begin - ends[:-1], count) + np.arange(ends[-1])]
        return np.split(ids, ends[words.first[1:-1]])


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048,
                   end_id: int = 1, piece_tokens: int = 512, block_pieces: int = 512) -> DataFrame:
    """Pack every document; one row per piece.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers;
    ``start`` is its place in the document, ``offset`` in its sequence. A null or
    empty text is the end id alone. Repeated rows are packed once each. An empty
    table gives no rows; columns other than ``doc_id`` and ``text`` are ignored.
    """

    def pack(batches):
        tokens = word_tokens(tokenizer_path)
        sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        rest: list[tuple] = []

        def emit(windows):
            nonlocal sequence
            rows = []
            for window in windows:
                offset = 0
                for doc, start, ids, total in window:
                    rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            if rows:
                yield row_batch(SCHEMA, **dict(zip(SCHEMA.names, map(list, zip(*rows)))))

        def close():
            windows = fill_windows([len(x[2]) for x in rest], capacity)
            return emit([[rest[i] for i in w] for w in windows])

        for batch in small_batches(batches):
            full = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), tokens(batch.column("text"))):
                ids = np.append(ids, np.uint32(end_id))
                whole = len(ids) // capacity * capacity
                full += [[(doc, s, ids[s:s + capacity], len(ids))] for s in range(0, whole, capacity)]
                rest += [(doc, s, ids[s:s + piece_tokens], len(ids))
                         for s in range(whole, len(ids), piece_tokens)]
                if len(rest) >= block_pieces:
                    yield from close()
                    rest = []
            yield from emit(full)
        yield from close()

    return documents.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into 2048-token sequences, with a checksum per piece."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
