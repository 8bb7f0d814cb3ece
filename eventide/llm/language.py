"""Predict a text's language from sub-word statistics.

Every language has a probability for each piece of a fixed public vocabulary. A word's
likelihood is the sum over all ways to cut it into pieces, found by a forward pass over
its characters; a text's is the product over its words. Piece probabilities are learned
by expectation maximisation on labelled texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read
from eventide.llm.text_arrays import Words, mix, per_text_sum, row_batch, small_batches

LATTICE = 1 << 18  # characters of distinct words cut into pieces at once
REMEMBERED = 1 << 18  # distinct words whose likelihoods a task keeps for its next texts
TEXTS_PER_LANGUAGE = 400  # about so many labelled texts per language fit the model
UNKNOWN = 1e-7  # probability of a character outside the vocabulary
PREDICTED = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])


def _keys(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For 1 to ``longest`` characters, a hash of so many from each place on."""
    out = np.zeros(len(codes), np.uint64)
    for size in range(1, longest + 1):
        out = out[:len(codes) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1:] + np.uint64(1)
        yield mix(out) + np.uint64(size)


def _codes(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(strings).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    return codes, np.array([len(s) for s in strings], np.int64)


class Pieces:
    """The vocabulary's pieces (lower case), found by hash."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.longest = max(map(len, texts))
        keys = []
        for size in range(1, self.longest + 1):
            codes, _ = _codes(sorted(t for t in texts if len(t) == size))
            if len(codes):
                *_, whole = _keys(codes, size)
                keys.append(whole[::size])
        self.keys = np.sort(np.concatenate(keys))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.keys & np.uint64(0xFFFFF)).astype(np.int64)] = True
        # Two more rows of each probability table: an unknown character, and no piece.
        self.unknown, self.none = len(self.keys), len(self.keys) + 1

    def numbers(self, keys: np.ndarray, missing: int) -> np.ndarray:
        """The piece of each hash, or ``missing``."""
        found = np.full(len(keys), missing, np.int32)
        places = np.flatnonzero(self.maybe[(keys & np.uint64(0xFFFFF)).astype(np.int64)])
        rank = np.minimum(np.searchsorted(self.keys, keys[places]), len(self.keys) - 1)
        same = self.keys[rank] == keys[places]
        found[places[same]] = rank[same]
        return found


class Lattice:
    """All segmentations of distinct words, longest word first.

    A pass over the characters keeps, for every word and language, the growth of the summed
    probability with each character. Growths neither vanish nor need rescaling, however
    long a word is.
    """

    def __init__(self, pieces: Pieces, words: list[str]):
        marked = ["▁" + word.lower() for word in words]
        self.order = np.argsort([-len(w) for w in marked], kind="stable")
        codes, self.length = _codes([marked[i] for i in self.order])
        self.start = np.cumsum(self.length) - self.length
        self.longest = min(pieces.longest, int(self.length.max(initial=0)))
        self.pieces = []
        for size, keys in enumerate(_keys(codes, self.longest), 1):
            held = int(self.length[:self.active(size)].sum())  # shorter words hold no such piece
            self.pieces.append(pieces.numbers(keys[:held], pieces.unknown if size == 1 else pieces.none))

    def active(self, t: int) -> int:
        """Words of at least ``t`` characters."""
        return int(np.searchsorted(-self.length, -t, "right"))

    def endings(self, table: np.ndarray, growth: dict[int, np.ndarray], t: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every size of a piece that ends after ``t`` characters: the size, the pieces, and
        the sum over segmentations that end with them, relative to that of ``t`` - 1 characters."""
        m = self.active(t)
        before = np.ones((m, table.shape[1]))
        for size in range(1, min(self.longest, t) + 1):
            piece = self.pieces[size - 1][self.start[:m] + t - size]
            yield size, piece, before * table[piece]
            if size < t:
                before = before / growth[t - size][:m]

    def growths(self, table: np.ndarray, keep_all: bool = False) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """The growth at each character (the last ones only, unless ``keep_all``) and each word's log-likelihood."""
        growth, logs = {}, np.zeros((len(self.length), table.shape[1]))
        for t in range(1, int(self.length.max(initial=0)) + 1):
            growth[t] = sum(part for _, _, part in self.endings(table, growth, t))
            logs[:len(growth[t])] += np.log(growth[t])
            if not keep_all:
                growth.pop(t - self.longest, None)
        return growth, logs

    def likelihoods(self, table: np.ndarray) -> np.ndarray:
        """Log-likelihood of each word, in the order given, by language."""
        out = np.empty((len(self.length), table.shape[1]))
        out[self.order] = self.growths(table)[1]
        return out

    def expected(self, table: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected uses of every piece, given how often each language has each word."""
        growth, _ = self.growths(table, keep_all=True)
        weight, uses = weight[self.order], np.zeros_like(table)
        cuts = {}  # how often a segmentation has a cut after t characters
        for t in range(int(self.length.max(initial=0)), 0, -1):
            cut = cuts.pop(t, np.zeros((0, table.shape[1])))
            cut = np.concatenate([cut, np.zeros((self.active(t) - len(cut), table.shape[1]))])
            ends = self.active(t + 1)
            cut[ends:] = weight[ends:len(cut)]
            for size, piece, part in self.endings(table, growth, t):
                use = cut * part / growth[t]
                for lang in range(table.shape[1]):
                    uses[:, lang] += np.bincount(piece, use[:, lang], len(table))
                if size < t:
                    earlier = cuts.setdefault(t - size, np.zeros((len(growth[t - size]), table.shape[1])))
                    earlier[:len(use)] += use
        return uses


def lattices(pieces: Pieces, words: list[str]) -> Iterator[tuple[slice, Lattice]]:
    """Lattices of about ``LATTICE`` characters each, with the words that they hold."""
    ends = np.cumsum([len(w) + 1 for w in words])
    at = 0
    while at < len(words):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + LATTICE, "right")))
        yield slice(at, end), Lattice(pieces, words[at:end])
        at = end


class WordLikelihoods:
    """Log-likelihoods of words by language; those met last are remembered."""

    def __init__(self, pieces: Pieces, table: np.ndarray):
        self.pieces, self.table = pieces, table
        self.hashes, self.logs = np.zeros(0, np.uint64), np.zeros((0, table.shape[1]))

    def of(self, words: Words) -> np.ndarray:
        distinct, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == distinct[inside]
        logs = np.empty((len(distinct), self.table.shape[1]))
        logs[known] = self.logs[place[known]]
        new = np.flatnonzero(~known)
        for part, lattice in lattices(self.pieces, words.strings(at[new])):
            logs[new[part]] = lattice.likelihoods(self.table)
        if len(self.hashes) + len(new) > REMEMBERED:
            self.hashes, self.logs = distinct[:REMEMBERED], logs[:REMEMBERED]
        elif len(new):
            hashes = np.concatenate([self.hashes, distinct[new]])
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.logs = hashes[order], np.concatenate([self.logs, logs[new]])[order]
        return logs[inverse]


def distinct_words(words: Words) -> tuple[list[str], np.ndarray]:
    _, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    return words.strings(at), inverse


def learn(texts: pa.Array, langs: list[str], names: list[str], pieces: Pieces, rounds: int = 4) -> np.ndarray:
    """Piece probabilities, one column per language."""
    words = Words(texts)
    distinct, inverse = distinct_words(words)
    lang = np.array([names.index(x) for x in langs], np.int64)[words.text_of]
    weight = np.stack([np.bincount(inverse[lang == i], minlength=len(distinct)) for i in range(len(names))], 1)
    table = np.full((len(pieces.keys) + 2, len(names)), 1.0 / len(pieces.keys))
    for step in range(rounds + 1):
        table[pieces.unknown], table[pieces.none] = UNKNOWN, 0.0
        if step < rounds:
            table = sum(lattice.expected(table, weight[part]) for part, lattice in lattices(pieces, distinct)) + 0.01
            table /= table[:pieces.unknown].sum(0)
    return table


def predict_languages(documents: DataFrame, labelled: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``documents``, from its text alone.

    ``labelled`` has ``text, lang``; about ``TEXTS_PER_LANGUAGE`` distinct texts of each
    language, chosen by hash, fit the model. ``score`` is the probability of the predicted
    language among those learned. Texts that are null or have no letter, and all texts if
    nothing is labelled, get ``und`` with score 0. Ties go to the first name in order.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    # Copies of one text count once, so that many of them neither fill the sample nor outweigh the rest.
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    rates = hashed.groupBy("lang").agg((F.lit(float(TEXTS_PER_LANGUAGE)) / F.approx_count_distinct("hash")).alias("rate"))
    sample = (hashed.join(F.broadcast(rates), "lang")
              .where(F.abs(F.col("hash") % 1_000_003) <= F.col("rate") * 1_000_003)
              .select("text", "lang").distinct().toArrow())
    langs = sample.column("lang").to_pylist()
    names = sorted(set(langs))
    pieces = Pieces(vocabulary)
    table = learn(sample.column("text"), langs, names, pieces) if names else None

    def predict(batches):
        known = pa.array([*names, "und"])
        likelihoods = WordLikelihoods(pieces, table) if names else None
        for batch in small_batches(batches):
            text = batch.column("text")
            best, score = np.full(len(text), len(names)), np.zeros(len(text))
            if names:
                words = Words(text)
                logs = likelihoods.of(words)
                total = np.stack([per_text_sum(logs[:, i], words.first) for i in range(len(names))], 1)
                total = np.exp(total - total.max(1, keepdims=True))
                letters = pc.match_substring_regex(text, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                best[letters] = total.argmax(1)[letters]
                score[letters] = (1 / total.sum(1))[letters]
            yield row_batch(PREDICTED, doc_id=batch.column("doc_id").cast(pa.int64()),
                            lang_pred=known.take(pa.array(best)), score=score)

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    documents = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = predict_languages(documents, documents.where(~held_out), path)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
