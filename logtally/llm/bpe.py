"""Byte-pair encoding of many words at once, and decoding, for tokenizer files with word ends.

Texts are looked up word by word in a table of words seen before; only new words are merged.
Their symbols lie in one flat array. In every round each word merges its lowest-ranked pair,
found by binary search over the sorted keys of all mergeable pairs, until no pair is left.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtally.llm.batches import bounded_slices

#: Words remembered by a Python worker; beyond that it forgets those that its next texts don't have.
REMEMBERED_WORDS = 400_000
_NO_RANK = np.iinfo(np.int64).max
#: A line with Latin letters, then any ASCII punctuation.
_LATIN_WORD = re.compile("^(([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@[-`{-~]*))$", re.MULTILINE)


class WordEncoder:
    """Encodes white-space-separated words as the tokenizers library does with the same file.

    The library's own normalizer and pre-tokenizer cut the words into pieces; the merges are
    done here. Words that hold one of the file's special tokens go to the library.
    """

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        parts = json.loads(tokenizer_json)
        model = parts["model"]
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.suffix = model.get("end_of_word_suffix") or ""
        vocabulary = model["vocab"]
        self.vocabulary = vocabulary
        size = max(self.library.get_vocab().values()) + 1
        self.names = np.full(size, "", object)
        for name, i in self.library.get_vocab().items():
            self.names[i] = name
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = size
        keys = np.array([vocabulary[a] * size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        #: The ids of each word, and of each run of letters once it is normalized.
        self.known: dict[str, bytes] = {"": b""}
        self.runs: dict[str, bytes] = {}
        self.letters = self._spelled_letters()

    def lookup(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, all of them in the table ``known`` afterwards."""
        words = [t.replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
        here = set().union(*words)
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.runs = {"": b""} | {w: self.known[w] for w in here.intersection(self.known)}, {}
        self._learn(here.difference(self.known))
        return words

    def decoded(self, ids: bytes) -> str:
        """The tokens of ``ids`` joined by spaces."""
        return " ".join(self.names[np.frombuffer(ids, "<u4")].tolist())

    def _spelled_letters(self) -> dict[int, str]:
        """What each Latin letter becomes; nothing if a run of them is not always one piece."""
        letters = [chr(c) for c in range(256) if _LATIN_WORD.fullmatch(chr(c))]
        spelled = ["".join(p for p, _ in self._cut(c)[0]) for c in letters]
        whole = [p for p, _ in self._cut("".join(letters))[0]]
        return {ord(c): s for c, s in zip(letters, spelled)} if whole == ["".join(spelled)] else {}

    def _learn(self, words: set[str]) -> None:
        """Add ``words`` to the table.

        Many differ only in capitals and in the punctuation after them, so the run of letters
        and the punctuation are looked up apart.
        """
        latin = _LATIN_WORD.findall("\n".join(words)) if self.letters else []
        whole, runs, tails = zip(*latin) if latin else ((), (), ())
        self._learn_whole([*set(tails).difference(self.known), *words.difference(whole)])
        if not latin:
            return
        runs = " ".join(runs).translate(self.letters).split(" ")
        new = list(set(runs).difference(self.runs))
        for k in range(0, len(new), 20_000):
            part = new[k : k + 20_000]
            ids, piece = self._merged_pieces(part)
            self._keep(self.runs, part, ids, np.searchsorted(piece, np.arange(len(part) + 1)).tolist())
        self.known.update(zip(whole, map(add, map(self.runs.__getitem__, runs), list(map(self.known.__getitem__, tails)))))

    def _learn_whole(self, words: list[str]) -> None:
        plain = [w for w in words if not any(s in w for s in self.special)]
        if len(plain) < len(words):
            for word in set(words).difference(plain):
                ids = self.library.encode(word, add_special_tokens=False).ids
                self._keep(self.known, [word], np.array(ids, np.int64), [0, len(ids)])
        for k in range(0, len(plain), 20_000):
            self._keep(self.known, plain[k : k + 20_000], *self._merged_words(plain[k : k + 20_000]))

    @staticmethod
    def _keep(table: dict[str, bytes], words: list[str], ids: np.ndarray, bounds: list[int]) -> None:
        flat = ids.astype("<u4").tobytes()
        table.update(zip(words, [flat[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:])]))

    def _merged_words(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """The ids of all words, and where each word's begin."""
        pieces, starts = self._cut(" ".join(words))
        if len(starts) != len(words):  # a word holds white space of another kind
            cut = [self._cut(w)[0] for w in words]
            pieces = [p for ps in cut for p in ps]
            owner = np.repeat(np.arange(len(words)), [len(ps) for ps in cut])
        else:
            owner = np.searchsorted(starts, [at for _, (at, _) in pieces], "right") - 1
        ids, piece = self._merged_pieces([p for p, _ in pieces])
        return ids, np.searchsorted(owner[piece], np.arange(len(words) + 1)).tolist()

    def _merged_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, with the piece that each belongs to."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        symbols = np.array(list(map(self.vocabulary.__getitem__, "".join(pieces))), np.int64)
        if self.suffix:
            symbols[np.cumsum(sizes) - 1] = [self.vocabulary[p[-1] + self.suffix] for p in pieces]
        return self._merge(symbols, np.repeat(np.arange(len(pieces)), sizes))

    def _cut(self, text: str) -> tuple[list[tuple[str, tuple[int, int]]], np.ndarray]:
        """The pieces of a text, and where its words begin once it is normalized."""
        normal = self.library.normalizer.normalize_str(text) if self.library.normalizer else text
        spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), np.uint32) == 32)
        return self.library.pre_tokenizer.pre_tokenize_str(normal), np.r_[0, spaces + 1]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All symbols after the last merge, with the word that each belongs to."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), _NO_RANK)
        new = np.arange(len(symbols))  # symbols whose pair with the next one isn't ranked yet
        while len(symbols):
            ranks[new] = _NO_RANK
            new = new[new < len(symbols) - 1]
            new = new[word[new] == word[new + 1]]
            keys = symbols[new] * self.size + symbols[new + 1]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = self.keys[at] == keys
            ranks[new[found]] = self.ranks[at[found]]
            starts = np.r_[0, np.flatnonzero(word[1:] != word[:-1]) + 1]
            lengths = np.diff(np.r_[starts, len(word)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            over = lowest == _NO_RANK
            if over.any():
                done.append((symbols[over], word[over]))
                symbols, word, ranks, lowest = symbols[~over], word[~over], ranks[~over], lowest[~over]
                if not len(symbols):
                    break
            merge = ranks == lowest
            # In a run such as "aaaa" the pairs overlap; every other one merges, from the left.
            at = np.flatnonzero(merge)
            run = np.r_[0, np.cumsum(np.diff(at) != 1)]
            firsts = np.r_[0, np.flatnonzero(np.diff(run)) + 1] if len(at) else np.zeros(0, np.int64)
            at = at[(np.arange(len(at)) - firsts[run]) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            at -= np.arange(len(at))  # where the merged symbols are now: each merge before took one away
            new = np.r_[at, at[at > 0] - 1]
        if not done:
            return symbols, word
        ids, words = np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])
        order = np.argsort(words, kind="stable")
        return ids[order], words[order]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return WordEncoder(tokenizer_json)


def encoded(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Each document's token ids and what they decode to.

    ``documents`` needs ``doc_id`` and ``text``; ``tokenizer_json`` is the content of a file of
    the tokenizers library with a BPE model. Returns per input row ``doc_id``, ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit integers, without added special tokens) and
    ``decoded`` (the tokens joined by spaces, as the library decodes without a decoder).
    NULL and empty texts have no tokens and decode to empty text.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _encoded_batches(batches, tokenizer_json), "doc_id long, n_tokens long, ids binary, decoded string"
    )


def encoding_digests(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of its decoded text.

    Like ``encoded``, but the ids and texts stay in the task.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _digests(batches, tokenizer_json), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def _encoded_rows(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[tuple[pa.Array, list[bytes], list[str]]]:
    encoder = word_encoder(tokenizer_json)
    for batch in bounded_slices(batches, "text"):
        ids, decoded = [], []
        for words in encoder.lookup([t or "" for t in batch.column("text").to_pylist()]):
            ids.append(b"".join(map(encoder.known.__getitem__, words)))
            decoded.append(encoder.decoded(ids[-1]))
        yield batch.column("doc_id"), ids, decoded


def _encoded_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, decoded in _encoded_rows(batches, tokenizer_json):
        sizes = pa.array([len(i) // 4 for i in ids], pa.int64())
        yield pa.RecordBatch.from_arrays([doc_ids, sizes, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])


def _digests(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, decoded in _encoded_rows(batches, tokenizer_json):
        yield pa.RecordBatch.from_arrays(
            [
                doc_ids,
                pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([sha256(i).hexdigest() for i in ids], pa.string()),
                pa.array([sha256(d.encode()).hexdigest() for d in decoded], pa.string()),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )
