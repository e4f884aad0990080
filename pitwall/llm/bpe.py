"""Byte-level BPE encoding and decoding of whole texts, merged many words at a time.

A text is cut before each space that a word follows; no token crosses such a cut, so each
piece encodes the same wherever it stands.  A batch encodes only the pieces it has not met.
Their symbols lie in one flat array: each numpy round looks up the ranks of all neighbouring
pairs by binary search and merges, in every word at once, the pair of lowest rank.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.texts import documents, map_texts

#: How byte-level BPE cuts a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that no word follows; a text with one is cut by the slower pattern.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
CUT = re.compile(r" (?=\S)")
#: Pieces remembered by a Python worker, and the most characters of one.  Text without spaces, as
#: in Chinese or Thai, is one long piece that hardly comes again.
REMEMBERED, LONGEST = 400_000, 64

_pieces: dict[str, dict[str, bytes]] = {}


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class ByteBpe:
    """A vocabulary with its merges, read from a tokenizers JSON file.

    It holds a few megabytes whatever the corpus, and travels with the tasks.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary: dict[str, int] = stored["model"]["vocab"]
        letters = byte_letters()
        byte_of = {letter: i for i, letter in enumerate(letters)}
        self.name = path
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.size = 1 + max([*vocabulary.values(), *self.special.values()])
        self.bytes_of = [b""] * self.size
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(map(byte_of.__getitem__, token))
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.decimals = list(map(str, range(self.size)))
        self.first = np.array([vocabulary[letter] for letter in letters], np.int64)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in stored["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.made = keys[self.ranks], made
        self.octet_ranks = self._rank(self.first[:, None], self.first[None, :])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring tokens; ``len(self.keys)`` if they never merge."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], len(self.keys))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        octets = np.frombuffer(b"".join(words), np.uint8)
        ids, word, none = self.first[octets], np.repeat(np.arange(len(words)), lengths), len(self.keys)
        rank = np.full(len(ids), none)
        rank[:-1] = np.where(word[:-1] == word[1:], self.octet_ranks[octets[:-1], octets[1:]], none)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(ids)]))
            going = least < none
            if not going.all():
                done.append((word[~going], ids[~going]))
                ids, word, rank, least = ids[going], word[going], rank[going], least[going]
            hit = np.flatnonzero(rank == least)
            if not len(hit):
                break
            # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
            begins = np.r_[True, np.diff(hit) > 1]
            run = np.maximum.accumulate(np.where(begins, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            ids[hit] = self.made[rank[hit]]
            stay = np.ones(len(ids), bool)
            stay[hit + 1] = False
            ids, word, rank = ids[stay], word[stay], rank[stay]
            # Only the pairs that a merged token is part of have new ranks.
            at = hit - np.arange(len(hit))
            at = np.concatenate([at, at[at > 0] - 1])
            rank[at] = none
            at = at[at < len(ids) - 1]
            at = at[word[at] == word[at + 1]]
            rank[at] = self._rank(ids[at], ids[at + 1])
        if not done:
            return ids, lengths
        word = np.concatenate([w for w, _ in done])
        order = np.argsort(word, kind="stable")
        return np.concatenate([i for _, i in done])[order], np.bincount(word, minlength=len(words))

    def _learn(self, known: dict[str, bytes], pieces: list[str]) -> None:
        """Encode pieces and remember their ids as 32-bit integers."""
        words = [WORDS.findall(p) for p in pieces]
        ids, counts = self.merge([w.encode() for ws in words for w in ws])
        last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        ends = 4 * np.r_[0, np.r_[0, np.cumsum(counts)][last]]
        raw, ends = ids.astype(np.int32).tobytes(), ends.tolist()
        known.update(zip(pieces, map(raw.__getitem__, map(slice, ends, ends[1:])), strict=False))

    def _cut(self, text: str) -> list[str]:
        """Pieces of a text; specials stand alone."""
        if any(token in text for token in self.special):
            parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
            return [p for part in parts for p in ([part] if part in self.special else self._plain(part))]
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        if not text:
            return []
        first, *rest = CUT.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        return [first] * bool(first) + [" " + piece for piece in rest]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The token ids of each text."""
        known = _pieces.setdefault(self.name, {})
        if len(known) > REMEMBERED:
            known.clear()
        known |= {token: np.int32(i).tobytes() for token, i in self.special.items()}
        cut = [self._cut(text) for text in texts]
        new = list(set().union(*cut).difference(known))
        self._learn(known, new)
        found = [np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32).tolist() for pieces in cut]
        for piece in new:
            if len(piece) > LONGEST:
                del known[piece]
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, specials included; broken UTF-8 becomes replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")

    def digests(self, texts: list[bytes]) -> list[list]:
        """Number of ids, SHA-256 of the decimal ids and SHA-256 of the decoded text."""
        encoded = self.encode([text.decode(errors="replace") for text in texts])
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        return [
            [len(ids) for ids in encoded],
            [sha(",".join(map(self.decimals.__getitem__, ids))) for ids in encoded],
            [sha(self.decode(ids)) for ids in encoded],
        ]


def bpe_round_trip(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Encode each document with a byte-level BPE, decode the ids, and return digests of both.

    ``vocabulary`` is a tokenizers JSON file, by default that of 50,000 merges in the folder
    ``TOKENIZER_DIR``.  The driver reads it; tasks receive it whole.  Null texts are empty.
    """
    bpe = ByteBpe(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return map_texts(
        documents(spark, tables), bpe.digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
