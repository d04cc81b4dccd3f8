"""Subword ids of whole texts, encoding each distinct word once per Python worker.

The vocabulary splits text at white space, so a text's ids are its words' ids in
order. Words met before come from a table of fixed size. Of the new ones, those
of usual letters and signs are encoded together, the others one by one.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

from revsieve.llm.byte_tokens import letter_bytes
from revsieve.llm.words import Block

SLOTS = 1 << 20
POOL_IDS = 6_000_000
#: Longer words are left to the tokenizer, whose time grows slower with a word's length.
LONGEST_PLAIN = 400
#: What the vocabulary writes after the last letter of a piece, and the byte that stands for it here: no word holds a space.
PIECE_END, SPACE = "</w>", 32
#: Kinds of bytes in plain words: letters and runs of other signs stay together, digits stand alone.
OTHER, LETTER, DIGIT, SIGN = range(4)
#: First byte of the letters from U+00C0 to U+00FF in UTF-8.
ACCENTED = 0xC3
_kinds = np.full(256, OTHER, np.uint8)
_kinds[0x21:0x7F] = SIGN
_kinds[ord("0") : ord("9") + 1] = DIGIT
_kinds[ord("a") : ord("z") + 1] = LETTER
_kinds[ord("'")] = OTHER
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A") : ord("Z") + 1] += 32
#: The same for the second byte of accented letters. The signs for times and division are no letters.
_accented_kinds = np.full(256, OTHER, np.uint8)
_accented_kinds[0x80:0xC0] = LETTER
_accented_kinds[[0x97, 0xB7]] = OTHER
_accented_lower = np.arange(256, dtype=np.uint8)
_accented_lower[0x80:0x9F] += 32


def _plain_encoding(vocabulary: dict[str, int]):
    """Merges the bytes of lower-case pieces that end with a space; ids follow the order of the vocabulary's merges."""
    import tiktoken

    letters = letter_bytes()
    as_bytes = lambda piece: bytes(letters[c] for c in piece.removesuffix(PIECE_END)) + b" " * piece.endswith(PIECE_END)
    ranks = {as_bytes(piece): i for piece, i in vocabulary.items()}
    return tiktoken.Encoding("word-pieces", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Looks up the ids of words by hash and encodes the missing ones with the tokenizer.

    The table holds one word per slot, newer words replacing older ones, and is
    emptied when its ids fill their pool.
    """

    def __init__(self, vocabulary_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary_path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special)).encode() or b"(?!)")
        with open(vocabulary_path, encoding="utf-8") as file:
            vocabulary = {piece: i for piece, i in json.load(file)["model"]["vocab"].items() if piece not in special}
        self.plain = _plain_encoding(vocabulary)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for piece, i in vocabulary.items() if piece.endswith(PIECE_END)]] = True
        self.keys = np.zeros(SLOTS, np.uint64)
        self.starts = np.zeros(SLOTS, np.int32)
        self.sizes = np.zeros(SLOTS, np.int32)
        self.pool = np.empty(POOL_IDS, np.uint32)
        self.used = 0

    def _plain_ids(self, block: Block, at: np.ndarray, usual: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which usual words at these positions are plain, the ids of those in order, and how many each has.

        Plain words hold printable ASCII but no apostrophe, and letters up to U+00FF.
        """
        first, lengths = block.word_starts[at], block.word_ends[at] - block.word_starts[at]
        plain = usual & (lengths <= LONGEST_PLAIN)
        if not plain.any():
            return plain, np.empty(0, np.uint32), np.empty(0, np.int64)
        first, lengths = first[plain], lengths[plain]
        starts = np.cumsum(lengths) - lengths
        data = _lower[block.data[np.arange(lengths.sum()) + np.repeat(first - starts, lengths)]]
        kinds = _kinds[data]
        second = np.flatnonzero(data[:-1] == ACCENTED) + 1
        kinds[second] = kinds[second - 1] = _accented_kinds[data[second]]
        data[second] = _accented_lower[data[second]]
        known = np.minimum.reduceat(kinds, starts) != OTHER
        plain[plain] = known
        if not known.any():
            return plain, np.empty(0, np.uint32), np.empty(0, np.int64)
        keep, lengths = np.repeat(known, lengths), lengths[known]
        data, kinds, stops = data[keep], kinds[keep], np.cumsum(lengths)
        ends = np.ones(len(data), bool)
        ends[:-1] = (kinds[1:] != kinds[:-1]) | (kinds[:-1] == DIGIT)
        ends[stops - 1] = True
        pieces_before = np.cumsum(ends)
        spaced = np.full(len(data) + pieces_before[-1], SPACE, np.uint8)
        spaced[np.arange(len(data)) + pieces_before - ends] = data
        ids = self.plain.encode_to_numpy(spaced.tobytes().decode(), disallowed_special=())
        id_stops = np.flatnonzero(self.closes[ids])[pieces_before[stops - 1] - 1] + 1
        return plain, ids, np.diff(id_stops, prepend=0)

    def _add(self, block: Block, hashes: np.ndarray, at: np.ndarray, special: set[int]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words at these positions; where their ids start in the pool, and how many.

        Words that are not plain, or in which a special token is written out, are left to the tokenizer.
        """
        plain, ids, plain_sizes = self._plain_ids(block, at, ~np.isin(at, list(special)))
        others = np.flatnonzero(~plain)
        words = (block.word_bytes(i).decode("utf-8", "replace") for i in at[others].tolist())
        found = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in words]
        order = np.concatenate((np.flatnonzero(plain), others))
        sizes, starts = np.empty(len(at), np.int32), np.empty(len(at), np.int32)
        sizes[order] = np.concatenate((plain_sizes, np.fromiter(map(len, found), np.int64, len(found))))
        total = int(sizes.sum(dtype=np.int64))
        if self.used + total > len(self.pool):
            self.pool = np.concatenate((self.pool[: self.used], np.empty(total, np.uint32)))
        starts[order] = self.used + np.cumsum(sizes[order]) - sizes[order]
        self.pool[self.used : self.used + len(ids)] = ids
        one_by_one = (i for x in found for i in x)
        self.pool[self.used + len(ids) : self.used + total] = np.fromiter(one_by_one, np.uint32, total - len(ids))
        self.used += total
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        order = np.arange(len(slot))
        last = np.zeros(len(slot), bool)
        last[len(slot) - 1 - np.unique(slot[::-1], return_index=True)[1]] = True
        keep = order[last]
        self.keys[slot[keep]], self.starts[slot[keep]], self.sizes[slot[keep]] = hashes[keep], starts[keep], sizes[keep]
        return starts, sizes

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and where each word's begin (one more closes the last)."""
        if self.used > POOL_IDS * 3 // 4:
            self.keys[:], self.used = 0, 0
            self.pool = self.pool[:POOL_IDS]
        hashes = block.word_hash
        special = {int(np.searchsorted(block.word_starts, m.start(), "right")) - 1 for m in self.special.finditer(block.data)}
        if special:
            # The hash of a word may ignore case, but special tokens don't.
            hashes, at = hashes.copy(), list(special)
            hashes[at] = ~hashes[at]
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        missing = np.flatnonzero(self.keys[slot] != hashes)
        starts, sizes = self.starts[slot], self.sizes[slot]
        if len(missing):
            new, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new_starts, new_sizes = self._add(block, new, missing[first], special)
            starts[missing], sizes[missing] = new_starts[inverse], new_sizes[inverse]
        ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        flat = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)
        return self.pool[flat], ends


def word_encoder(vocabulary_path: str) -> WordEncoder:
    """This worker's encoder for a vocabulary file."""
    if vocabulary_path not in _encoders:
        _encoders[vocabulary_path] = WordEncoder(vocabulary_path)
    return _encoders[vocabulary_path]
