import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from revsieve.llm.encoding import WordEncoder
from revsieve.llm.words import text_blocks


def ids_of(encoder, texts):
    found = []
    for _, block in text_blocks(pa.array(texts), True):
        ids, starts = encoder.encode(block)
        first = starts[block.first_word]
        found += [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
    return found


def test_ids_equal_the_tokenizers(vocabulary):
    # Made-up words: signs, digits, accents, control characters, other scripts, written-out special tokens.
    pick = random.Random(3)
    letters = ["abcdefghij", "ab", "abXYZ012_-.,'!", "àéßÀÞ×÷ÿñÃaE1_", "\x00\x1f\x7f\xa0\xadµa²Ké", "水aΣσ"]
    word = lambda: "".join(pick.choices(pick.choice(letters), k=pick.randint(1, 20)))
    texts = [" ".join(word() for _ in range(40)) for _ in range(500)]
    texts += ["<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b", "", " ", "ab" * 5000, "It's 2024: x2 naïve"]
    tokenizer = Tokenizer.from_file(vocabulary)
    assert ids_of(WordEncoder(vocabulary), texts) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_plain_words_are_encoded_together(vocabulary):
    encoder, tokenizer = WordEncoder(vocabulary), Tokenizer.from_file(vocabulary)
    # A call of the tokenizer for each new word takes several times as long, so none may be left here.
    encoder.tokenizer = encoder.model = None
    # Made-up words, all different.
    letters = np.random.default_rng(0).choice(list("abcdefghijklmnopé,.7"), (2000, 9))
    text = " ".join("".join(word) for word in letters)
    assert ids_of(encoder, [text]) == [tokenizer.encode(text, add_special_tokens=False).ids]
