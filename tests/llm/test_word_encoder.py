"""Joined ids of words against the tokenizer's ids of whole texts."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstream.llm.word_encoder import WordEncoder

# Made up for the test: white space, marks and special tokens where words can't simply be joined.
TEXTS = [
    "", " ", "\n", "  a", "a   b", "x \n", "a\n \nb", "a\t \tb c", "ab\r\n \r\ncd", "a \x1c b", "a\x1cb a\x1c \x1c", "a\x01b c",
    "a 　b", "é ́a", "a, b. ,. c,", "don't DON'T it's", "a<|endoftext|>b c", "İstanbul Σας ΟΔΟΣ x",
    "word\nNext line, 汉字 12.50 </w> w</w>", None,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_joined_words_have_the_ids_of_the_whole_text(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        definition = f.read()
    whole, joined = Tokenizer.from_str(definition), WordEncoder(definition)
    want = [whole.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    for _ in range(2):  # at first and from the cache
        assert [np.frombuffer(ids, "<u4").tolist() for ids in joined.encode(TEXTS)] == want
    assert [np.frombuffer(joined.encode([text])[0], "<u4").tolist() for text in TEXTS] == want
