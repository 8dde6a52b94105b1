"""Fast tokenization of whole texts with the ``tokenizers`` library, each distinct word being encoded once."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
from tokenizers import Tokenizer

#: Words per generation of the cache; two generations are kept, so that frequent words survive a change.
CACHED_WORDS = 500_000
#: Words that the tokenizer gets as one text; longer texts take it longer for each word.
JOINED_WORDS = 64
#: Characters at which Python splits words, though tokenizers don't take them for white space.
NO_SPACES = "\x1c\x1d\x1e\x1f"
WORD_END = "</w>"


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, the same ids that the tokenizer gives for the whole text.

    Token boundaries always fall between a word and the space that follows it, so ids of words can be joined. Texts
    where that does not hold (special tokens, two spaces in a row where spaces are kept) are encoded as a whole.
    A byte-level tokenizer keeps a word's leading space; others must drop white space and mark the last token of a word.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.keeps_spaces = (parsed["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.at_edge = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that open a word, or else close one
        edge = (lambda token: token[0] == "Ġ") if self.keeps_spaces else (lambda token: token.endswith(WORD_END))
        self.at_edge[[i for token, i in vocabulary.items() if edge(token)]] = True
        self.marks = dict(zip(",.", self._ids([",", "."])))
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        texts = [t or "" for t in texts]
        apart = [*self.special, *(["  "] if self.keeps_spaces else NO_SPACES)]
        whole = [any(s in t for s in apart) for t in texts]
        space = " " if self.keeps_spaces else None  # None: any white space
        words = [[] if w else t.split(space) for t, w in zip(texts, whole)]
        first = [w.pop(0) if w and self.keeps_spaces else "" for w in words]  # has no space before it
        direct = self._ids([t if w else f for t, w, f in zip(texts, whole, first)])
        known = [list(map(self.young.get, w)) for w in words]
        gaps = [[i for i, ids in enumerate(k) if ids is None] if None in k else [] for k in known]
        found = self._learn({w[i] for w, gap in zip(words, gaps) for i in gap})
        for w, k, gap in zip(words, known, gaps):
            for i in gap:
                k[i] = found[w[i]]
        return [d + b"".join(k) for d, k in zip(direct, known)]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of words that the young generation lacks; it gets them too."""
        found = {w: self.old[w] for w in words if w in self.old}
        # A comma or full stop after letters is a token of its own, so the word before it may be known.
        marked = [w for w in words.difference(found) if w[-1:] in self.marks and w[:-1].isalpha()]
        words = words.difference(found, marked)
        for word in marked:
            stem = word[:-1]
            if (ids := self.young.get(stem) or self.old.get(stem)) is not None:
                found[stem] = ids
            else:
                words.add(stem)
        unknown = list(words)
        if not self.keeps_spaces:  # other words may have several tokens that close a word
            mixed = [w for w in unknown if not w.isalpha()]
            found.update(zip(mixed, self._ids(mixed)))
            unknown = [w for w in unknown if w.isalpha()]
        for at in range(0, len(unknown), JOINED_WORDS):
            part = unknown[at : at + JOINED_WORDS]
            found.update(zip(part, self._split(part)))
        found.update({w: found[w[:-1]] + self.marks[w[-1]] for w in marked})
        if len(self.young) > CACHED_WORDS:
            self.old, self.young = self.young, {}
        self.young.update(found)
        return found

    def _split(self, words: list[str]) -> list[bytes]:
        """Encode many words as one text and cut its ids at the word boundaries."""
        lead = " " if self.keeps_spaces else ""
        (found,) = self.tokenizer.encode_batch_fast([lead + " ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        edges = np.flatnonzero(self.at_edge[ids])
        if len(edges) != len(words) or "" in words:
            return self._ids([lead + w for w in words])
        cuts = (4 * edges).tolist() + [4 * len(ids)] if self.keeps_spaces else [0, *(4 * edges + 4).tolist()]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, kept between tasks. Spark's tasks use all cores, so it gets one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)
