"""Token ids of whole texts, encoded once per distinct word instead of once per occurrence."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from snapcat.llm.words import Texts

#: Words kept with their ids in each Python process (twice as many at most), and the most bytes of one that is kept.
KEPT_WORDS, LONGEST_KEPT = 400_000, 40
#: Bytes of text best encoded at once: each distinct word among them is looked up once.
SLICE_BYTES = 1 << 21

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_SIGN = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_WHITE = np.array([b < 128 and chr(b).isspace() for b in range(256)])
#: First bytes of two-byte characters that are all letters, but for the signs of multiplication and division.
_LEAD = np.isin(np.arange(256), [*range(0xC3, 0xCA), 0xD0, 0xD1])
#: A word of letters only, with or without a blank before it.
_PLAIN = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc9\xd0\xd1][\x80-\xbf])+")
#: The character that byte-level vocabularies write for each byte: itself if it is visible, else one from 256 on.
_WRITTEN = np.arange(256, dtype="<u2")
_HIDDEN = [*range(33), *range(127, 161), 173]
_WRITTEN[_HIDDEN] = 256 + np.arange(len(_HIDDEN))
_WRITTEN[ord("\n")] = ord("\n")  # between words


def word_starts(texts: Texts, signs: bool = True) -> np.ndarray:
    """Places in the bytes where a byte-level tokenizer begins a token whatever comes before and after.

    These are the beginnings of texts, of white space, of a word after a single line end and, with ``signs``, the places
    between letters and signs.  Not every such place is found, which costs time only.
    """
    data = texts.data
    cut = np.zeros(len(data) + 1, bool)
    letter = _LETTER[data]
    pair = _LEAD[data[:-1]] & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter[:-1] |= pair
    letter[1:] |= pair
    if signs:
        sign = _SIGN[data]
        cut[1:-1] = sign[1:] & letter[:-1]
        cut[1:-1] |= letter[1:] & sign[:-1] & (data[:-1] != ord("'"))  # 's and the like are one token
    blank = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    blank = blank[blank > 2]
    third, second, last = (data[blank - i] for i in (3, 2, 1))
    wide = (last > 127) & ((second == 0xC2) & ((last == 0x85) | (last == 0xA0)) | (third >= 0xE1) & (third <= 0xE3)
                           & ((second == 0x80) | (second == 0x81) | (second == 0x9A)))  # may be white space
    blank = blank[~_WHITE[last] & ~wide]
    cut[blank] = True
    line = blank[(data[blank] == ord("\n")) & (blank < len(data) - 1)]
    cut[line[letter[line + 1]] + 1] = True
    cut[texts.offsets] = True
    return np.flatnonzero(cut[:-1])


def tokenizer_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenEncoder:
    """Encodes texts with a byte-level BPE vocabulary of the tokenizers library, without special tokens.

    Such a vocabulary splits text before white space and between letters and signs and encodes the pieces on their own, so the
    ids of a text are those of its pieces end to end.  Ids are bytes of little-endian integers, two bytes each if the
    vocabulary allows it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        #: How many bytes of text each token stands for: byte-level tokens are written with one character for each.
        self.token_bytes = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.token_bytes[number] = len(token)
        #: Tokens found in a text before it is split.
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        #: The merges alone, which are all that a word of letters needs if nothing else changes or splits it.
        splits = str(self.tokenizer.pre_tokenizer)
        self.merges = self.tokenizer.model if (
            self.tokenizer.normalizer is None and splits.startswith("ByteLevel(add_prefix_space=False")
            and "use_regex=True" in splits and not any(map(_PLAIN.fullmatch, self.added))) else None
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; null is empty."""
        own = [(text or "").encode() for text in texts]
        return self.encode_bytes(Texts(np.frombuffer(b"".join(own), np.uint8), np.cumsum([0, *map(len, own)])))

    def encode_bytes(self, texts: Texts) -> list[bytes]:
        """Ids of each text, from the bytes of all."""
        if not len(texts.data):
            return [b""] * (len(texts.offsets) - 1)
        whole = texts.data.tobytes()
        starts = word_starts(texts, signs=self.merges is not None and not any(token in whole for token in self.added))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(whole)).astype(np.int64)), pa.py_buffer(whole)]).dictionary_encode()
        _, places, data = pieces.dictionary.buffers()
        ends, data = np.frombuffer(places, np.int64)[:len(pieces.dictionary) + 1].tolist(), data.to_pybytes()
        words = [data[begin:end] for begin, end in pairwise(ends)]
        ids = pa.array(self._word_ids(words), pa.large_binary()).take(pieces.indices)
        _, places, data = ids.buffers()
        ends = np.frombuffer(places, np.int64)[np.searchsorted(starts, texts.offsets)].tolist()
        data = data.to_pybytes()
        return [data[begin:end] for begin, end in pairwise(ends)]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct words."""
        if len(self.known) > KEPT_WORDS:  # words in use move on to the new table, the others go with the old one
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        plain, others = [], []
        for word in words:
            if word not in known:
                if word in older:
                    known[word] = older[word]
                elif self.merges is not None and _PLAIN.fullmatch(word):
                    plain.append(word)
                else:
                    others.append(word)
        if plain:
            merge = self.merges.tokenize
            written = _WRITTEN[np.frombuffer(b"\n".join(plain), np.uint8)].tobytes().decode("utf-16-le").split("\n")
            found = [[token.id for token in merge(word)] for word in written]
            data = np.fromiter(chain.from_iterable(found), self.dtype).tobytes()
            at = 0
            for word, own in zip(plain, found, strict=True):
                end = at + len(own) * self.dtype.itemsize
                known[word] = data[at:end]
                at = end
        for at in range(0, len(others), 10_000):
            self._encode_words([word.decode() for word in others[at:at + 10_000]], known)
        out = [known[word] for word in words]
        for word in (*plain, *others):
            if len(word) > LONGEST_KEPT:
                del known[word]
        return out

    def _encode_words(self, todo: list[str], known: dict[bytes, bytes]) -> None:
        """Put the ids of new words that are not of letters only into ``known``.

        Words that begin with their only blank or line end are encoded as one text, which saves the library's cost of a
        result for each.  The bytes that its tokens stand for tell where each word's ids end.
        """
        joined, alone = [], []
        for word in todo:
            one = word[:1] in (" ", "\n") and not (word[1:2] or " ").isspace() and not word[-1].isspace()
            (joined if one else alone).append(word)
        if joined:
            found = np.array(self.tokenizer.encode_batch_fast(["".join(joined)], add_special_tokens=False)[0].ids, self.dtype)
            reached = np.cumsum(self.token_bytes[found])
            ends = np.cumsum([len(word.encode()) for word in joined])
            last = np.searchsorted(reached, ends)
            if last[-1] == len(found) - 1 and np.array_equal(reached[last], ends):
                data, begin = found.tobytes(), 0
                for word, end in zip(joined, ((last + 1) * self.dtype.itemsize).tolist(), strict=True):
                    known[word.encode()] = data[begin:end]
                    begin = end
            else:  # a token that stands for other bytes than its own, as one for unknown characters
                alone += joined
        for word, own in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False), strict=True):
            known[word.encode()] = np.array(own.ids, self.dtype).tobytes()


_encoders: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """The encoder of this Python process for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    return _encoders[path]
