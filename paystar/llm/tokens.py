"""Token ids of whole texts, for tokenizers that never join text across a blank."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A store of words is full at either: so many words, or so many characters and bytes of ids.
_CACHED_WORDS, _CACHED_SIZE = 100_000, 8_000_000
_SLICE_BYTES = 1_000_000
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyzÀÁÂÄÈÉÊÍÑÓÖÚÜßàáâäçèéêëíîïñóôöùúûü"


class WordEncoder:
    """Encodes many texts at once, each distinct word a single time.

    Texts repeat their words, so those used since the store was last full are
    kept, and those of the time before.  The store's size is bounded as well as its
    number of words, as a whole text without blanks is a single word.  Words of common letters go straight to
    the tokenizer's model: neither its normalizer nor its splitting rules change
    them beyond one fixed replacement a letter.  Marks behind such a word are
    encoded on their own.  All others take the whole way."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer, self.recent, self.older, self.stored = Tokenizer.from_str(definition), {}, {}, 0
        self.model, self.letters = self.tokenizer.model, {}
        units = {c: self._units(c) for c in _LETTERS}
        if self._units(_LETTERS) == ["".join(u[0] for u in units.values())]:
            self.letters = {ord(c): u[0] for c, u in units.items()}
        # Marks that the tokenizer always parts from the letters before them.
        marks = [re.escape(m) for m in punctuation if self._units(f"a{m}{m}") == self._units("a") + self._units(m + m)]
        plain = f"(?P<stem>[{_LETTERS}]+)(?P<marks>(?:{'|'.join(marks)})*)" if self.letters else "(?P<stem>)(?P<marks>)"
        self.parts = f"^(?:{plain}|(?P<other>.*))$"

    def _units(self, text: str) -> list[str]:
        """The pieces that the tokenizer hands to its model."""
        t = self.tokenizer
        text = t.normalizer.normalize_str(text) if t.normalizer else text
        return [unit for unit, _ in t.pre_tokenizer.pre_tokenize_str(text)] if t.pre_tokenizer else [text]

    def _whole(self, text: str) -> bytes:
        """The ids of a text that takes the tokenizer's whole way."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _stem(self, text: str) -> bytes:
        """The ids of common lower-case letters."""
        return array("I", [t.id for t in self.model.tokenize(text.translate(self.letters))]).tobytes()

    def _look_up(self, texts: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
        """The ids of every text, where only distinct texts that are not in the store are encoded."""
        coded, recent, older, found = texts.dictionary_encode(), self.recent, self.older, []
        for text in coded.dictionary.to_numpy(zero_copy_only=False):
            ids = recent.get(text)
            if ids is None:
                ids = older.get(text)
                recent[text] = ids = encode(text) if ids is None else ids
                self.stored += len(text) + len(ids)
            found.append(ids)
        return pa.array(found, pa.large_binary()).take(coded.indices)

    def _encode(self, texts: pa.Array) -> pa.Array:
        given = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.split_pattern(pc.replace_substring(given, "\n", " "), " ")
        words, nothing = split.flatten().dictionary_encode(), pa.scalar(b"", pa.large_binary())
        stem, marks, other = pc.extract_regex(words.dictionary, self.parts).flatten()
        ids = pc.binary_join_element_wise(self._look_up(pc.utf8_lower(stem), self._stem), self._look_up(marks, self._whole),
                                          self._look_up(other, self._whole), nothing)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(words.indices)), nothing)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as unsigned 32-bit numbers; none for a null one."""
        # In slices, as the words and ids of a slice take several times its own memory.
        part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // _SLICE_BYTES
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]):
            if len(self.recent) > _CACHED_WORDS or self.stored > _CACHED_SIZE:
                self.recent, self.older, self.stored = {}, self.recent, 0
            for ids in self._encode(texts.slice(start, end - start)):
                yield ids.as_py()
        pa.default_memory_pool().release_unused()  # the process lives on, and other work follows in it

    def encode(self, text: str | None) -> bytes:
        """The ids of a single text."""
        return next(self.encode_all(pa.array([text], pa.string())))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder for a tokenizer's definition, shared by all tasks of a process."""
    return WordEncoder(definition)
