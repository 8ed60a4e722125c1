"""Token ids of whole text columns by the ``tokenizers`` library.

A BPE tokenizer that splits at white space gives a word the same ids wherever
it stands, so each distinct word of a batch is encoded once and its ids are
copied to every place.  That holds for tokenizers whose pre-tokenizer never
joins text across a space and whose normaliser lower-cases, such as
``word_bpe_49k.json``; texts with the strings of special tokens are encoded
whole.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm.text import slices, text_column

WORD_BPE = "word_bpe_49k.json"
_LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"

#: Words whose ids a worker remembers from one batch to the next.
KNOWN_WORDS = 300_000

#: A plain letter beside a mark other than the apostrophe always ends a word's piece.
_MARKS = r"[!-&(-/:-@\[-`{-~]"
_AFTER_LETTER, _BEFORE_LETTER = f"([a-z])({_MARKS})", f"({_MARKS})([a-z])"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word-level BPE file in the folder that TOKENIZER_DIR names."""
    if path:
        return path
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the tokenizer's file, or name its folder in the environment variable TOKENIZER_DIR")
    return os.path.join(folder, WORD_BPE)


class WordEncoder:
    """Encodes text columns; one instance serves a task."""

    def __init__(self, path: str, most_words: int = KNOWN_WORDS):
        self.most_words = most_words
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # How the library spells each plain letter inside the model (bytes as characters).
        spelled = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _LETTERS}
        spelled |= {c.upper(): s for c, s in spelled.items() if not c.isascii() and c not in "ßÿ"}
        self.spelling = str.maketrans({c: s for c, s in spelled.items() if c != s})
        self.known: dict[str, bytes] = {}
        self.coded = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.plain = re.compile(f"[{''.join(spelled)}]+").fullmatch

    def _ids(self, word: str) -> bytes:
        """The word's ids as little-endian 32-bit integers."""
        if word.isascii() and word.isalpha():
            ids = [t.id for t in self.model.tokenize(word)]
        elif self.plain(word):
            ids = [t.id for t in self.model.tokenize(word.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return self.coded[ids[0]] if len(ids) == 1 else b"".join([self.coded[i] for i in ids])

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.most_words:
            self.known.clear()
        known, out = self.known, []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._ids(word)
            out.append(ids)
        return out

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), r"[\n\t\r]", " ")
        spaced = pc.replace_substring_regex(spaced, _AFTER_LETTER, r"\1 \2")
        spaced = pc.replace_substring_regex(spaced, _BEFORE_LETTER, r"\1 \2")
        words = pc.split_pattern(spaced, " ")
        offsets = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        encoded = self._encode_words(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        flat = np.frombuffer(b"".join(encoded), dtype=np.uint32)
        firsts = np.cumsum(lengths) - lengths
        codes = coded.indices.to_numpy()
        sizes = lengths[codes]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(ends[-1]) + np.repeat(firsts[codes] - ends[:-1], sizes)
        return flat[at], np.diff(ends[offsets - offsets[0]])

    def encode(self, column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts end to end, number of ids per text); null counts as empty."""
        texts = text_column(column)
        whole = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
        ids, counts = [], []
        for first, last in slices(texts, 8 << 20):
            part = texts.slice(first, last - first)
            if whole[first:last].any():
                lists = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in part.to_pylist()]
                counts.append(np.fromiter(map(len, lists), np.int64, len(lists)))
                ids.append(np.fromiter((i for x in lists for i in x), np.uint32, int(counts[-1].sum())))
            else:
                own, sizes = self._encode_slice(part)
                ids.append(own)
                counts.append(sizes)
        if not ids:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate(ids), np.concatenate(counts)


@functools.lru_cache(maxsize=2)
def encoder(path: str, most_words: int = KNOWN_WORDS) -> WordEncoder:
    """The task's encoder for the tokenizer file ``path``, loaded once per worker; it remembers ``most_words`` words."""
    return WordEncoder(path, most_words)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids; returns the new ids and counts."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
