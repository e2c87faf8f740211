"""Token ids for whole texts, computed once for each distinct word.

The tokenizers handled here drop white space and never merge across it, so
a text's ids are the ids of its space-separated pieces in order.  Real text
repeats its words, and looking a word up costs a small part of encoding it.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Memory for the words that one Python worker remembers, and what a word takes besides its letters.
KNOWN_BYTES, WORD_BYTES = 256 << 20, 200


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextEncoder:
    """Encodes Arrow string arrays with a white-space-dropping, lower-casing tokenizer."""

    def __init__(self, path: str, end_id: int, known_bytes: int = KNOWN_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.known_bytes, self.most_bytes = 0, known_bytes
        self.end = np.array([end_id], "<u4").tobytes()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = {"": b""} | dict(zip(",.", self._each([",", "."])))

    def _each(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words made of letters only, encoded in one call."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
        if len(ends) != len(words):  # a letter that the tokenizer takes for something else
            return self._each(words)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _pool(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece.  Remembered are words without case and without a final comma or stop."""
        keys, tails = [], []
        for piece in pieces:
            word = piece[:-1] if piece.endswith((",", ".")) else piece
            lower = word.lower()
            if lower.isalpha() and (word.isascii() or not ("\u03a3" in word or "\u0130" in word)):
                keys.append(lower)
                tails.append(self.marks[piece[len(word) :]])
            else:  # capital sigma and dotted I have more than one lower case
                keys.append(piece)
                tails.append(b"")
        missing = {k for k, f in zip(keys, map(self.known.get, keys)) if f is None}
        if missing:
            self.known_bytes += sum(map(len, missing)) + WORD_BYTES * len(missing)
            if self.known_bytes > self.most_bytes // 2:  # words that are not met again until the next time are forgotten
                self.older, self.known = self.known, {}
                missing = set(keys)
                self.known_bytes = sum(map(len, missing)) + WORD_BYTES * len(missing)
            met = {k: f for k in missing if (f := self.older.get(k)) is not None}
            self.known |= met
            new = missing - met.keys()
            letters = [k for k in new if k.isalpha()]
            others = [k for k in new if not k.isalpha()]
            self.known.update(zip(letters, self._words(letters)))
            self.known.update(zip(others, self._each(others)))
        found = map(self.known.get, keys)
        return [ids + tail for ids, tail in zip(found, tails)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with the end id after each text, and where each text starts.

        The second array has one more entry than there are texts.
        """
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        ends = pieces.offsets.to_numpy()[1:].astype(np.int64) - pieces.offsets[0].as_py()
        words = pieces.flatten().dictionary_encode()
        pool = [*self._pool(words.dictionary.to_numpy(zero_copy_only=False).tolist()), self.end]
        sizes = np.fromiter(map(len, pool), np.int32, len(pool)) // 4
        starts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        lists = pa.ListArray.from_arrays(starts, pa.array(np.frombuffer(b"".join(pool), "<u4")))
        taken = lists.take(pa.array(np.insert(words.indices.to_numpy(), ends, len(pool) - 1)))
        after = taken.offsets.to_numpy()[1:].astype(np.int64)
        return taken.values.to_numpy(), np.concatenate(([0], after[ends + np.arange(len(texts))]))


@functools.lru_cache(maxsize=4)
def encoder(path: str, end_id: int, known_bytes: int = KNOWN_BYTES) -> TextEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return TextEncoder(path, end_id, known_bytes)
