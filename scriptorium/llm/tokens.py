"""Token ids of whole text columns from a ``tokenizers`` file.

Byte-pair encoding works within words, so each distinct word is encoded once
per worker and its ids are copied to every place where it stands.
"""

import os
import re

import numpy as np
import pyarrow as pa

from .textbytes import WordFinder, WordTable, not_white, text_blocks
from .worker import shared

#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED = 2_000_000

_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
_STOP = np.array([b in b".,|" for b in range(256)])


#: Words that every splitting rule keeps whole: letters up to U+00FF.
_PLAIN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Byte-level tokenizers write each byte as a printable character: itself where
#: Latin-1 has one, else the next of those from U+0100 on.
_SHOWN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_BYTE_CHARS = {b: b for b in _SHOWN} | {
    b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))
}


class TokenEncoder:
    """Encodes texts with a byte-pair tokenizer whose splitting rule never joins
    text across the start of white space, or across the end of a run of ASCII
    letters that a full stop, comma or bar follows.  This holds for the common
    rules that split into letters, digits, symbols and white space.

    The strings of special tokens inside a text are ordinary text, unless
    ``special`` makes them those tokens, as the library does by default.
    """

    def __init__(self, path: str, special: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        self.keeps_space = bool(self._ids([" "])[0])
        upper, lower = self._ids(["ABC", "abc"])
        self.fold = upper == lower
        self.finder = WordFinder(not_white(), fold=self.fold)
        added = self.tokenizer.get_added_tokens_decoder().values() if special else ()
        self.marks = [x.content.lower().encode() for x in added]
        sample = ["word", " Été", "ÿa"] if self.keeps_space else ["word", "Été", "ÿa"]
        self.direct = True
        self.direct = [self._encode_word(x) for x in sample] == self._ids(sample)
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_word(self, word: str) -> list[int] | None:
        """Ids of a word that is one piece under every rule, straight from the
        tokenizer's merges; None for any other text."""
        if not self.direct or not _PLAIN.fullmatch(word):
            return None
        shown = (word.lower() if self.fold else word).encode().decode("latin-1").translate(_BYTE_CHARS)
        return [x.id for x in self.tokenizer.model.tokenize(shown)]

    def _forget(self) -> None:
        self.known = WordTable(REMEMBERED)
        self.ids, self.bounds = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)

    def _pieces(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte ranges that can be encoded on their own."""
        solid = self.finder.is_word[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        # white space may continue a run that a wider space character began, so
        # the character before must be ASCII or one of the letters after 0xC3
        plain = solid & (data < 0x80)
        plain[1:] |= data[:-1] == 0xC3
        cut[1:-1] |= ~solid[1:] & plain[:-1]
        cut[1:-1] |= _STOP[data[1:]] & _LETTER[data[:-1]]
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        if not self.keeps_space and len(data):
            blank = np.flatnonzero(solid)
            first = np.searchsorted(blank, starts)
            starts = np.minimum(blank[np.minimum(first, len(blank) - 1)], ends) if len(blank) else ends
            starts = np.where(first == len(blank), ends, starts)
            starts, ends = starts[starts < ends], ends[starts < ends]
        return starts, ends

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        words = [data[a:b].tobytes().decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        found = [self._encode_word(x) for x in words]
        rest = [k for k, x in enumerate(found) if x is None]
        for k, ids in zip(rest, self._ids([words[k] for k in rest]), strict=True):
            found[k] = ids
        count = self.known.count
        used = self.bounds[count]
        bounds = used + np.cumsum([len(x) for x in found])
        while len(self.bounds) <= count + len(found):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        while len(self.ids) < bounds[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.bounds[count + 1 : count + 1 + len(found)] = bounds
        self.ids[used : bounds[-1]] = np.fromiter((i for x in found for i in x), np.uint32, bounds[-1] - used)
        self.known.add(hashes)

    def blocks(self, texts: pa.Array):
        """Yield ``(first row, bounds, ids)``: the ids of row ``first + r`` are
        ``ids[bounds[r]:bounds[r + 1]]``.  A null text has none."""
        for row, offsets, data in text_blocks(texts):
            starts, ends = self._pieces(offsets, data)
            hashes = self.finder.hash(data, starts, ends)
            slots = self.known.find(hashes)
            if (slots < 0).any():
                new, where = np.unique(hashes[slots < 0], return_index=True)
                if self.known.count + len(new) > REMEMBERED:
                    self._forget()
                    new, where = np.unique(hashes, return_index=True)
                else:
                    where = np.flatnonzero(slots < 0)[where]
                self._learn(data, starts[where], ends[where], new)
                slots = self.known.find(hashes)
            lengths = self.bounds[slots + 1] - self.bounds[slots]
            total = np.concatenate([[0], np.cumsum(lengths)])
            ids = self.ids[np.repeat(self.bounds[slots] - total[:-1], lengths) + np.arange(total[-1])]
            yield row, *self._with_special(offsets, data, total[np.searchsorted(starts, offsets)], ids)

    def _with_special(self, offsets: np.ndarray, data: np.ndarray, bounds: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts that may hold a special token are encoded again, each as a whole."""
        body = data.tobytes().lower() if self.marks else b""
        if not any(m in body for m in self.marks):
            return bounds, ids
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for r, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            if any(body.find(m, a, b) >= 0 for m in self.marks):
                parts[r] = np.array(self._ids([data[a:b].tobytes().decode()])[0], np.uint32)
        return np.cumsum([0, *map(len, parts)]), np.concatenate(parts)


def encoder(path: str, special: bool = False) -> TokenEncoder:
    """The encoder for ``path`` that all tasks of a Python worker share."""
    return shared(f"encoder {path} {special}", lambda: TokenEncoder(path, special))
