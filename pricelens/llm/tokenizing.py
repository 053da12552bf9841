"""Token ids of texts from a tokenizer file, encoding each repeated word once.

The byte-level tokenizers read here cut a text at white space before they
look anything up. So the ids of a text are those of its words in a row, where
a word takes the space or line break before it along. Words repeat a lot:
those seen twice are remembered per worker. Texts with other white space than
single spaces and line breaks are cut only at single spaces between words.

The encoder gives exactly the ids of the library's own call on the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: Words remembered per worker.
MAX_KNOWN = 500_000

#: Characters of a remembered word at most: a text without spaces is one word.
MAX_PIECE = 64

#: Slots that mark the words seen once; two words in one slot only cost memory.
_SEEN_SLOTS = 1 << 24

#: Words encoded as one text; longer texts slow the library down.
_JOINED = 64

#: Texts encoded at once; the tokenizer's results are much larger than the ids.
_CHUNK = 1024

#: The single spaces at which any text may be cut.
SAFE_SPACE = re.compile(r"(?<=\S)(?= \S)")

#: Marks the first word of a text, which has no space before it; no text can hold this code point.
_FIRST = "\ud800"

#: What starts a word that has no space before it.
_BARE = (_FIRST, "\n")


class Encoder:
    """Encodes batches of texts; holds one tokenizer and the words seen so far.

    ``specials`` tells whether the strings of special tokens inside a text
    become these tokens, as the library does by default, or ordinary text.
    """

    def __init__(self, path: str, specials: bool = True):
        # Spark runs one task per core, so the library must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not specials
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        # In the vocabulary of byte-level tokenizers, this letter stands for a space.
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes] = {}
        self.seen = np.zeros(_SEEN_SLOTS, dtype=bool)
        self.marks = {mark: self.whole([mark])[0].tobytes() for mark in ".,"}

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, each encoded as it stands."""
        found = []
        for start in range(0, len(texts), _CHUNK):
            some = self.tokenizer.encode_batch_fast(texts[start : start + _CHUNK], add_special_tokens=False)
            found.extend(np.array(e.ids, dtype="<u4") for e in some)
        return found

    def spaced(self, words: list[str]) -> list[bytes]:
        """The ids of words without white space at their ends, each with a space before it."""
        rows = [" " + " ".join(words[k : k + _JOINED]) for k in range(0, len(words), _JOINED)]
        encoded = []
        for ids in self.whole(rows):
            cuts = np.flatnonzero(self.after_space[ids]).tolist()
            raw = ids.tobytes()
            encoded.extend(raw[4 * a : 4 * b] for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True))
        return encoded

    def _learn(self, new: set[str]) -> list[str]:
        """Add the ids of new words; the words added, stems included.

        A last comma or full stop is a token of its own after a letter or
        digit, so such a word has the ids of its stem and then those of the mark.
        """
        known = self.known
        ended = [w for w in new if w[-1] in ".," and w[-2:-1].isalnum()]
        missing = new.difference(ended).union([w[:-1] for w in ended]).difference(known)
        bare = [w for w in missing if w.startswith(_BARE)]
        spaced = list(missing.difference(bare))
        known.update(zip(spaced, self.spaced(spaced), strict=True))
        known.update(zip(bare, (i.tobytes() for i in self.whole([w.removeprefix(_FIRST) for w in bare])), strict=True))
        known.update([(w, known[w[:-1]] + self.marks[w[-1]]) for w in ended])
        return [*spaced, *bare, *ended]

    def _forget(self, new: list[str]) -> None:
        """Keep only new words seen before, while there is room."""
        slots = np.fromiter(map(hash, new), dtype=np.int64, count=len(new)) & (_SEEN_SLOTS - 1)
        again = self.seen[slots]
        self.seen[slots] = True
        room = MAX_KNOWN - (len(self.known) - len(new))
        for word, repeated in zip(new, again.tolist(), strict=True):
            if repeated and room > 0 and len(word) <= MAX_PIECE:
                room -= 1
            else:
                del self.known[word]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as unsigned 32-bit numbers, little-endian."""
        parts = [(_FIRST + t.replace("\n", " \n")).split(" ") for t in texts]
        new = set().union(*parts).difference(self.known)
        odd = {w for w in new if not (body := w[w.startswith(_BARE) :]) or body != body.strip()}
        new -= odd
        whole = {}
        if odd:
            for k, words in enumerate(parts):
                if not odd.isdisjoint(words):
                    whole[k] = b"".join(i.tobytes() for i in self.whole(SAFE_SPACE.split(texts[k])))
                    parts[k] = []
        added = self._learn(new)
        encoded = [whole[k] if k in whole else b"".join(map(self.known.__getitem__, p)) for k, p in enumerate(parts)]
        self._forget(added)
        return encoded


@lru_cache(maxsize=2)
def encoder(path: str, specials: bool = True) -> Encoder:
    """The worker's encoder for a tokenizer file; tasks of the same worker share it."""
    return Encoder(path, specials)
