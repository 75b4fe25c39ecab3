"""Token ids of whole texts, with each distinct word encoded once per Python process."""

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np


class TextEncoder:
    """Encodes texts with a tokenizer definition; ids are little-endian unsigned 32-bit bytes.

    Tokenizers that never join characters across spaces encode each word the
    same wherever it stands.  Their words are remembered, about ``limit`` at most;
    other tokenizers encode each text as a whole.  Where case does not count and
    a comma or full stop after a letter is a token of its own, only the bare
    word is encoded.  Both properties are tried out on a phrase.  Words of over
    ``longest`` characters are forgotten after each batch, which bounds the bytes remembered.
    """

    def __init__(self, definition: str, limit: int = 800_000, longest: int = 100):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        self.limit, self.longest, self.model = limit, longest, self.tokenizer.model
        self.by_word = self._ids("to be") == self._ids("to") + self._ids("be")
        self.by_stem = self._ids("To, be.") == b"".join(map(self._ids, ("to", ",", "be", "."))) and (
            [t.id for t in self.model.tokenize("be")]
            == np.frombuffer(self._ids("be"), "<u4").tolist())

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        if self.by_stem:  # a lower-case word is what the model itself works on
            plain = {w for w in words if w.isascii() and w.isalpha() and w.islower()}
            for word in plain:
                ids = [t.id for t in self.model.tokenize(word)]
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
            words = [w for w in words if w not in plain]
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        coded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(coded.ids, "<u4")
        places = np.fromiter((start for start, _ in coded.offsets), np.int64, len(ids))
        cuts = np.searchsorted(places, starts)
        packed, cuts = ids.tobytes(), (4 * cuts).tolist()
        self.known |= {w: packed[a:b] for w, a, b in zip(words, cuts, cuts[1:])}

    def _parts(self, word: str) -> tuple[str, ...]:
        """Strings whose ids make up those of ``word``."""
        if not self.by_stem or not word.isascii():
            return (word,)
        stem = word[:-1]
        return (stem.lower(), word[-1]) if word[-1:] in ",." and stem.isalpha() else (word.lower(),)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; null and empty texts have none."""
        if not self.by_word:
            yield from (self._ids(text or "") for text in texts)
            return
        for i in range(0, len(texts), 256):
            split = [(text or "").replace("\n", " ").split(" ") for text in texts[i:i + 256]]
            if len(self.known) > self.limit:
                self.known = {"": b""}
            new = {w for words in split for w in words if w not in self.known}
            parts = {w: self._parts(w) for w in new}
            bare = [w for w in {p for found in parts.values() for p in found} if w not in self.known]
            for k in range(0, len(bare), 4000):
                self._learn(bare[k:k + 4000])
            self.known |= {w: b"".join(map(self.known.__getitem__, p)) for w, p in parts.items()}
            yield from (b"".join(map(self.known.__getitem__, words)) for words in split)
            for word in new.union(bare):
                if len(word) > self.longest:
                    del self.known[word]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """The encoder that all tasks of one Python process use, with the words it remembers."""
    return TextEncoder(definition)
