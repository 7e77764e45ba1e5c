"""Token ids of whole texts, from a byte-level BPE tokenizer file.

Byte-level BPE never merges across a single space between two visible
characters. So a word and the space before it are encoded once and their ids
remembered; put together, they are the ids of the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Latin letters, then ASCII punctuation: byte-level BPE always parts a word between the two.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")
REMEMBERED_WORDS = 3 << 17  # about 80 MB of memory in each worker

# The character that stands for each byte in the vocabulary: its own where that is visible, else from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(sorted({*range(0x100)} - {*_VISIBLE}))}
_SPACE = chr(_BYTE_CHARACTERS[0x20])


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, given as bytes."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already keeps every core busy
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        vocabulary = self._tokenizer.get_vocab()
        self._begins_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._begins_with_space[[i for token, i in vocabulary.items() if token[0] == _SPACE]] = True
        self._id_bytes = [i.to_bytes(4, "little") for i in range(len(self._begins_with_space))]
        self._after_space: dict[str, bytes] = {}
        self._endings: dict[str, bytes] = {"": b""}

    def _whole(self, text: str) -> bytes:
        found = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a space; they hold no space and do not begin or end with white space."""
        known, endings, others = self._after_space, self._endings, []
        tokenize, id_bytes = self._model.tokenize, self._id_bytes
        for word in words:
            if word.isascii() and word.isalpha():
                known[word] = b"".join([id_bytes[token.id] for token in tokenize(_SPACE + word)])
                continue
            plain = _PLAIN_WORD.fullmatch(word)
            if not plain:
                others.append(word)
                continue
            letters, ending = plain.groups()
            if ending not in endings:
                endings[ending] = self._whole(ending)
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            known[word] = b"".join([id_bytes[token.id] for token in tokenize(_SPACE + letters)]) + endings[ending]
        for at in range(0, len(others), 4096):
            run = others[at : at + 4096]
            data = self._whole(" " + " ".join(run))
            # Only a word's first token begins with a space.
            starts = np.flatnonzero(self._begins_with_space[np.frombuffer(data, "<u4")]) * 4
            for word, start, end in zip(run, starts.tolist(), [*starts[1:].tolist(), len(data)], strict=True):
                known[word] = data[start:end]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text is an empty one."""
        known = self._after_space
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            self._endings = {"": b""}
        cut = [(text or "").split(" ") for text in texts]
        new = {word for words in cut for word in words[1:] if word not in known}
        self._learn({word for word in new if word and not word[0].isspace() and not word[-1].isspace()})
        out = []
        for text, words in zip(texts, cut):
            try:
                if words[0][-1:].isspace():
                    raise KeyError
                out.append(self._whole(words[0]) + b"".join(map(known.__getitem__, words[1:])))
            except KeyError:  # a run of white space, or white space at an end
                out.append(self._whole(text or ""))
        return out


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept with its remembered words for later tasks of the same process."""
    return TextEncoder(path)
