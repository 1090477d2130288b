"""Token ids of whole texts for a tokenizer whose tokens hold only letters, one digit or only marks.

Texts are cut as one run of bytes at ASCII white space and between ASCII letters,
digits and marks. Each different word of a slice is looked up once; its ids are
then copied to all places where it stands.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from stratum.llm.texts import text_bytes

# Words that a worker remembers, and bytes of them; beyond either it starts afresh.
MEMO_WORDS = 1_000_000
MEMO_BYTES = 64_000_000
# Characters of unknown words that are encoded in one call.
LEARNT_CHARS = 50_000

# White space becomes the blank and A-Z lower case, as in the tokenizer itself.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[9:14] = 32
_FOLDED[65:91] += 32
# Kinds of bytes: blanks and parts of other characters 0, letters 1, digits 2, the apostrophe 4, other marks 3.
_KINDS = np.array([0 if b > 127 or b == 32 else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 4 if b == 39 else 3
                   for b in range(256)], np.uint8)
# Whether a word may be cut between two kinds. Short forms such as 's begin with their apostrophe.
_CUTS = np.array([[a > 0 < b and (a != b or a == 2) and (a, b) not in ((4, 1), (4, 3), (3, 4)) for b in range(5)]
                  for a in range(5)]).ravel()


def _is_plain(word: str) -> bool:
    """Whether a word holds only European letters, in lower case and composed, which the tokenizer takes as they are."""
    return word.isalpha() and max(word) < "\u0530" and word.lower() == word and unicodedata.is_normalized("NFC", word)


class WordTokenizer:
    """Ids as the tokenizer itself gives them, without special tokens.

    ``definition`` is the text of a tokenizer file that drops white space and case and
    splits texts as said above, but for short forms after an apostrophe. Strings
    of special tokens inside a text are ordinary text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # For plain words nothing is left to fold or to split but the words themselves.
        self.short = Tokenizer(self.tokenizer.model)
        self.short.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self.held = 0

    def _learn(self, words: list[bytes]) -> None:
        """Encode unknown words many at a time, plain ones by the shorter way."""
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = np.array([_is_plain(t.strip(" ")) for t in texts], bool)
        ids, counts = [], []
        order = np.argsort(~plain, kind="stable").tolist()
        first, turn = 0, int(plain.sum())
        while first < len(order):
            part, size, last = [], 0, turn if first < turn else len(order)
            while first < last and size < LEARNT_CHARS:
                part.append(texts[order[first]])
                size, first = size + len(part[-1]), first + 1
            found, count = (self._encode_plain if last == turn else self._encode_any)(part)
            ids.append(found)
            counts.append(count)
        self.places.update(zip((words[k] for k in order), range(len(self.places), len(self.places) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])
        self.held += sum(map(len, words)) + 4 * sum(map(len, ids))

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words and how many each has: every one is a single word to the tokenizer, with one last token."""
        found = self.short.encode_batch_fast([" ".join(texts)], add_special_tokens=False)[0]
        ids = np.array(found.ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1)

    def _encode_any(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words; the offsets of the tokens tell whose they are."""
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
        at = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
        return np.array(found.ids, np.uint32), np.diff(np.searchsorted(at, starts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin and end in it. Null is the empty text."""
        data, bounds = text_bytes(texts)
        data = _FOLDED[data]
        begins = data == 32
        kinds = _KINDS[data]
        begins[1:] |= _CUTS[5 * kinds[:-1] + kinds[1:]]
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        offsets = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        words = pieces.dictionary_encode()
        different = words.dictionary.to_pylist()
        if self.held > MEMO_BYTES or len(self.places) > MEMO_WORDS:
            self._forget()
        if fresh := [w for w in different if w not in self.places]:
            self._learn(fresh)
        place = np.fromiter(map(self.places.__getitem__, different), np.int64, len(different))[words.indices.to_numpy()]
        counts = self.ends[place + 1] - self.ends[place]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.ends[place] - ends + counts, counts) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(starts, bounds)]

    def encode_ended(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """``encode`` with ``end_id`` after the ids of each text."""
        ids, bounds = self.encode(texts)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer_for(definition: str) -> WordTokenizer:
    """One tokenizer, with the words that it remembers, per definition and worker process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def read_definition(tokenizer_file: str | None = None) -> str:
    """Text of a tokenizer file, by default the word-level one in the folder TOKENIZER_DIR."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
