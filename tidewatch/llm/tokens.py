"""Fast exact tokenization: every word is encoded once and looked up from then on."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

END = b"\0\0\0\0"
#: Words remembered by a Python worker (of pieces with their spaces twice as many), none longer than ``LONGEST`` characters.  Beyond that
#: it forgets those that it hasn't met since it last forgot some, so its memory stays bounded.
REMEMBERED, LONGEST = 500_000, 40
#: Bytes of text whose words are looked up together; a longer text is taken alone.
TOGETHER = 8 << 20


class TokenEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers, for vocabularies of byte pairs.

    With ``spaces`` a word's ids include the space before it; a text is then
    cut where a new token starts whatever surrounds it, and the ids are those
    of its pieces one after the other.  Without, the vocabulary is one of
    lower-case words, which starts a new token at every space.
    """

    def __init__(self, definition: str, spaces: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.pairs = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size()
        self.spaces = spaces
        self.words = _Pieces(self) if spaces else _Words(self)
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def letters(self, word: str) -> bytes:
        """Ids of a run of letters in lower case: nothing to split or normalize, so only the pairs are merged."""
        word = word.lower()
        # ASCII letters are their own signs
        signs = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return _packed([t.id for t in self.pairs.tokenize(signs)])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.spaces:
            return b"".join(ids.tobytes() for ids in self.encode_all(pa.array([text])))
        self.words.forget_some()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each of ``texts`` (null: none), for vocabularies with ``spaces``.

        Arrow finds the distinct pieces of many texts, so that Python only
        looks up each of them once.
        """
        texts = texts.cast(pa.string()).fill_null("")
        named = np.zeros(len(texts), bool)
        for name in self.names:  # a token's name in a text is that token, wherever it stands
            named |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + TOGETHER, "right")))
            for i, ids in enumerate(self._together(texts[first:last]), first):
                yield np.frombuffer(self.whole(texts[i].as_py()), "<u4") if named[i] else ids
            first = last

    def _together(self, texts: pa.Array) -> list[np.ndarray]:
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            return [np.zeros(0, "<u4")] * len(texts)
        data, bounds = texts.buffers()[2][bounds[0]:bounds[-1]].to_pybytes(), bounds - bounds[0]
        cuts = np.append(_starts(data), True)
        cuts[bounds] = True
        cuts = np.flatnonzero(cuts).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        found = self.words.of(pieces.dictionary.to_pylist())
        sizes, places = np.fromiter(map(len, found), np.int64, len(found)) // 4, pieces.indices.to_numpy()
        starts, lengths = (np.cumsum(sizes) - sizes)[places], sizes[places]
        after = np.concatenate(([0], np.cumsum(lengths)))
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(starts - after[:-1], lengths) + np.arange(after[-1])]
        return np.split(ids, after[np.searchsorted(cuts, bounds[1:-1])])


#: What a byte of UTF-8 can be: the first ones of characters of two or three bytes among which there is no white space,
#: and the two of which accented western letters consist, too.
_LETTER, _WHITE, _MARK, _BREAK, _TWO, _THREE, _ACCENTED, _ACCENT = (1 << i for i in range(8))
_KINDS = bytes(sum(kind for kind, ranges in {
    _LETTER: [(65, 90), (97, 122)], _WHITE: [(9, 13), (32, 32)], _MARK: [(33, 64), (91, 96), (123, 126)], _BREAK: [(10, 10)],
    _TWO: [(0xC3, 0xDF)], _THREE: [(0xE4, 0xEF)], _ACCENTED: [(0xC3, 0xC3)], _ACCENT: [(0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF)],
}.items() if any(low <= byte <= high for low, high in ranges)) for byte in range(256))


def _starts(data: bytes) -> np.ndarray:
    """Where in UTF-8 ``data`` a new token starts, whatever comes before and after.

    That is at what follows a letter and isn't one, at white space behind
    anything else, and behind a line break that stands alone.  Other places
    where one starts may be missed: their pieces are only longer.
    """
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)

    def are(kind: int) -> np.ndarray:
        return (kinds & kind) != 0

    letter, ends = are(_LETTER), are(_LETTER | _MARK)  # by their last bytes
    letter[1:] |= are(_ACCENTED)[:-1] & are(_ACCENT)[1:]
    ends[1:] |= are(_TWO)[:-1]
    ends[2:] |= are(_THREE)[:-2]
    found = np.zeros(len(data), bool)
    found[1:] = (letter[:-1] & are(_WHITE | _MARK)[1:]) | (ends[:-1] & are(_WHITE)[1:])
    found[2:] |= ends[:-2] & are(_BREAK)[1:-1] & are(_LETTER | _MARK | _TWO | _THREE)[2:]
    return found


#: Western letters, which lower-case one to one, with ASCII marks behind them.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
_PLAIN_PIECE = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Byte-pair vocabularies write bytes without a printable sign as the characters from 256 on, in order.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}
#: The same as an array, in which a line break gives the space that keeps words apart.
_SIGNS = np.array([32 if byte == 10 else _BYTE_SIGNS.get(byte, byte) for byte in range(256)], "<u4")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """Ids by word."""

    most = REMEMBERED // 2

    def __init__(self, encoder: TokenEncoder):
        self.encoder, self.older = encoder, {}

    def forget_some(self) -> None:
        """Once there are many, keeps the words met since the last time at hand and drops those before."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.ids(word)
        if len(word) <= LONGEST:
            self[word] = found
        return found

    def ids(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain is None:
            return self.encoder.whole(word)
        letters, marks = plain.groups()
        if marks:  # tokens of their own too; the letters alone are remembered only once they are met alone
            return (self.get(letters) or self.encoder.letters(letters)) + self[marks]
        return self.encoder.letters(letters)


class _Pieces(_Words):
    """Ids by piece of a text, spaces included, so that there are more of them."""

    most = REMEMBERED

    def __init__(self, encoder: TokenEncoder):
        super().__init__(encoder)
        self.merger = Tokenizer(encoder.pairs)
        self.merger.pre_tokenizer = CharDelimiterSplit(" ")
        self.lengths = np.zeros(encoder.size, np.int64)
        for token, i in encoder.tokenizer.get_vocab().items():
            self.lengths[i] = len(token)

    def of(self, pieces: list[str]) -> list[bytes]:
        """Ids of each of ``pieces``, which are all different."""
        self.forget_some()
        found, new = list(map(self.get, pieces)), []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            piece = pieces[i]
            if piece not in self.older and _PLAIN_PIECE.fullmatch(piece):
                new.append(i)
            else:
                found[i] = self[piece]
        words = [pieces[i] for i in new]
        merged = self.merged(words)
        for i, ids in zip(new, merged):
            found[i] = ids
        self.update((word, ids) for word, ids in zip(words, merged) if len(word) <= LONGEST)
        return found

    def ids(self, word: str) -> bytes:
        return self.encoder.whole(word)

    def merged(self, words: list[str]) -> list[bytes]:
        """Ids of runs of letters, with or without a space before them: only the pairs are merged, for all in one call."""
        if not words:
            return []
        data = np.frombuffer("\n".join(words).encode(), np.uint8)
        signs = _SIGNS[data].tobytes().decode("utf-32-le")
        ids = np.array(self.merger.encode_batch_fast([signs], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(np.flatnonzero(data == 10), len(data)) - np.arange(len(words))
        # every sign stands for a byte, so the tokens' lengths tell where a word's ids end
        ends, packed = (4 * np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 4).tolist(), ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def encoder_of(definition: str, spaces: bool) -> TokenEncoder:
    """One encoder per Python worker, which keeps its words from task to task."""
    return TokenEncoder(definition, spaces)


def shared_definition(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file at ``path`` (a few MB), read once and handed to every executor."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
