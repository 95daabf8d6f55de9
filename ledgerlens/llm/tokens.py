"""Token ids of whole texts, with the ids of repeated words looked up instead of computed again.

The tokenizers handled here never join text across the start of a run of white space.
A text therefore splits into pieces (white space and the word after it) whose ids,
joined, are exactly the ids of the text.  Arrow finds the different pieces of many texts at once,
so each is looked up once for all of them.  Each Python worker keeps the ids of the
pieces it has met, so the slow merge step runs once per piece and worker.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = "\\t-\\r \\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD_END = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
#: Latin letters; a run of them, with the space before it, goes through the merge step as one word.
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0132-\u0148\u014a-\u017e"
WORD = re.compile(f" ?[{LETTERS}]+")
#: A word with a line break before it or marks after it, which are words of their own.
MARKED = re.compile(f"(\n?)( ?[{LETTERS}]+)([!-&(-/:-@\\[-`{{-~]*)")
#: Pieces remembered by one worker (about 150 MB), and as many again that were in use before those.
REMEMBERED = 700_000
#: White space to some tokenizers only; texts with it are encoded whole.
DISPUTED = "\x85"
#: Characters of a text that are split at once.
SECTION = 1 << 20
#: Characters of the texts whose pieces are looked up together.
TOGETHER = 1 << 23
# What UTF-8 bytes can be part of.
OTHER, LETTER, MARK, BLANK, BLANK_END = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[c for c in range(128) if chr(c).isalpha()]] = LETTER
KINDS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = MARK
KINDS[[9, 10, 11, 12, 13, 32]] = BLANK
#: Last bytes of white space outside ASCII; after the byte 0xC3 they end a letter instead.
KINDS[list({chr(c).encode()[-1] for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)})] = BLANK_END

_loaded: dict[str, TextEncoder] = {}


class TextEncoder(dict):
    """Ids of pieces of text as little-endian unsigned 32-bit numbers, computed when first asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.before: dict[str, bytes] = {}
        letters = [chr(c) for c in range(0x180) if WORD.fullmatch(chr(c))]
        self.spelling = {ord(c): self._spell(c) for c in letters}
        self.spelling[ord(" ")] = self._spell(" a").removesuffix(self._spell("a"))

    def _spell(self, word: str) -> str:
        """A word in the symbols that the merge step works on."""
        if self.tokenizer.normalizer:
            word = self.tokenizer.normalizer.normalize_str(word)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word))

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        if ids is None:
            if WORD.fullmatch(piece):
                ids = array("I", [token.id for token in self.merge(piece.translate(self.spelling))]).tobytes()
            elif marked := MARKED.fullmatch(piece):
                ids = b"".join([self[part] for part in marked.groups() if part])
            else:
                ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED:
            self.before = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, without special tokens."""
        return b"".join(map(self.__getitem__, [text] if DISPUTED in text else PIECE.findall(text)))


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _loaded:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _loaded[path] = TextEncoder(path)
    return _loaded[path]


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sections(text: str) -> Iterator[str]:
    """A long text in parts that end where a word ends, so that their ids join up."""
    start = 0
    while len(text) - start > SECTION:
        border = WORD_END.search(text, start + SECTION)
        if not border:
            break
        yield text[start:border.start()]
        start = border.start()
    yield text[start:]


def _encode_together(encode: TextEncoder, texts: list[str]) -> Iterator[bytes]:
    """The ids of each text, from the ids of their different pieces.

    Texts are cut where white space starts and where a mark follows a letter.  They are left whole where bytes don't tell,
    so a piece can hold several words.
    """
    _, borders, content = pa.array(texts, pa.large_string()).buffers()
    borders = np.frombuffer(borders, np.int64, len(texts) + 1)
    if not borders[-1]:
        yield from [b""] * len(texts)
        return
    data = np.frombuffer(content, np.uint8, borders[-1])
    kinds = KINDS[data]
    kinds[1:][data[:-1] == 0xC3] = LETTER
    before, here = kinds[:-1], kinds[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (here == BLANK) & (before < BLANK) | (here == MARK) & (before == LETTER)
    cut[borders] = True
    cuts = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), content).dictionary_encode()
    ids = pa.array([encode[piece] for piece in pieces.dictionary.to_numpy(zero_copy_only=False)], pa.large_binary()).take(pieces.indices)
    _, ends, joined = ids.buffers()
    places = np.frombuffer(ends, np.int64, len(cuts))[np.searchsorted(cuts, borders)].tolist()
    joined = memoryview(joined)
    for start, end in zip(places, places[1:]):
        yield bytes(joined[start:end])


def encode_texts(path: str, texts: list[str | None]) -> Iterator[bytes]:
    """The ids of each text (null: none)."""
    coder, some, size = encoder(path), [], 0
    for text in texts:
        text = text or ""
        if len(text) > SECTION and DISPUTED not in text:
            yield from _encode_together(coder, some)
            some, size = [], 0
            yield b"".join(map(coder.encode, sections(text)))
            continue
        some.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield from _encode_together(coder, some)
            some, size = [], 0
    yield from _encode_together(coder, some)
