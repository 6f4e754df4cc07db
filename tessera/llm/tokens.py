"""Token ids of whole texts, exactly as the tokenizers library gives them.

Byte-level BPE never merges across the border between two pre-tokens, so a text is cut at
such borders, each distinct piece is encoded once by the library and remembered, and the ids
of a text are put together from its pieces.
"""

from __future__ import annotations

import json
import re
import struct

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Unicode white space. (``\s`` also holds the four ASCII separators 0x1C to 0x1F.)
_WS = "\t-\r \x85\xa0  -     　"

#: A piece: white space and a word, white space and a run of signs, or white space at the end.
#: A cut lies after a run of letters and digits or before white space, where no pre-token goes on.
_PIECE = re.compile(f"[{_WS}]*'?[^\\W_]+|[{_WS}]*(?:[^\\w{_WS}]|_)+|[{_WS}]+")

#: Two white-space characters side by side, whose split into pre-tokens depends on what follows.
_WS_RUN = re.compile(f"[{_WS}]{{2}}")

#: What a text must hold to have such a run. These are found much faster than the run itself.
_RARE = ["  ", " \n", "\n ", "\n\n", *(chr(c) for c in range(0x3001) if re.match(f"[{_WS}]", chr(c)) and chr(c) not in " \n")]

#: Pieces remembered since the last change of generation (about 200 bytes each). What was used in one
#: generation is remembered through the next.
MEMO_PIECES = 250_000


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceEncoder(dict):
    """Encodes texts with a byte-level BPE tokenizer that keeps case and white space.

    The dictionary maps the words of texts cut at single spaces to the ids of the word with
    that space before it; a key that begins with a space or line feed stands for itself.
    """

    def __init__(self, spec: str):
        super().__init__()
        content = json.loads(spec)
        steps = content.get("pre_tokenizer") or {}
        if content.get("normalizer") or steps.get("type") != "ByteLevel" or not steps.get("use_regex", True):
            raise ValueError("the tokenizer must be byte-level BPE with its usual split pattern")
        if steps.get("add_prefix_space"):
            raise ValueError("a tokenizer that adds a space before each text cannot encode pieces")
        self._tokenizer = Tokenizer.from_str(spec)
        self._model = self._tokenizer.model
        self._special = [t["content"] for t in content.get("added_tokens", [])]
        self._table = _byte_characters()
        self._packed = [struct.pack("<I", i) for i in range(max(self._tokenizer.get_vocab().values()) + 1)]
        self._pieces: dict[str, bytes] = {}
        self._older_pieces: dict[str, bytes] = {}
        self._older_words: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        if piece[0] == " " and piece[1:].isalpha():
            return self[piece[1:]]
        found = self._pieces.get(piece)
        if found is None:
            found = self._older_pieces.get(piece) or self._encode_piece(piece)
            if len(self._pieces) >= MEMO_PIECES:
                self._older_pieces, self._pieces = self._pieces, {}
            self._pieces[piece] = found
        return found

    def _encode_piece(self, piece: str) -> bytes:
        if piece.isalpha():
            return self._encode_letters(piece)
        ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_letters(self, letters: str) -> bytes:
        """The ids of one pre-token: letters, perhaps with a space before them."""
        if letters.isascii():  # only the space is written in another way
            written = self._table[ord(" ")] + letters[1:] if letters[0] == " " else letters
        else:
            written = letters.encode().decode("latin-1").translate(self._table)
        return b"".join([self._packed[t.id] for t in self._model.tokenize(written)])

    def __missing__(self, word: str) -> bytes:
        found = self._older_words.get(word)
        if found is None:
            if word.isalpha():
                found = self._encode_letters(" " + word)
            elif word[:-1].isalpha():  # the sign after a run of letters begins a new pre-token
                found = self[word[:-1]] + self._piece(word[-1])
            else:
                text = word if word[:1] in (" ", "\n") else " " + word
                found = b"".join(map(self._piece, _PIECE.findall(text)))
        if len(self) >= MEMO_PIECES:
            self._older_words = dict(self)
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self._special):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if any(map(text.__contains__, _RARE)) and _WS_RUN.search(text):
            return b"".join(map(self._piece, _PIECE.findall(text)))
        first, *words = text.replace("\n", " \n").split(" ")
        start = b"".join(map(self._piece, _PIECE.findall(first)))
        return start + b"".join(map(self.__getitem__, words))


_ENCODERS: dict[int, PieceEncoder] = {}


def shared_encoder(spec: Broadcast) -> PieceEncoder:
    """This Python worker's encoder for a broadcast tokenizer; later tasks reuse what it knows."""
    key = hash(spec.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(spec.value)
    return _ENCODERS[key]


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """The content of a tokenizer file (a few MB) for all tasks; only the driver opens it."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
