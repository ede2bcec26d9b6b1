"""Encode text columns as token ids using a vocabulary file from the ``tokenizers`` library."""

import codecs
import json
import os
import re
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from paylens.llm.arrays import to_binary_column, to_bytes_list, flatten_values

# Tables store each token id sequence as a binary value of little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ENCODING_SLICE_BYTES = 2 << 20

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 32
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PUNCTUATION = b"!\"#$%&'()*+,-./:;?"
# Latin letters with an optional leading space, which a byte-level tokenizer treats as one word.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map printable bytes to themselves and the rest, in order, to U+0100 and up.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(code) if code in _UNPRINTABLE else code)
    for code in range(256)
)


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _splits_at_white_space(config: dict) -> bool:
    """Return whether this tokenizer's tokens never cross a ``_piece_offsets`` boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_are_simple = all(
        re.fullmatch(r"<[|\w]+>", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and added_tokens_are_simple
    )


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets after words or visible text, and before a word's leading space."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - ord("a") < 26
    punctuation_mask = data.tobytes().translate(
        bytes(code in _PUNCTUATION for code in range(256))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_boundary[1:-1] |= is_letter[:-1] & np.frombuffer(punctuation_mask, bool)[1:]
    space_offsets = np.flatnonzero((data[:-1] == 0x20) & ~is_boundary[:-2])
    next_bytes = data[space_offsets + 1]
    is_boundary[space_offsets] = (next_bytes > 0x20) & ~np.isin(
        next_bytes, _UNICODE_SPACE_LEAD_BYTES
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes each text like ``Tokenizer.encode`` without special tokens, then appends ``end_id``.

    Byte-level BPE never merges across words, so each distinct word is encoded once and up to
    400,000 are cached. Other tokenizer types receive whole texts. With ``escape_specials``,
    special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str, end_id: int, escape_specials: bool = False):
        self.end_id = end_id
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _splits_at_white_space(json.loads(self._definition))
        self._escape_specials = escape_specials
        self._tokenizer: Tokenizer | None = None
        self._known: dict[bytes, bytes] = {}

    def largest_id(self) -> int:
        """Return the largest token id the encoder can produce."""
        return max(self.end_id, *self._load().get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null text is treated as empty."""
        data, offsets = flatten_values(texts)
        boundaries = (
            _piece_offsets(data, offsets) if self._by_word else np.unique(offsets)
        )
        pieces = to_binary_column(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._ids_of(to_bytes_list(pieces.dictionary)), pa.large_binary()
        )
        ids, piece_offsets = flatten_values(encoded.take(pieces.indices), ID_TYPE)
        id_offsets = piece_offsets[np.searchsorted(boundaries, offsets)]
        return np.insert(ids, id_offsets[1:], self.end_id), id_offsets + np.arange(
            len(offsets)
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._escape_specials
        return tokenizer

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        if self._tokenizer is None:
            self._tokenizer = self._load()
        tokenize_word = self._tokenizer.model.tokenize
        cache = self._known

        def encode_piece(piece: bytes) -> bytes:
            text = piece.decode(errors="replace")
            if self._by_word and _PLAIN_WORD.fullmatch(text):
                byte_level_text, _ = codecs.charmap_decode(
                    piece, "strict", _BYTE_TO_UNICODE
                )
                ids = [token.id for token in tokenize_word(byte_level_text)]
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            packed = struct.pack(f"<{len(ids)}I", *ids)
            if (
                len(cache) < _MAX_CACHED_PIECES
                and len(piece) <= _MAX_CACHED_PIECE_BYTES
            ):
                cache[piece] = packed
            return packed

        return [cache.get(piece) or encode_piece(piece) for piece in pieces]
