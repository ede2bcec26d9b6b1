"""A bit-packed file format for token ids with a fixed bit width.

All numbers are little-endian, and the first id of a block occupies its least significant bits::

    blocks    up to ``block_ids`` ids each, padded to a multiple of 64 ids
    offsets   one uint64 start offset per block, plus the end offset of the last block
    footer    uint64 number of ids, uint32 ``block_ids``, uint32 bits per id, 8 magic bytes
"""

import struct

import numpy as np
import pyarrow as pa

from paylens.llm.tokens import ID_TYPE

BLOCK_IDS = 65_536

_MAGIC = b"TOKBITS1"
_FOOTER = "<QII8s"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids at a width of 1 to 32 bits. Every 64 ids fill exactly ``bits`` 64-bit words."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"Id {ids.max()} does not fit into {bits} bits.")
    lanes = (
        np.pad(ids, (0, -len(ids) % 64)).reshape(-1, 64).T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 64)
        words[word] |= values << shift
        if shift + bits > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Decode bit-packed ids, including any padding."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits).T.copy()
    lanes = np.empty((64, words.shape[1]), ID_TYPE)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        values = words[word] >> shift
        if shift + bits > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & ((1 << bits) - 1)
    return lanes.T.ravel()


class PackedWriter:
    """Writes ids to a stream in blocks. Call ``finish`` to complete the file."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int = BLOCK_IDS):
        self.n_ids = 0
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.empty(0, ID_TYPE)
        self._offsets = [0]

    def append(self, ids: np.ndarray) -> None:
        """Buffer the ids and write any full blocks."""
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Write the last block, the offsets and the footer."""
        if len(self._waiting):
            self._write_block()
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(
            struct.pack(_FOOTER, self.n_ids, self._block_ids, self._bits, _MAGIC)
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        self._offsets.append(
            self._offsets[-1] + self._stream.write(pack_ids(block, self._bits))
        )


class PackedReader:
    """Random-access reader that loads only the blocks overlapping the requested range."""

    def __init__(self, file: pa.NativeFile):
        footer_bytes = struct.calcsize(_FOOTER)
        end = file.size() - footer_bytes
        footer = file.read_at(footer_bytes, max(end, 0))
        if end < 0 or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete file of packed token ids.")
        self.n_ids, self._block_ids, self.bits, _ = struct.unpack(_FOOTER, footer)
        table_bytes = 8 * (-(-self.n_ids // self._block_ids) + 1)
        self._offsets = np.frombuffer(
            file.read_at(table_bytes, end - table_bytes), "<u8"
        ).tolist()
        self._file = file

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"The file has {self.n_ids} ids, not those from {start} to {stop}."
            )
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(index)
            for index in range(first_block, -(-stop // self._block_ids))
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *blocks])[
            offset : offset + stop - start
        ]

    def _block(self, index: int) -> np.ndarray:
        start, stop = self._offsets[index : index + 2]
        return unpack(self._file.read_at(stop - start, start), self.bits)[
            : self._block_ids
        ]
