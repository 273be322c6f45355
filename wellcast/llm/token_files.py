"""Random-access file format for a grammar-compressed shard of token ids.

All numbers are little-endian. The header is followed by these sections, in order:

- the document ids (8 bytes each), id validity flags (1 byte) and token end offsets (8 bytes);
- the id of each terminal symbol, and the expansion length of each rule (4 bytes each);
- the two symbols of each rule;
- the starting token offset of each *frame* of 256 symbols (8 bytes);
- the symbol sequence.

Symbols are bit-packed at the width of the largest symbol. A reader loads the tables once, then
reads only the frames that contain the requested tokens.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from wellcast.llm.arrays import lengths_to_offsets
from wellcast.llm.grammar import Grammar, compress

MAGIC = b"REPAIR01"

# Magic bytes, then the document, terminal, rule and symbol counts, and the symbol bit width.
_HEADER_FORMAT = "<8s5Q"
_FRAME_SIZE = 256


def serialize_shard(
    doc_ids: pa.Array, n_tokens: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialize a shard from concatenated ``token_ids`` and per-document lengths ``n_tokens``."""
    grammar, symbols = compress(token_ids)
    n_terminals = len(grammar.alphabet)
    bit_width = max(len(grammar.lengths) - 1, 1).bit_length()
    header_fields = (
        len(doc_ids),
        n_terminals,
        len(grammar.rules),
        len(symbols),
        bit_width,
    )
    sections = [
        struct.pack(_HEADER_FORMAT, MAGIC, *header_fields),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_valid().to_numpy(zero_copy_only=False).astype("u1"),
        np.cumsum(n_tokens).astype("<i8"),
        grammar.alphabet.astype("<u4"),
        grammar.lengths[n_terminals:].astype("<u4"),
        _pack_bits(grammar.rules.ravel(), bit_width),
        lengths_to_offsets(grammar.lengths[symbols])[:-1:_FRAME_SIZE].astype("<i8"),
        _pack_bits(symbols, bit_width),
    ]
    return b"".join(sections)


class ShardReader:
    """Reader that loads an open shard's tables eagerly and decodes its tokens on demand."""

    def __init__(self, source: pa.NativeFile):
        header = struct.unpack(
            _HEADER_FORMAT, source.read(struct.calcsize(_HEADER_FORMAT))
        )
        magic, n_docs, n_terminals, n_rules, self._n_symbols, self._width = header
        if magic != MAGIC:
            raise ValueError("This is not a file of grammar-compressed token ids.")

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                source.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        self.doc_ids = pa.array(
            read_array("<i8", n_docs), mask=read_array("u1", n_docs) == 0
        )
        self.offsets = np.r_[0, read_array("<i8", n_docs)]
        alphabet = read_array("<u4", n_terminals)
        lengths = np.r_[np.ones(n_terminals, np.int64), read_array("<u4", n_rules)]
        rules = _unpack_bits(
            source.read(self._n_bytes(2 * n_rules)), 2 * n_rules, self._width
        )
        self.grammar = Grammar(alphabet, rules.reshape(-1, 2), lengths)
        self._frame_starts = read_array("<i8", -(-self._n_symbols // _FRAME_SIZE))
        self._source = source
        self._symbols_at = source.tell()

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the shard-relative range ``[start, stop)``, clamped to bounds."""
        start = max(start, 0)
        stop = min(stop, self.offsets[-1])
        if start >= stop:
            return np.zeros(0, np.uint32)
        start_frame = int(np.searchsorted(self._frame_starts, start, "right")) - 1
        stop_frame = int(np.searchsorted(self._frame_starts, stop))
        count = (
            min(stop_frame * _FRAME_SIZE, self._n_symbols) - start_frame * _FRAME_SIZE
        )
        byte_offset = self._symbols_at + self._n_bytes(start_frame * _FRAME_SIZE)
        symbols = _unpack_bits(
            self._source.read_at(self._n_bytes(count), byte_offset), count, self._width
        )
        token_offset = self._frame_starts[start_frame]
        return self.grammar.expand(symbols, start - token_offset, stop - token_offset)

    def _n_bytes(self, n_symbols: int) -> int:
        return -(-n_symbols * self._width // 8)


def _pack_bits(symbols: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack symbols. Groups of eight are byte-aligned, so each lane takes one vectorized step."""
    groups = np.pad(symbols.astype(np.uint64), (0, -len(symbols) % 8)).reshape(-1, 8)
    words = np.zeros((len(groups), bit_width // 8 + 2), "<u8")
    for lane in range(8):
        word, shift = divmod(lane * bit_width, 64)
        words[:, word] |= groups[:, lane] << shift
        if shift + bit_width > 64:
            words[:, word + 1] |= groups[:, lane] >> (64 - shift)
    return words.view(np.uint8)[:, :bit_width].tobytes()[
        : -(-len(symbols) * bit_width // 8)
    ]


def _unpack_bits(packed: bytes, count: int, bit_width: int) -> np.ndarray:
    if 8 * len(packed) < count * bit_width:
        raise ValueError("The file of token ids is cut short.")
    int64_view = np.ndarray(len(packed) + 1, "<i8", packed + bytes(8), strides=(1,))
    bit_offsets = np.arange(count) * bit_width
    return int64_view[bit_offsets >> 3] >> (bit_offsets & 7) & (2**bit_width - 1)
