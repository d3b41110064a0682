"""Token shard file format. A shard stores complete documents in ascending order of document id:

token ids   little-endian, 2 or 4 bytes each, starting at byte 0 so that a trainer can memory-map them
boundaries  Elias-Fano encoded: 0, followed by each document's end offset
doc ids     Elias-Fano encoded: each id minus the first; documents with a null id come last and have no entry
trailer     the byte sizes of these three sections, the first doc id, the bytes per token id, and magic bytes
"""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wakeline.llm.elias_fano import EliasFano
from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_TRAILER = "<QQQqB7s"
_MAGIC = b"WKTOK01"


def write_shard(
    file: pa.NativeFile, doc_ids: Sequence[int | None], documents: Sequence[np.ndarray]
) -> None:
    """Write the token ids of one or more documents as a shard."""
    non_null_ids = np.array(
        [doc_id for doc_id in doc_ids if doc_id is not None], np.int64
    )
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    sections = [
        np.concatenate(documents).view(np.uint8),
        EliasFano.encode(np.cumsum([0, *map(len, documents)])).to_bytes(),
        EliasFano.encode((non_null_ids - first_id).view(np.uint64)).to_bytes(),
    ]
    for section in sections:
        file.write(section)
    file.write(
        struct.pack(
            _TRAILER, *map(len, sections), first_id, documents[0].itemsize, _MAGIC
        )
    )


class ShardReader:
    """Random-access reader for an open shard. Only the encoded boundaries and document ids are held in memory."""

    def __init__(self, file: pa.NativeFile):
        body_size = file.size() - struct.calcsize(_TRAILER)
        trailer = (
            file.read_at(struct.calcsize(_TRAILER), body_size)
            if body_size >= 0
            else b""
        )
        if (
            not trailer.endswith(_MAGIC)
            or sum(struct.unpack(_TRAILER, trailer)[:3]) != body_size
        ):
            raise ValueError("This is not a complete token shard.")
        tokens_size, boundaries_size, doc_ids_size, self._first_id, itemsize, _ = (
            struct.unpack(_TRAILER, trailer)
        )
        self._file = file
        self._dtype = np.dtype(f"<u{itemsize}")
        self.boundaries = EliasFano.from_bytes(
            file.read_at(boundaries_size, tokens_size)
        )
        self._named = EliasFano.from_bytes(
            file.read_at(doc_ids_size, tokens_size + boundaries_size)
        )

    def __len__(self) -> int:
        return self.boundaries.size - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index`."""
        return self.read(index, index + 1)[0]

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of documents in `[start, stop)` and their shard offsets, including the final end."""
        offsets = self.boundaries.select(np.arange(start, stop + 1)).astype(np.int64)
        start_byte, end_byte = offsets[[0, -1]] * self._dtype.itemsize
        return (
            np.frombuffer(
                self._file.read_at(end_byte - start_byte, start_byte), self._dtype
            ),
            offsets,
        )

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the document ids for the index range `[start, stop)`."""
        ids = (
            self._named.select(np.arange(start, min(stop, self._named.size))).view(
                np.int64
            )
            + self._first_id
        )
        return pa.concat_arrays(
            [pa.array(ids), pa.nulls(stop - start - len(ids), pa.int64())]
        )
