"""Stream VByte codec: unsigned 32-bit integers in one to four bytes each, with lengths in a separate control stream.

The layout follows Lemire, Kurz and Rupp, "Stream VByte" (2018). Each control byte stores `length - 1` for four
integers in two bits each, starting at the lowest bits. The data stream stores the integers in little-endian order.
"""

from __future__ import annotations

import numpy as np

# Lookup tables indexed by control byte: the four integers' lengths, byte offsets and 32-bit masks, and the total size.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_OFFSETS = (np.cumsum(_LENGTHS, axis=1) - _LENGTHS).astype(np.uint8)
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_USED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)

_GROUPS_PER_BATCH = 1 << 14


def encode(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Encode `numbers` as a control stream and a data stream. The last group of four is zero-padded."""
    controls, data = [], []
    for batch_start in range(0, len(numbers), 4 * _GROUPS_PER_BATCH):
        batch = numbers[batch_start : batch_start + 4 * _GROUPS_PER_BATCH]
        groups = np.pad(batch.astype("<u4"), (0, -len(batch) % 4)).reshape(-1, 4)
        codes = (
            (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
        )
        controls.append(
            codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
        )
        data.append(
            groups.view(np.uint8)
            .ravel()
            .compress(_USED_BYTES.take(controls[-1], axis=0).ravel())
        )
    return b"".join(controls), b"".join(data)


def decode(
    control: bytes | memoryview, data: bytes | memoryview, count: int
) -> np.ndarray:
    """Decode the first `count` integers. Each is one unaligned read, with offset and mask looked up by control byte."""
    control = np.frombuffer(control, np.uint8)
    unaligned_words = np.ndarray(len(data), "<u4", bytes(data) + bytes(4), strides=(1,))
    groups = np.empty((len(control), 4), "<u4")
    position = 0
    for batch_start in range(0, len(control), _GROUPS_PER_BATCH):
        batch = control[batch_start : batch_start + _GROUPS_PER_BATCH]
        sizes = _GROUP_BYTES[batch]
        ends = position + np.cumsum(sizes)
        starts = (ends - sizes)[:, None] + _OFFSETS.take(batch, axis=0)
        groups[batch_start : batch_start + len(batch)] = unaligned_words[
            starts
        ] & _MASKS.take(batch, axis=0)
        position = ends[-1]
    return groups.ravel()[:count]
