"""Length-delimited records with masked CRC-32C checksums, framed as in the TFRecord format.

Record layout: the payload length (8 bytes), the masked checksum of those 8 bytes (4 bytes), the payload, and the masked
checksum of the payload (4 bytes). Integers are little-endian.
"""

import struct
from collections.abc import Sequence
from functools import cache

import numpy as np

from tripstrata.errors import TripDataError
from tripstrata.llm.arrays import sizes_to_offsets, concat_ranges

HEADER = struct.Struct("<QI")
FOOTER = struct.Struct("<I")
FRAME_OVERHEAD_BYTES = HEADER.size + FOOTER.size

# The reflected Castagnoli polynomial, and the constant TFRecord adds to a rotated checksum to mask it.
CRC32C_POLYNOMIAL = np.uint32(0x82F63B78)
MASK_DELTA = np.uint32(0xA282EAD8)

LANE_BYTES = 128


class CorruptRecord(TripDataError):
    """Raised when a record fails length or checksum validation."""


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in a record header and footer."""
    return [
        header + payload + footer
        for payload, (header, footer) in zip(
            payloads, _build_headers_and_footers(payloads)
        )
    ]


def unframe_records(records: Sequence[bytes]) -> list[bytes]:
    """Validate the length and both checksums of each record and return the payloads."""
    payloads = [record[HEADER.size : -FOOTER.size] for record in records]
    for record, (header, footer) in zip(records, _build_headers_and_footers(payloads)):
        if len(record) < FRAME_OVERHEAD_BYTES or not (
            record.startswith(header) and record.endswith(footer)
        ):
            raise CorruptRecord("a record does not match its length or checksums")
    return payloads


def _build_headers_and_footers(payloads: Sequence[bytes]) -> list[tuple[bytes, bytes]]:
    lengths = [len(payload) for payload in payloads]
    length_crcs = _mask_checksums(crc32c([n.to_bytes(8, "little") for n in lengths], 8))
    payload_crcs = _mask_checksums(crc32c(payloads))
    return [
        (HEADER.pack(n, length_crc), FOOTER.pack(payload_crc))
        for n, length_crc, payload_crc in zip(lengths, length_crcs, payload_crcs)
    ]


def _mask_checksums(checksums: np.ndarray) -> list[int]:
    return (((checksums >> 15) | (checksums << 17)) + MASK_DELTA).tolist()


def crc32c(messages: Sequence[bytes], lane_bytes: int = LANE_BYTES) -> np.ndarray:
    """Compute the CRC-32C of each message.

    CRC is linear, so all messages are split into fixed-size lanes whose CRCs are computed in one vectorized pass. Each
    lane's CRC is then shifted by the number of bytes that follow it in its message, and the results are XORed.
    """
    lengths = np.array([len(message) for message in messages], np.int64)
    n_lanes = np.maximum(-(-lengths // lane_bytes), 1)
    padded = b"".join(
        message.rjust(n * lane_bytes, b"\0")
        for message, n in zip(messages, n_lanes.tolist())
    )
    lane_crcs = np.zeros(n_lanes.sum(), np.uint32)
    for lane_words in np.frombuffer(padded, "<u4").reshape(-1, lane_bytes // 4).T:
        lane_crcs = _apply_shift_table(_build_shift_table(2), lane_crcs ^ lane_words)
    trailing_bytes = lane_bytes * (
        np.repeat(n_lanes, n_lanes) - concat_ranges(1, n_lanes)
    )
    combined = np.bitwise_xor.reduceat(
        _shift_crc(lane_crcs, trailing_bytes), sizes_to_offsets(n_lanes)[:-1]
    )
    return ~(
        combined ^ _shift_crc(np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths)
    )


def _shift_crc(registers: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Advance each CRC register in place by ``n_bytes`` zero bytes."""
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        indices = np.flatnonzero(n_bytes >> power & 1)
        registers[indices] = _apply_shift_table(
            _build_shift_table(power), registers[indices]
        )
    return registers


@cache
def _build_shift_table(power: int) -> np.ndarray:
    """Build the lookup table that advances a register by ``2 ** power`` zero bytes, with one row per 16-bit half."""
    if power:
        return _apply_shift_table(
            _build_shift_table(power - 1), _build_shift_table(power - 1)
        )
    halves = np.arange(1 << 16, dtype=np.uint32)
    table = np.stack([halves, halves << 16])
    for _ in range(8):
        table = (table >> 1) ^ (CRC32C_POLYNOMIAL * (table & 1))
    return table


def _apply_shift_table(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    return table[0].take(registers & 0xFFFF) ^ table[1].take(registers >> 16)
