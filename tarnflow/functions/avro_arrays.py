"""Vectorized Avro binary encoding and decoding of flat records in Arrow arrays.

Loops iterate over fields or varint bytes, while NumPy processes every message in the batch at each
step. The module imports nothing from this package, so that Spark can serialize it with the task
and send it to executors.

A layout is a sequence of ``(name, branches, is_union)``, one entry per field.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FIXED_WIDTH = {
    "boolean": np.dtype("u1"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}
VARIABLE_WIDTH = {"int": np.dtype("i4"), "long": np.dtype("i8")}
MAX_VARINT_BYTES = 10


class BatchDecoder:
    """Decoder with one read offset per message. Malformed messages are marked invalid and stop advancing."""

    def __init__(self, messages):
        messages = messages.cast(pa.large_binary())
        _, offset_buffer, data = messages.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[messages.offset :][
            : len(messages) + 1
        ]
        self.data = np.pad(np.frombuffer(data or b"", np.uint8), (0, MAX_VARINT_BYTES))
        self.at, self.end = offsets[:-1], offsets[1:]
        self.sound = messages.is_valid().to_numpy(zero_copy_only=False)

    def advance(self, wanted, size):
        start = self.at
        self.sound &= ~wanted | ((size >= 0) & (size <= self.end - start))
        self.at = start + size * (wanted & self.sound)
        return start

    def integers(self, wanted, bits):
        zigzag = np.zeros(len(wanted), np.uint64)
        size = np.zeros(len(wanted), np.int64)
        has_more = wanted
        for shift in range(0, bits, 7):
            octets = self.data[self.at + shift // 7] * has_more
            if shift + 7 > bits:
                self.sound &= octets >> (bits - shift) == 0
            zigzag |= (octets & 0x7F).astype(np.uint64) << np.uint64(shift)
            size += has_more
            has_more = octets > 0x7F
            if not has_more.any():
                break
        self.advance(wanted, size)
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)

    def byte_strings(self, wanted):
        start = self.advance(wanted, self.integers(wanted, 64))
        offsets = np.concatenate([[0], np.column_stack([start, self.at]).ravel()])
        segments = binary_array(self.data, offsets)
        return segments.take(pa.array(np.arange(len(start)) * 2 + 1, mask=~wanted))

    def texts(self, wanted):
        raw = self.byte_strings(wanted)
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            is_utf8 = np.array(
                [
                    b is None or b.decode(errors="ignore").encode() == b
                    for b in raw.to_pylist()
                ]
            )
            self.sound &= is_utf8
            return pc.if_else(is_utf8, raw, None).cast(pa.string())

    def values(self, kind, wanted):
        """Read one primitive from each message selected by the ``wanted`` mask, returning null for the rest."""
        if kind == "string":
            return self.texts(wanted)
        if kind == "bytes":
            return self.byte_strings(wanted).cast(pa.binary())
        if kind in VARIABLE_WIDTH:
            dtype = VARIABLE_WIDTH[kind]
            return pa.array(
                self.integers(wanted, dtype.itemsize * 8).astype(dtype), mask=~wanted
            )
        dtype = FIXED_WIDTH[kind]
        strided_view = np.ndarray(
            len(self.data) - dtype.itemsize, dtype, self.data, strides=1
        )
        numbers = strided_view[self.advance(wanted, dtype.itemsize)]
        if kind == "boolean":
            self.sound &= ~wanted | (numbers <= 1)
            numbers = numbers == 1
        return pa.array(numbers, mask=~wanted)

    def field(self, branches, is_union):
        all_rows = np.ones(len(self.at), bool)
        if not is_union:
            return self.values(branches[0], all_rows)
        branch_indices = self.integers(all_rows, 64)
        self.sound &= (branch_indices >= 0) & (branch_indices < len(branches))
        non_null_indices = [i for i, kind in enumerate(branches) if kind != "null"]
        members = [
            self.values(branches[i], branch_indices == i) for i in non_null_indices
        ]
        if len(members) == 1:
            return members[0]
        names = [f"member{i}" for i in range(len(members))]
        return pa.StructArray.from_arrays(
            members, names, mask=pa.array(~np.isin(branch_indices, non_null_indices))
        )


def decode_records(messages, layout, names):
    """Decode each message into a struct of the fields in ``names``, or null if it is truncated or malformed."""
    decoder = BatchDecoder(messages)
    fields = {
        name: decoder.field(branches, is_union) for name, branches, is_union in layout
    }
    return pa.StructArray.from_arrays(
        [fields[name] for name in names], names, mask=pa.array(~decoder.sound)
    )


def binary_array(data, offsets):
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary(*parts):
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))


def encode_integers(numbers):
    numbers = np.asarray(numbers, np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = zigzag[:, None] >> shifts
    octets = (shifted.astype(np.uint8) & 0x7F) | ((shifted > 0x7F).view(np.uint8) << 7)
    byte_mask = (shifted > 0) | (shifts == 0)
    return binary_array(
        octets[byte_mask], np.concatenate([[0], byte_mask.sum(axis=1).cumsum()])
    )


def encode_values(kind, values):
    """Encode one primitive per row. The output for null rows is unspecified."""
    if kind in VARIABLE_WIDTH:
        return encode_integers(values.fill_null(0))
    if kind in FIXED_WIDTH:
        dtype = FIXED_WIDTH[kind]
        numbers = np.asarray(
            values.cast(pa.from_numpy_dtype(dtype)).fill_null(0), dtype
        )
        return binary_array(numbers, np.arange(len(numbers) + 1) * dtype.itemsize)
    raw = values.cast(pa.large_binary()).fill_null(b"")
    return concat_binary(encode_integers(pc.binary_length(raw)), raw)


def encode_field(values, name, branches, is_union):
    kinds = [kind for kind in branches if kind != "null"]
    members = dict(zip(kinds, values.flatten() if len(kinds) > 1 else [values]))
    tags = dict(zip(branches, encode_integers(range(len(branches)))))
    encoded = tags.get("null", pa.scalar(None, pa.large_binary()))
    for kind, member in members.items():
        payload = encode_values(kind, member)
        encoded = pc.if_else(
            member.is_valid(),
            concat_binary(tags[kind], payload) if is_union else payload,
            encoded,
        )
    if encoded.null_count:
        raise ValueError(
            f"the Avro field {name} is required, but a row has no value for it"
        )
    return encoded


def encode_records(records, layout):
    """Encode each row of a struct array as an Avro binary record. The fields must be in ``layout`` order."""
    encoded_fields = [
        encode_field(values, *field) for values, field in zip(records.flatten(), layout)
    ]
    return concat_binary(*encoded_fields).cast(pa.binary())
