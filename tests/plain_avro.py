"""Scalar reference implementation of the Avro specification, used to verify the batch codec."""

import io
import struct

_FORMATS = {"boolean": "<B", "float": "<f", "double": "<d"}


def _write_long(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    varint_bytes = []
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        varint_bytes.append(low_bits + 128)
    return bytes([*varint_bytes, zigzag])


def write(kind: str | list[str], value: object) -> bytes:
    """Encode ``value`` as ``kind``, a primitive type or nullable union."""
    if isinstance(kind, list):
        branch = next(
            i for i, name in enumerate(kind) if (name == "null") == (value is None)
        )
        return _write_long(branch) + write(kind[branch], value)
    if kind == "null":
        return b""
    if kind in ("int", "long"):
        return _write_long(value)
    if kind in _FORMATS:
        return struct.pack(_FORMATS[kind], value)
    data = value.encode() if kind == "string" else value
    return _write_long(len(data)) + data


def _read_bytes(body: io.BytesIO, count: int) -> bytes:
    if not 0 <= count <= len(body.getvalue()) - body.tell():
        raise ValueError("The body ends too early")
    return body.read(count)


def read(kind: str | list[str], body: io.BytesIO) -> object:
    """Decode the next value of type ``kind``. Raise ``ValueError`` if invalid or truncated."""
    if isinstance(kind, list):
        branch = read("int", body)
        if branch not in range(len(kind)):
            raise ValueError("No such branch")
        return read(kind[branch], body)
    if kind == "null":
        return None
    if kind in ("int", "long"):
        bit_width = 32 if kind == "int" else 64
        varint_bytes = [_read_bytes(body, 1)[0]]
        while varint_bytes[-1] > 127:
            varint_bytes.append(_read_bytes(body, 1)[0])
        zigzag = sum((byte % 128) * 128**i for i, byte in enumerate(varint_bytes))
        if zigzag >> bit_width or 7 * (len(varint_bytes) - 1) >= bit_width:
            raise ValueError("The number is too long")
        return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
    if kind in _FORMATS:
        (value,) = struct.unpack(
            _FORMATS[kind], _read_bytes(body, struct.calcsize(_FORMATS[kind]))
        )
        if kind == "boolean" and value > 1:
            raise ValueError("Neither true nor false")
        return bool(value) if kind == "boolean" else value
    data = _read_bytes(body, read("long", body))
    return data.decode() if kind == "string" else data


def write_frame(schema_id: int, fields: list[dict], record: dict) -> bytes:
    """Encode a record as a framed message: magic byte, schema ID and Avro body."""
    body = b"".join(write(field["type"], record[field["name"]]) for field in fields)
    return b"\0" + schema_id.to_bytes(4, "big") + body


def read_frame(payload: bytes | None, schemas: dict[int, list[dict]]) -> tuple:
    """Decode a framed message into ``(status, schema_id, record)``."""
    if payload is None:
        return "tombstone", None, None
    if len(payload) < 5 or payload[0] != 0:
        return "bad_frame", None, None
    schema_id = int.from_bytes(payload[1:5], "big")
    body = io.BytesIO(payload[5:])
    if schema_id not in schemas:
        return "unknown_schema", schema_id, None
    try:
        return (
            "ok",
            schema_id,
            {f["name"]: read(f["type"], body) for f in schemas[schema_id]},
        )
    except ValueError:
        return "bad_body", schema_id, None
