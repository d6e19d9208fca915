"""Build a minimal ONNX sentence model that performs one embedding lookup per token."""

import numpy as np

_FLOAT, _INT64 = 1, 7


def build_lookup_model(embeddings: np.ndarray) -> bytes:
    """Return a serialized ONNX model that gathers the rows of `embeddings` at `input_ids`."""
    shape = [(1, size) for size in embeddings.shape]
    weights = _encode_message(
        *shape, (2, _FLOAT), (8, b"table"), (9, embeddings.astype("<f4").tobytes())
    )
    node = _encode_message(
        (1, b"table"), (1, b"input_ids"), (2, b"token_vectors"), (4, b"Gather")
    )
    io_fields = (11, _encode_value_info(b"input_ids", _INT64)), (
        12,
        _encode_value_info(b"token_vectors", _FLOAT),
    )
    graph = _encode_message((1, node), (2, b"lookup"), (5, weights), *io_fields)
    ir_version = (1, 8)
    opset_import = (8, _encode_message((2, 13)))
    return _encode_message(ir_version, (7, graph), opset_import)


def _encode_value_info(name: bytes, element_type: int) -> bytes:
    tensor_type = _encode_message((1, _encode_message((1, element_type))))
    return _encode_message((1, name), (2, tensor_type))


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    return b"".join(
        (
            _encode_varint(field_number << 3) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )
