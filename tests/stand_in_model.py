"""A stub text model for testing the transformer code path without downloading a pretrained model.

The stub packages a word-weight table as a small ONNX model with a tokenizer, and produces the same logits as
``WordWeightModel``. The ``onnx`` package is not a dependency, so the few required protobuf messages are
encoded manually, using the field numbers from the ONNX schema.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

_FLOAT, _INT64, _DOUBLE = 1, 7, 11


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_tensor(name: str, values: np.ndarray, onnx_type: int) -> bytes:
    return _encode_message(
        *((1, size) for size in values.shape),
        (2, onnx_type),
        (8, name),
        (9, values.tobytes()),
    )


def _encode_value_info(name: str, onnx_type: int, *axes: str) -> bytes:
    shape = _encode_message(*((1, _encode_message((2, axis))) for axis in axes))
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, onnx_type), (2, shape))))),
    )


def _encode_node(op_type: str, inputs: Sequence[str], output: str) -> bytes:
    return _encode_message(*((1, name) for name in inputs), (2, output), (4, op_type))


def build_stub_model_files(
    weights: Sequence[Sequence], realistic: bool = False
) -> dict[str, bytes]:
    """``model.onnx`` and ``tokenizer.json`` for rows of a token followed by its weights.

    A ``framed`` model has the traits of real exports: texts are put between the tokens ``<s>`` and ``</s>``, which
    need weights too, the last of them has a token type that doubles it, and the logits have single precision.
    """
    onnx_type, dtype = (_FLOAT, np.float32) if realistic else (_DOUBLE, np.float64)
    vocabulary = {
        "<unk>": 0,
        "<pad>": 1,
        **{row[0]: token_id for token_id, row in enumerate(weights, 2)},
    }
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="<unk>"))
    letters_only = normalizers.Replace(Regex("[^A-Za-z]+"), " ")
    tokenizer.normalizer = normalizers.Sequence([letters_only, normalizers.Lowercase()])
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    if realistic:
        special_tokens = [(token, vocabulary[token]) for token in ("<s>", "</s>")]
        tokenizer.post_processor = processors.TemplateProcessing(
            "<s> $A </s>:1", special_tokens=special_tokens
        )

    # Give the padding token large weights so that any unmasked padding visibly changes the logits.
    n_classes = len(weights[0]) - 1 if weights else 3
    embeddings = np.array(
        [
            np.zeros(n_classes),
            50.0 * np.arange(n_classes),
            *(row[1:] for row in weights),
        ],
        dtype,
    )
    token_type_fields = (
        (1, _encode_node("Gather", ["factor", "token_type_ids"], "emphasis")),
        (1, _encode_node("Mul", ["masked", "emphasis"], "typed")),
        (5, _encode_tensor("factor", np.array([[1], [2]], dtype), onnx_type)),
        (11, _encode_value_info("token_type_ids", _INT64, "batch", "tokens")),
    )
    graph = _encode_message(
        (1, _encode_node("Gather", ["table", "input_ids"], "embedded")),
        (1, _encode_node("Gather", ["switch", "attention_mask"], "mask")),
        (1, _encode_node("Mul", ["embedded", "mask"], "masked")),
        *(token_type_fields if realistic else ()),
        (
            1,
            _encode_node(
                "ReduceSum", ["typed" if realistic else "masked", "axis"], "summed"
            ),
        ),
        (1, _encode_node("Squeeze", ["summed", "axis"], "logits")),
        (2, "word_weights"),
        (5, _encode_tensor("table", embeddings, onnx_type)),
        (5, _encode_tensor("switch", np.array([[0], [1]], dtype), onnx_type)),
        (5, _encode_tensor("axis", np.array([1], np.int64), _INT64)),
        (11, _encode_value_info("input_ids", _INT64, "batch", "tokens")),
        (11, _encode_value_info("attention_mask", _INT64, "batch", "tokens")),
        (12, _encode_value_info("logits", onnx_type, "batch", "classes")),
    )
    model_bytes = _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))
    return {"model.onnx": model_bytes, "tokenizer.json": tokenizer.to_str().encode()}
