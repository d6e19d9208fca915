"""Loaders for the pretrained sentence models used by `SentenceEncoder`.

They run on the executors, which must have access to the model directory and its runtime installed.
"""

import functools
import os

import numpy as np

from larder.operators.encoders import Model, SentenceEncoder
from larder.operators.matrices import normalize_rows

_TOKENS_PER_WINDOW = 256
_WINDOWS_PER_RUN = 32


def pretrained_encoder(location: str) -> SentenceEncoder:
    """Create an encoder that loads the model at `location` in each task."""
    return SentenceEncoder(functools.partial(load_model, location), name=location)


def load_model(location: str) -> Model:
    """Load an ONNX model if `location` contains `model.onnx`, else a sentence-transformers one."""
    if os.path.exists(os.path.join(location, "model.onnx")):
        return load_onnx_model(location)
    return load_sentence_transformer(location)


def load_onnx_model(model_dir: str, window_size: int = _TOKENS_PER_WINDOW) -> Model:
    """Mean-pool the token vectors of `model.onnx`, tokenized by `tokenizer.json`.

    A text longer than the model's window is read window by window, never cut off.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(model_dir, "tokenizer.json"))
    tokenizer.no_padding()
    tokenizer.enable_truncation(window_size)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        os.path.join(model_dir, "model.onnx"), options
    )
    input_names = [model_input.name for model_input in session.get_inputs()]

    def sum_token_vectors(windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(tokens) for tokens in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        input_ids = np.zeros(mask.shape, np.int64)
        input_ids[mask] = [token for tokens in windows for token in tokens]
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        token_vectors = session.run(None, {name: inputs[name] for name in input_names})[
            0
        ]
        return (token_vectors * mask[:, :, None]).sum(axis=1)

    def encode(texts: list[str]) -> np.ndarray:
        encodings = [tokenizer.encode(text) for text in texts]
        windows_by_text = [
            [window.ids for window in (enc, *enc.overflowing)] for enc in encodings
        ]
        all_windows = [tokens for windows in windows_by_text for tokens in windows]
        starts = range(0, len(all_windows), _WINDOWS_PER_RUN)
        sums = [
            sum_token_vectors(all_windows[start : start + _WINDOWS_PER_RUN])
            for start in starts
        ]
        return _pool_windows(
            np.vstack(sums), [len(windows) for windows in windows_by_text]
        )

    return encode


def load_sentence_transformer(model_name_or_path: str) -> Model:
    """Load a model with the optional sentence-transformers package.

    Long texts are split into windows.
    """
    from sentence_transformers import SentenceTransformer

    model = SentenceTransformer(model_name_or_path)
    window_size = model.max_seq_length // 2

    def split_into_windows(text: str) -> list[str]:
        tokens = model.tokenizer.tokenize(text)
        if (
            len(tokens) + model.tokenizer.num_special_tokens_to_add()
            <= model.max_seq_length
        ):
            return [text]
        windows = (
            tokens[start : start + window_size]
            for start in range(0, len(tokens), window_size)
        )
        return [model.tokenizer.convert_tokens_to_string(window) for window in windows]

    def encode(texts: list[str]) -> np.ndarray:
        windows_by_text = [split_into_windows(text) for text in texts]
        vectors = model.encode(
            [window for windows in windows_by_text for window in windows]
        )
        return _pool_windows(vectors, [len(windows) for windows in windows_by_text])

    return encode


def _pool_windows(
    window_vectors: np.ndarray, windows_per_text: list[int]
) -> np.ndarray:
    starts = np.cumsum([0, *windows_per_text[:-1]])
    return normalize_rows(np.add.reduceat(window_vectors, starts))
