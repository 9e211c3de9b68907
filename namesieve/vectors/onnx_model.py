"""A pretrained ONNX sentence encoder for semantic name matching."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from namesieve.vectors.models import Encoder

_MODEL_FILE = "model.onnx"
_TOKENIZER_FILE = "tokenizer.json"
_WINDOWS_PER_CALL = 64


@dataclass(frozen=True)
class OnnxModel:
    """A transformer model with mean pooling. Requires ``onnxruntime`` and ``tokenizers``.

    ``folder`` contains ``model.onnx`` and ``tokenizer.json``, and must be available on every
    executor, for example via ``--archives``. Texts longer than ``max_tokens`` are split into
    multiple windows.
    """

    folder: str
    name: str
    dimension: int
    max_tokens: int = 128

    @classmethod
    def from_folder(cls, folder: str, max_tokens: int = 128) -> OnnxModel:
        """Create a model from a folder, deriving its name from a digest of its files."""
        digest = hashlib.sha256()
        for filename in (_MODEL_FILE, _TOKENIZER_FILE):
            with Path(folder, filename).open("rb") as file:
                digest.update(hashlib.file_digest(file, "sha256").digest())
        dimension = _OnnxEncoder(folder, max_tokens)(["name"]).shape[1]
        return cls(folder, f"onnx-{digest.hexdigest()[:16]}", dimension, max_tokens)

    def load(self) -> Encoder:
        return _OnnxEncoder(self.folder, self.max_tokens)


class _OnnxEncoder:
    def __init__(self, folder: str, max_tokens: int):
        import onnxruntime
        import tokenizers

        options = onnxruntime.SessionOptions()
        # Use a single thread, as Spark already runs one task per core.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(Path(folder, _MODEL_FILE), options)
        self._tokenizer = tokenizers.Tokenizer.from_file(
            str(Path(folder, _TOKENIZER_FILE))
        )
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._room = max_tokens - self._tokenizer.num_special_tokens_to_add(
            is_pair=False
        )

    def __call__(self, texts: list[str]) -> np.ndarray:
        windows = [
            (row, ids) for row, text in enumerate(texts) for ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimise padding.
        windows.sort(key=lambda window: len(window[1]))
        sums = None
        token_counts = np.zeros((len(texts), 1))
        for start in range(0, len(windows), _WINDOWS_PER_CALL):
            rows, ids = zip(*windows[start : start + _WINDOWS_PER_CALL])
            states = self._summed_states(ids)
            sums = np.zeros((len(texts), states.shape[1])) if sums is None else sums
            np.add.at(sums, list(rows), states)
            np.add.at(token_counts[:, 0], list(rows), [len(window) for window in ids])
        return sums / np.maximum(token_counts, 1)

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        if not text.strip() or not encoding.ids:
            return [[]]
        encoding.truncate(self._room)
        processed = self._tokenizer.post_process(encoding)
        return [window.ids for window in (processed, *processed.overflowing)]

    def _summed_states(self, windows: tuple[list[int], ...]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = [token for window in windows for token in window]
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        feed = {node.name: inputs[node.name] for node in self._session.get_inputs()}
        return (self._session.run(None, feed)[0] * mask[:, :, None]).sum(axis=1)
