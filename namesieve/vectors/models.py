"""Text embedding models and batch inference."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa

from namesieve.vectors.cosine import from_matrix

Encoder = Callable[[list[str]], np.ndarray | Sequence[Sequence[float] | None]]

# Limits memory use: vectors are far larger than their texts, and a task holds several copies.
_VECTORS_PER_BATCH = 1024


class TextModel(Protocol):
    """A picklable specification of an embedding model.

    ``name`` is stored with the vectors, so vectors from different models are never compared.
    """

    name: str
    dimension: int

    def load(self) -> Encoder:
        """Load the encoder, once per task. An error here fails the job.

        The encoder returns one vector per text. A text counts as failed if the encoder raises, or
        if its vector is None, all zero, non-finite or of the wrong dimension.
        """


@dataclass(frozen=True)
class FunctionModel:
    """A model that wraps a plain function, such as a call to a hosted embedding service."""

    name: str
    dimension: int
    encode: Encoder

    def load(self) -> Encoder:
        return self.encode


@dataclass(frozen=True)
class TrigramModel:
    """Feature hashing of character trigrams (Weinberger et al., ICML 2009).

    Needs no weights and captures lexical, not semantic, similarity. Each text is padded with a space
    at both ends, and every trigram increments the bucket given by the first byte of its MD5 digest.
    """

    name = "md5-trigrams-256"
    dimension = 256

    def load(self) -> Encoder:
        return self._encode

    def _encode(self, texts: list[str]) -> np.ndarray:
        padded = [f" {text} " if text.strip(" ") else "" for text in texts]
        joined = "".join(padded)
        text_ids = np.repeat(np.arange(len(texts)), [len(text) for text in padded])
        starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
        codepoints = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        # Pack three 21-bit code points into one integer, so each distinct trigram is hashed once.
        trigrams = (
            codepoints[starts] << 42
            | codepoints[starts + 1] << 21
            | codepoints[starts + 2]
        )
        _, first_idx, inverse = np.unique(
            trigrams, return_index=True, return_inverse=True
        )
        digests = [
            hashlib.md5(joined[i : i + 3].encode()).digest() for i in starts[first_idx]
        ]
        buckets = np.array([digest[0] for digest in digests], np.int64)[inverse]
        counts = np.zeros((len(texts), self.dimension))
        np.add.at(counts, (text_ids[starts], buckets), 1.0)
        return counts


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to limit the memory their vectors use, regardless of Spark's batch size."""
    for batch in batches:
        for start in range(0, max(batch.num_rows, 1), _VECTORS_PER_BATCH):
            yield batch.slice(start, _VECTORS_PER_BATCH)


def embed_batches(
    batches: Iterable[pa.RecordBatch], model: TextModel, text_column: str
) -> Iterator[pa.RecordBatch]:
    """Append ``embedding`` to each batch. Null and failed texts get an empty vector."""
    encoder = None
    for batch in split_batches(batches):
        encoder = encoder or _FaultTolerantEncoder(model)
        texts = batch[text_column].dictionary_encode()
        vectors = from_matrix(encoder.encode(texts.dictionary.to_pylist()))
        if len(vectors) < len(texts):
            vectors = vectors.take(texts.indices).fill_null([])
        yield batch.append_column("embedding", vectors)


class ModelOutageError(RuntimeError):
    """Raised when the model fails on a text it previously embedded. Spark retries the task."""


class _FaultTolerantEncoder:
    """Tolerates any number of per-text failures, but raises on a model outage."""

    def __init__(self, model: TextModel):
        self._encode = model.load()
        self._dimension = model.dimension
        self._known_good: str | None = None

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return one row per text, all zero on failure. Bisect and retry a batch that raises."""
        try:
            vectors = self._encode(texts) if texts else []
        except Exception as error:
            if len(texts) > 1:
                middle = len(texts) // 2
                return np.vstack(
                    [self.encode(texts[:middle]), self.encode(texts[middle:])]
                )
            self._rule_out_outage()
            logging.getLogger(__name__).warning("the model failed on a text: %r", error)
            vectors = [None]
        matrix = self._as_matrix(vectors, len(texts))
        if self._known_good is None and matrix.any():
            self._known_good = texts[matrix.any(axis=1).argmax()]
        return matrix

    def _rule_out_outage(self) -> None:
        try:
            if self._known_good is not None:
                self._encode([self._known_good])
        except Exception as error:
            raise ModelOutageError(
                "the model now fails on a text that it has embedded"
            ) from error

    def _as_matrix(self, vectors: np.ndarray | Sequence, num_texts: int) -> np.ndarray:
        shape = (num_texts, self._dimension)
        if len(vectors) != num_texts:
            raise ValueError(
                f"the model returned {len(vectors)} vectors for {num_texts} texts"
            )
        if isinstance(vectors, np.ndarray):
            if vectors.shape != shape:
                raise ValueError(
                    f"the model returned shape {vectors.shape}, not {shape}"
                )
            return vectors.astype(np.float64, copy=False)
        matrix = np.zeros(shape)
        for row, vector in enumerate(vectors):
            if vector is not None and len(vector) == self._dimension:
                matrix[row] = vector
        return matrix
