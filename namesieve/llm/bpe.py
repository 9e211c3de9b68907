"""Byte-pair encoding that first cuts words at forced boundaries.

If two bytes never stand side by side inside any token of the vocabulary, no merge can ever join
them. A word therefore falls into fragments at such pairs, which are encoded independently and then
concatenated. All fragments of a batch are merged at once, one step per round of array operations.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from namesieve.llm.expressions import lengths_to_offsets, sliced_udf
from namesieve.llm.rows import text_or_empty, column, pack_rows, unpack_rows
from namesieve.llm.word_splitting import WordSplitter

_PACKED_ID_DTYPE = np.dtype("<u4")
_NO_MERGE = np.iinfo(np.int64).max
_CACHED_BYTES = 32 << 20
_BYTES_PER_ENTRY = 150

# Vocabulary files spell visible Latin-1 bytes as themselves, and the others from U+0100 upwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)


def encode(docs: DataFrame, vocabulary: Vocabulary, packed: bool = False) -> DataFrame:
    """Add the ``token_ids`` of each whole ``text``, as the tokenizers library would give them.

    They are an array of integers, or if ``packed`` their little-endian 32-bit bytes, as trainers
    read them. No special token is added, but one that the text spells out gets its id. Null and
    empty texts have no tokens. Rows are independent and all kept; a ``token_ids`` is replaced.
    """
    encoder = Encoder(vocabulary)

    def encode_texts(texts: pa.Array) -> pa.Array:
        encoded = encoder.encode(texts.to_pylist())
        return pa.array(encoded, pa.binary()) if packed else _unpack_token_ids(encoded)

    to_ids = sliced_udf(encode_texts, "binary" if packed else "array<int>")
    # This keeps the planner from encoding again for each use of the column.
    return docs.withColumn(
        "token_ids", to_ids.asNondeterministic()(text_or_empty("text"))
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add the text ``decoded`` from plain or packed ids, special tokens included.

    Null gives an empty text, and null or unknown ids are skipped. A ``decoded`` column is replaced.
    """
    packed = isinstance(docs.schema[ids].dataType, BinaryType)

    def decode_ids(batch: pa.Array) -> pa.Array:
        return vocabulary.spell(
            _unpack_token_ids(batch.to_pylist()) if packed else batch
        )

    return docs.withColumn("decoded", sliced_udf(decode_ids, "string")(column(ids)))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Packed ``encode``, then ``decode``, in one Python worker per task instead of two."""
    encoder = Encoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        encoded = encoder.encode(texts.to_pylist())
        both = [
            pa.array(encoded, pa.binary()),
            vocabulary.spell(_unpack_token_ids(encoded)),
        ]
        return pa.StructArray.from_arrays(both, ["ids", "text"])

    trip = sliced_udf(round_trip, "ids binary, text string").asNondeterministic()
    travelled = pack_rows(docs, trip=trip(text_or_empty("text")))
    return unpack_rows(travelled, token_ids=col("trip.ids"), decoded=col("trip.text"))


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level vocabulary as lookup arrays, which travel with the tasks.

    Attributes:
        byte_ids: The id of each byte inside a word (row 0) and at its end (row 1).
        joinable: Whether one byte is followed by another inside any token.
        pairs: The merges as ascending keys, with their ``ranks`` beside them.
        merged_ids: The id that the merge of each rank gives.
        pieces: What each id decodes to; ``separator`` goes between them.
    """

    splitter: WordSplitter
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    joinable: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged_ids: np.ndarray
    pieces: pa.Array
    separator: bytes

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> Vocabulary:
        """Read a JSON file of the tokenizers library from ``folder``, by default $TOKENIZER_DIR."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        source = path.read_text(encoding="utf-8")
        spec = json.loads(source)
        library = Tokenizer.from_str(source)
        _require_plain_bpe(spec)
        ids = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

        letters = {byte: chr(letter) for letter, byte in _UNICODE_TO_BYTE.items()}
        byte_ids = [
            [ids[letters.get(b, chr(b)) + end] for b in range(256)]
            for end in ("", suffix)
        ]
        joinable = np.zeros((256, 256), bool)
        spellings = (
            _token_to_bytes(t.removesuffix(suffix))
            for t in ids.keys() - special_ids.keys()
        )
        for first, second in {pair for raw in spellings for pair in zip(raw, raw[1:])}:
            joinable[first, second] = True

        halves = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in halves], np.int64)
        keys = _pair_keys(merges[:, 0], merges[:, 1])
        ranks = np.argsort(keys)

        tokens = [
            library.id_to_token(number) for number in range(library.get_vocab_size())
        ]
        joins_bytes = spec["decoder"] is not None
        spelled = [
            _token_to_bytes(t) if joins_bytes and t not in special_ids else t
            for t in tokens
        ]
        return cls(
            splitter=WordSplitter(spec, library),
            special_ids=special_ids,
            byte_ids=np.array(byte_ids, np.int64),
            joinable=joinable,
            pairs=keys[ranks],
            ranks=ranks,
            merged_ids=merges[:, 2].copy(),
            pieces=pa.array(spelled, pa.binary()),
            separator=b"" if joins_bytes else b" ",
        )

    def spell(self, rows: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        ids = rows.flatten().fill_null(-1).to_numpy()
        known = (ids >= 0) & (ids < len(self.pieces))
        bounds = lengths_to_offsets(known)[
            lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        ]
        spelled = pa.LargeListArray.from_arrays(bounds, self.pieces.take(ids[known]))
        joined = pc.binary_join(spelled, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """For each byte, whether no token can hold it together with the byte before."""
        return np.append(True, ~self.joinable[data[:-1], data[1:]])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` end to end, and the offsets of each word's ids among them."""
        if not words:
            return np.empty(0, np.int64), lengths_to_offsets([])
        spelled = [*map(str.encode, words)]
        data = np.frombuffer(b"".join(spelled), np.uint8)
        bounds = lengths_to_offsets([*map(len, spelled)])
        starts_word = np.zeros(len(data) + 1, np.int8)
        starts_word[bounds] = 1
        fragments = np.cumsum(starts_word[:-1] | self.forced_cuts(data))
        ids = self._merge(self.byte_ids[starts_word[1:], data], fragments)
        return ids[ids >= 0], lengths_to_offsets(ids >= 0)[bounds]

    def _merge(self, ids: np.ndarray, fragments: np.ndarray) -> np.ndarray:
        """Merge within each fragment. A token takes its first byte's place; the others get -1."""
        places = np.arange(len(ids))
        ranks = self._ranks_at(places, ids, fragments)
        while len(places):
            starts = np.flatnonzero(np.diff(fragments, prepend=0))
            best = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            unfinished = best != _NO_MERGE
            at = _drop_overlapping_merges(np.flatnonzero((ranks == best) & unfinished))
            ids[places[at]], ids[places[at + 1]] = self.merged_ids[ranks[at]], -1
            unfinished[at + 1] = False
            left = np.flatnonzero(unfinished)
            places = places[left]
            fragments = fragments[left]
            ranks = ranks[left]
            merged = np.searchsorted(left, at)
            changed = np.concatenate([merged[merged > 0] - 1, merged])
            ranks[changed] = self._ranks_at(changed, ids[places], fragments)
        return ids

    def _ranks_at(
        self, at: np.ndarray, ids: np.ndarray, fragments: np.ndarray
    ) -> np.ndarray:
        """The rank of merging the tokens ``at`` some places with the next in their fragment."""
        following = np.minimum(at + 1, len(ids) - 1)
        keys, repeats = np.unique(
            _pair_keys(ids[at], ids[following]), return_inverse=True
        )
        found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        ranks = np.where(self.pairs[found] == keys, self.ranks[found], _NO_MERGE)[
            repeats
        ]
        return np.where(
            (following > at) & (fragments[following] == fragments[at]), ranks, _NO_MERGE
        )


class Encoder:
    """Encodes texts word by word, and remembers a bounded number of words within a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._forget()

    def _forget(self) -> None:
        special = self._vocabulary.special_ids.values()
        self._known = {number: number.to_bytes(4, "little") for number in special}
        self._held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        if self._held > _CACHED_BYTES:
            self._forget()
        split = [self._words(text) for text in texts]
        self._learn([*set().union(*split).difference(self._known)])
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def _words(self, text: str) -> list[str | int]:
        """The words of a text, with the id of each special token in its place among them."""
        special_ids = self._vocabulary.special_ids
        splitter = self._vocabulary.splitter
        words = []
        for number, part in enumerate(self._special.split(text)):
            words += [special_ids[part]] if number % 2 else splitter.split(part)
        return words

    def _learn(self, words: list[str]) -> None:
        ids, word_bounds = self._vocabulary.encode_words(words)
        bounds = (word_bounds * _PACKED_ID_DTYPE.itemsize).tolist()
        data = ids.astype(_PACKED_ID_DTYPE).tobytes()
        self._known.update(zip(words, (data[a:b] for a, b in zip(bounds, bounds[1:]))))
        self._held += len(data) + sum(map(len, words)) + _BYTES_PER_ENTRY * len(words)


def _unpack_token_ids(rows: list[bytes | None]) -> pa.ListArray:
    return pa.array(
        [np.frombuffer(ids or b"", "<i4") for ids in rows], pa.list_(pa.int32())
    )


def _token_to_bytes(spelled: str) -> bytes:
    return spelled.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << 32 | right


def _drop_overlapping_merges(places: np.ndarray) -> np.ndarray:
    """Every second place of each run of neighbours, so that ``aaa`` merges to ``aa``, ``a``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(places, prepend=-2) > 1, places, 0)
    )
    return places[(places - run_starts) % 2 == 0]


def _require_plain_bpe(spec: dict) -> None:
    model = spec["model"]
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        options += [token["single_word"], token["lstrip"], token["rstrip"]]
        options.append(token["normalized"] and spec["normalizer"])
    splitter = json.dumps(spec["pre_tokenizer"])
    byte_level = (
        '"ByteLevel"' in splitter and '"add_prefix_space": true' not in splitter
    )
    plain_decoder = spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel"
    if model["type"] != "BPE" or any(options) or not byte_level or not plain_decoder:
        raise ValueError(
            "only byte-level BPE without prefixes, dropout or stripping is supported"
        )
