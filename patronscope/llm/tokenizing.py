"""Encode full texts as token IDs using a tokenizer definition for the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from patronscope.llm.words import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Encoding performs best on chunks of about this many bytes.
ENCODING_CHUNK_BYTES = 2**21

# A task clears its encoding cache when the cached text pieces exceed this many bytes.
MEMO_BYTES = 2**24

_PIECES_PER_CALL = 32


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON definition. It is serialized with the tasks, so only the driver needs the file."""

    name: str
    definition: str

    @classmethod
    def read(cls, filename: str, folder: str | None = None) -> TokenizerFile:
        """Read a tokenizer file from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name plus a hash of the definition, so that editing the file produces a new version."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class Encoder:
    """Produces the same IDs as ``Tokenizer.encode`` with ``add_special_tokens=False``, but caches repeated words.

    In byte-level BPE, a token never crosses the boundary before a space or newline that is followed by a visible
    character. Texts are split into pieces at these boundaries, and only cache misses are passed to the library.
    Other tokenizer types fall back to encoding full texts.
    """

    def __init__(self, file: TokenizerFile) -> None:
        self.tokenizer = file.load()
        self.cuts_are_safe = _is_plain_byte_level(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Leading UTF-8 bytes of visible characters. The four excluded bytes can start Unicode whitespace.
        self.opens_word = np.arange(256) > ord(" ")
        self.opens_word[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        for token_id, added_token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(added_token.content.encode())
            self.opens_word[added_token.content.encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the offsets that delimit each text. Null text yields no tokens."""
        if not self.cuts_are_safe:
            return self._by_library(texts.fill_null("").to_pylist())
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._cuts(data)
        # Do not split at a text's last byte, because the lookahead byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)[pieces.indices.to_numpy()]
        lengths = np.diff(self.id_offsets)[cache_indices]
        ids = self.ids[concat_ranges(self.id_offsets[cache_indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        ) & self.opens_word.take(data[1:])
        return is_boundary

    def _forget(self) -> None:
        self.pieces, self.ids, self.id_offsets = (
            pa.array([], pa.binary()),
            np.empty(0, np.uint32),
            np.zeros(1, int),
        )

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``pieces``, encoding and caching any misses."""
        if self.pieces.nbytes > MEMO_BYTES:
            self._forget()
        # Building the hash table on the small input and probing with the large cache is faster than the reverse.
        matches = pc.index_in(self.pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self.pieces) + np.arange(is_miss.sum())
        self._learn(pieces.filter(is_miss))
        return cache_indices

    def _learn(self, pieces: pa.Array) -> None:
        """Encode ``pieces`` and append them to the cache.

        Pieces that start at a safe boundary can share one tokenizer call. Token byte lengths determine where each
        piece's IDs end.
        """
        data, offsets = flatten_bytes(pieces)
        is_batch_start = ~self._cuts(data)[offsets] | (
            np.diff(offsets, append=len(data)) < 2
        )
        is_batch_start[::_PIECES_PER_CALL] = True
        ids, _ = self._by_library(
            to_binary_array(data, offsets[is_batch_start]).cast(pa.string()).to_pylist()
        )
        end_offsets = len(self.ids) + np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), offsets[1:]
        )
        self.pieces, self.ids = pa.concat_arrays([self.pieces, pieces]), np.concatenate(
            [self.ids, ids]
        )
        self.id_offsets = np.concatenate([self.id_offsets, end_offsets])

    def _by_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, encoded), int)
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE that uses the standard pre-tokenization regex."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(symbol) is not None
            for symbol in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(token.content.split() == [token.content] for token in added_tokens)
    )
