"""SentencePiece BPE encoding and decoding in NumPy, matching the SentencePiece library's output.

Pieces never span word boundaries, so each batch of texts is split into words, BPE merges are
applied to all distinct words at once by ``millrace.llm.merging``, and the token ids are
reassembled per text.
"""

import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from millrace.llm.arrays import (
    CHUNK_BYTES,
    from_binary,
    from_lists,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    iter_text_chunk_slices,
    to_binary,
    to_lists,
    to_numpy,
)
from millrace.llm.merging import Merges
from millrace.llm.piece_model import PieceType, Piece, PieceModel, parse_model
from millrace.plans.barrier import evaluate_once

# The marker that SentencePiece uses to represent a space.
SPACE_MARK = "▁"
_SPACE = 0x20
_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class Tokenizer:
    """A SentencePiece model stored as lookup tables, small enough to serialize with every task."""

    merges: Merges
    id_of_character: np.ndarray
    id_of_byte: np.ndarray
    surfaces: pa.Array
    starts_with_mark: np.ndarray
    begin_id: int
    end_id: int
    dummy_prefix: bool

    @classmethod
    def load(cls, path: str | Path) -> "Tokenizer":
        """Load a ``.model`` file. Only the calling process needs access to ``path``."""
        return cls.of(parse_model(Path(path).read_bytes()))

    @classmethod
    def of(cls, model: PieceModel) -> "Tokenizer":
        """Build the lookup tables for ``model``."""
        indexed_pieces = list(enumerate(model.pieces))
        vocab = {
            p.text.replace(SPACE_MARK, " "): i
            for i, p in indexed_pieces
            if p.kind == PieceType.NORMAL
        }
        if not set("".join(vocab)) <= vocab.keys():
            raise ValueError(
                "This model is not supported: it has characters only inside pieces"
            )
        surfaces = [_get_surface_bytes(piece, model) for piece in model.pieces]
        byte_ids = sorted(
            (surfaces[i], i) for i, p in indexed_pieces if p.kind == PieceType.BYTE
        )
        code_point_ids = {ord(text): i for text, i in vocab.items() if len(text) == 1}
        # The last entry is a sentinel for all higher code points.
        id_of_character = np.full(max(code_point_ids) + 2, -1, np.int32)
        id_of_character[list(code_point_ids)] = list(code_point_ids.values())
        return cls(
            Merges.of(vocab, np.array([piece.score for piece in model.pieces])),
            id_of_character,
            np.array([i for _, i in byte_ids], np.int32),
            pa.array(surfaces, pa.large_binary()),
            np.array(
                [
                    p.kind == PieceType.NORMAL and p.text[0] == SPACE_MARK
                    for p in model.pieces
                ]
            ),
            model.begin_id,
            model.end_id,
            model.dummy_prefix,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode valid UTF-8 texts as token ids, adding BOS and EOS. Nulls are treated as empty."""
        return pa.concat_arrays(
            [self._encode(texts[chunk]) for chunk in iter_text_chunk_slices(texts)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids, replacing each invalid UTF-8 byte with U+FFFD."""
        lengths = to_numpy(pc.list_value_length(ids).fill_null(0))
        parts = [
            self._decode(ids[chunk])
            for chunk in iter_chunk_slices(lengths, CHUNK_BYTES // 4)
        ]
        return pa.concat_arrays(parts)

    def _encode(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        pieces, starts, lengths = self.merges.apply(
            *self._symbols(dict_encoded.dictionary)
        )
        word_idx = to_numpy(dict_encoded.indices)
        ids = pieces[concat_ranges(starts[word_idx], lengths[word_idx])]
        offsets = lengths_to_offsets(lengths[word_idx])[text_offsets]
        bos_eos_ids = np.tile([self.begin_id, self.end_id], len(texts))
        output_ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids)
        return to_lists(output_ids, offsets + 2 * np.arange(len(offsets)))

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words, including leading spaces, and each text's offset into the word array."""
        data, offsets = from_binary(pc.replace_substring(texts, SPACE_MARK, " "))
        non_empty = np.diff(offsets) > 0
        if self.dummy_prefix:
            data = np.insert(data, offsets[:-1][non_empty], _SPACE)
            offsets = offsets + lengths_to_offsets(non_empty)
        is_space = data == _SPACE
        is_word_start = is_space & ~np.roll(is_space, 1)
        is_word_start[offsets[:-1][non_empty]] = True
        starts = np.flatnonzero(is_word_start)
        return to_binary(data, np.append(starts, len(data))), np.searchsorted(
            starts, offsets
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return symbol ids (one per character, with byte fallback) and the symbol count per word."""
        data, offsets = from_binary(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ids = self.id_of_character.take(code_points, mode="clip")

        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        symbols = self.id_of_byte[data]
        symbols[char_starts] = np.where(ids >= 0, ids, symbols[char_starts])
        is_symbol = np.repeat(ids < 0, np.diff(char_starts, append=len(data)))
        is_symbol[char_starts] = True
        return symbols[is_symbol], np.diff(lengths_to_offsets(is_symbol)[offsets])

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        data, surface_offsets = from_binary(
            self.surfaces.take(pc.list_flatten(id_lists))
        )
        # Control tokens produce no text, but the bytes around one must not combine into a character.
        split_points = np.union1d(
            offsets, np.flatnonzero(np.diff(surface_offsets) == 0)
        )
        data, text_offsets = from_binary(
            _decode_utf8(to_binary(data, surface_offsets[split_points]))
        )
        text_offsets = text_offsets[np.searchsorted(split_points, offsets)]
        if self.dummy_prefix:
            has_prefix = np.diff(text_offsets) > 0
            first_non_empty = (
                np.searchsorted(
                    surface_offsets, surface_offsets[offsets[:-1][has_prefix]], "right"
                )
                - 1
            )
            has_prefix[has_prefix.copy()] = self.starts_with_mark[
                ids[first_non_empty].astype(int)
            ]
            data = np.delete(data, text_offsets[:-1][has_prefix])
            text_offsets = text_offsets - lengths_to_offsets(has_prefix)
        return to_binary(data, text_offsets).cast(pa.string())


def _get_surface_bytes(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes.fromhex(piece.text.removeprefix("<0x").removesuffix(">"))
    if piece.kind == PieceType.UNKNOWN:
        return model.unknown_text.encode()
    return (
        b""
        if piece.kind == PieceType.CONTROL
        else piece.text.replace(SPACE_MARK, " ").encode()
    )


def _decode_utf8(raw: pa.Array) -> pa.Array:
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        texts = (value.decode(errors="surrogateescape") for value in raw.to_pylist())
        return pa.array(
            [_UNDECODABLE_BYTE.sub("�", text) for text in texts], pa.string()
        )


def with_token_ids(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text: Column | str = "text",
    name: str = "ids",
) -> DataFrame:
    """Add or replace column ``name`` with the token ids of ``text``, without truncation.

    Each sequence starts with the BOS id and ends with the EOS id; a null or empty text yields only
    those two. Each invalid UTF-8 byte is read as U+FFFD. No shuffle is required.
    """

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(_decode_utf8(to_binary(*from_binary(texts))))

    return evaluate_once(docs, name, encode(text))


def with_decoded_text(
    df: DataFrame, tokenizer: Tokenizer, ids: Column | str = "ids", name: str = "text"
) -> DataFrame:
    """Add or replace column ``name`` with the text decoded from ``ids``.

    Control tokens and nulls produce no text. An out-of-vocabulary id raises an error.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return df.withColumn(name, decode(ids))
