"""Parse a SentencePiece model file and rebuild it with the ``tokenizers`` library."""

import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
ALGORITHM = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
SPACE_MARKER = "▁"
SPACE_BYTE = 0x20
CONTINUATION_BYTES = slice(0x80, 0xC0)

# Protobuf wire types, and the byte sizes of the fixed-width types.
VARINT, DELIMITED = 0, 2
FIXED_WIRE_TYPE_BYTES = {1: 8, 5: 4}

DISABLED_PIECE_SCORE = -1e9


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its settings. Token ids are indices into ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ``ValueError`` if it is unsupported or malformed."""
        fields = defaultdict(list)
        for field_number, value in _iter_protobuf_fields(content):
            fields[field_number].append(value)
        trainer = dict(_iter_protobuf_fields(b"".join(fields[TRAINER])))
        normalizer = dict(_iter_protobuf_fields(b"".join(fields[NORMALIZER])))
        model = cls(
            [
                _parse_piece(dict(_iter_protobuf_fields(piece)))
                for piece in fields[PIECES]
            ],
            algorithm=trainer.get(ALGORITHM, UNIGRAM),
            byte_fallback=bool(trainer.get(BYTE_FALLBACK, False)),
            unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(SQUEEZE_SPACES, True)),
        )
        if model.algorithm not in (UNIGRAM, BPE) or len(model.ids_of(UNKNOWN)) != 1:
            raise ValueError("This is not a unigram or BPE SentencePiece model.")
        if trainer.get(SPACE_AS_SUFFIX) or not normalizer.get(ESCAPE_SPACES, True):
            raise ValueError(
                "Only models that mark a space before its word are supported."
            )
        if model.algorithm == BPE and model.ids_of(USER_DEFINED):
            raise ValueError(
                "User-defined pieces are supported only in unigram models."
            )
        return model

    def ids_of(self, kind: int) -> list[int]:
        return [
            token_id for token_id, piece in enumerate(self.pieces) if piece.kind == kind
        ]

    @property
    def keeps_words_apart(self) -> bool:
        """True if no piece crosses a word boundary, i.e. space markers only appear as a prefix."""
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def spellings(self) -> list[bytes]:
        """Return the bytes for each token id, with space markers replaced by literal spaces."""
        return [
            (
                bytes.fromhex(piece.text[3:5])
                if piece.kind == BYTE
                else self._surface(piece).replace(SPACE_MARKER, " ").encode()
            )
            for piece in self.pieces
        ]

    def word_breaks(self) -> np.ndarray:
        """Return a ``[left, right]`` mask of byte pairs where normalised text is safe to split.

        A split is safe if it leaves the token ids unchanged. For BPE with byte fallback, no merge
        spans two characters that are never adjacent in a piece. Other models are only split before
        spaces, since they fuse consecutive unknown characters into one token.
        """
        can_split = np.zeros((256, 256), bool)
        if self.algorithm == BPE and self.byte_fallback:
            can_split[:], can_split[:, CONTINUATION_BYTES] = True, False
            token_bytes = self.spellings()
            for pair in {
                pair for i in self.ids_of(NORMAL) for pair in pairwise(token_bytes[i])
            }:
                can_split[pair] = False
        elif self.keeps_words_apart:
            can_split[:, SPACE_BYTE], can_split[SPACE_BYTE, SPACE_BYTE] = True, False
        return can_split

    def word_tokenizer(self) -> Tokenizer:
        """Build a model-only tokenizer for text that already contains space markers.

        A literal space acts as the word separator and is assigned the first unused token id.
        """
        return replace(
            self, pieces=[*self.pieces, Piece(" ", 0.0, NORMAL)]
        )._bare_tokenizer()

    def tokenizer(self) -> Tokenizer:
        """Build an equivalent tokenizer. Control tokens like ``<s>`` are encoded as plain text."""
        tokenizer = self._bare_tokenizer()
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(r"\A | \z"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(steps)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Metaspace(SPACE_MARKER, "never"),
                decoders.Strip(" ", left=int(self.dummy_prefix)),
            ]
        )
        return tokenizer

    def _bare_tokenizer(self) -> Tokenizer:
        return Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._pair_merges()
        )

    def _surface(self, piece: Piece) -> str:
        return self.unknown_surface if piece.kind == UNKNOWN else piece.text

    def _unigram(self) -> models.Unigram:
        def get_score(piece: Piece) -> float:
            if piece.kind == USER_DEFINED:
                return 0.0
            return piece.score if piece.kind == NORMAL else DISABLED_PIECE_SCORE

        vocab = [(self._surface(piece), get_score(piece)) for piece in self.pieces]
        return models.Unigram(vocab, self.ids_of(UNKNOWN)[0], self.byte_fallback)

    def _pair_merges(self) -> models.BPE:
        """Build the BPE model, deriving merges from the vocabulary since the file stores none.

        Any two pieces that concatenate to another piece can merge, ranked by that piece's score.
        SentencePiece breaks ties with the leftmost pair, so runs of spaces merge left to right.
        Ranking longer left pieces first has the same effect.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = (
            (text[:pos], text[pos:]) for text in scores for pos in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {
                self._surface(piece): token_id
                for token_id, piece in enumerate(self.pieces)
            },
            merges,
            unk_token=self.unknown_surface,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(
        fields.get(PIECE_TEXT, b"").decode(), score, fields.get(PIECE_KIND, NORMAL)
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size = FIXED_WIRE_TYPE_BYTES.get(wire_type)
            if wire_type == DELIMITED:
                size, offset = _read_varint(message, offset)
            if size is None or offset + size > len(message):
                raise ValueError("The model file is broken.")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("The model file is broken.")
