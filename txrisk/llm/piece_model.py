"""Reading a SentencePiece model file: the few protobuf fields that encoding needs."""

from __future__ import annotations

import struct
from dataclasses import dataclass, field

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


@dataclass
class PieceModel:
    """Pieces in id order as (text, score, type), the model kind and its normaliser."""
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_space: bool = True
    squeeze_spaces: bool = True

    @property
    def splits_at_spaces(self) -> bool:
        """True when words with the spaces before them encode alone as within a text."""
        crossing = any(SPACE in text.lstrip(SPACE) or "\n" in text or kind == USER_DEFINED
                       for text, _, kind in self.pieces)
        return self.kind == BPE and self.add_space and not (crossing or self.charsmap or self.squeeze_spaces)


def _fields(data: bytes):
    """(number, value) of each field of a protobuf message."""
    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value

    at = 0
    while at < len(data):
        tag = varint()
        wire = tag & 7
        if wire == 0:
            value = varint()
        else:
            size = varint() if wire == 2 else 8 if wire == 1 else 4
            value, at = data[at:at + size], at + size
        yield tag >> 3, value


def read_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.add_space, model.squeeze_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model
