"""Reading SentencePiece model files and splitting text where no piece can span."""

from __future__ import annotations

import re

from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as protobuf

SPACE = "▁"  # the character that stands for a space inside pieces
_SEGMENT = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")


def read_model(path: str) -> protobuf.ModelProto:
    model = protobuf.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def splits_at_spaces(model: protobuf.ModelProto) -> bool:
    """True when the tokens of a text are those of its space-led segments, one after another.

    That needs text to pass unchanged through the normaliser, apart from the
    marks for spaces, and no piece that holds a space mark after another character.
    """
    norm = model.normalizer_spec
    plain = not (norm.precompiled_charsmap or norm.remove_extra_whitespaces) and norm.escape_whitespaces
    return (plain and norm.add_dummy_prefix and not model.trainer_spec.treat_whitespace_as_suffix
            and not any(SPACE in piece.piece.lstrip(SPACE) for piece in model.pieces))


def segments(text: str) -> list[str]:
    """The segments of a text, each without the space that leads it.

    The first one is led by the space that the model sets before every text.
    An empty text has none.
    """
    if not text:
        return []
    if text[0] != " " and "  " not in text and SPACE not in text:
        return text.split(" ")
    return [segment[1:] for segment in _SEGMENT.findall(" " + text)]


def segment_processor(model: protobuf.ModelProto) -> SentencePieceProcessor:
    """The model's own encoder, without the space it sets before a text.

    Each segment is to be given with the space that leads it.
    """
    own = protobuf.ModelProto()
    own.CopyFrom(model)
    own.normalizer_spec.add_dummy_prefix = False
    return SentencePieceProcessor(model_proto=own.SerializeToString())
