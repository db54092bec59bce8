"""SentencePiece models run by the tokenizers library: encoding and decoding with proof of parity.

The model file is parsed and its normaliser, space marks, pieces with their
scores and byte fallback are rebuilt as a ``tokenizers.Tokenizer``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from peloton.llm import sentencepiece_model as spm
from peloton.llm.segments import SegmentTable, blocks

UNIGRAM, BPE = 1, 2
PLAIN_PIECES = (1, 4)  # normal and user-defined pieces, those that text can match


def _merges(pieces: dict[str, int], scores: dict[str, float]) -> list[tuple[str, str]]:
    """The pairs of pieces that join to a piece, best score of the joined piece first."""
    pairs = [(-scores[piece], pieces[piece[:i]], pieces[piece[i:]], piece[:i], piece[i:])
             for piece in scores for i in range(1, len(piece))
             if piece[:i] in scores and piece[i:] in scores]
    return [pair[3:] for pair in sorted(pairs)]


def build_tokenizer(model: spm.protobuf.ModelProto, lead: bool = True) -> Tokenizer:
    """The ``tokenizers`` form of a SentencePiece model of the unigram or BPE type.

    ``lead`` sets the model's own space before each text and takes it off again
    in decoding; segments that carry their space leave it out.
    """
    ids = {piece.piece: i for i, piece in enumerate(model.pieces)}
    scores = {piece.piece: piece.score for piece in model.pieces if piece.type in PLAIN_PIECES}
    spec, norm = model.trainer_spec, model.normalizer_spec
    if spec.model_type == BPE:
        kind = models.BPE(vocab=ids, merges=_merges(ids, scores), unk_token=model.pieces[spec.unk_id].piece,
                          fuse_unk=True, byte_fallback=spec.byte_fallback)
    elif spec.model_type == UNIGRAM:
        kind = models.Unigram([(piece.piece, piece.score) for piece in model.pieces], unk_id=spec.unk_id,
                              byte_fallback=spec.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(kind)
    lead = lead and norm.add_dummy_prefix
    steps = [normalizers.Precompiled(norm.precompiled_charsmap)] if norm.precompiled_charsmap else []
    if norm.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(spm.SPACE)] if lead else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", spm.SPACE)])
    undo = [decoders.Replace(spm.SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(undo + [decoders.Strip(" ", 1, 0)] * lead)
    return tokenizer


def pack(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return np.fromiter(ids, "<u4").tobytes()


class Codec:
    """Encodes text segments with the rebuilt tokenizer, checked against the original library.

    Where the two differ, that is noted and the original's ids are returned.
    """

    def __init__(self, model_path: str):
        model = spm.read_model(model_path)
        self.by_segment = spm.splits_at_spaces(model)
        self.split = spm.segments if self.by_segment else lambda text: [text] if text else []
        self.original = (spm.segment_processor(model) if self.by_segment
                         else spm.SentencePieceProcessor(model_file=model_path))
        self.rebuilt = build_tokenizer(model, lead=not self.by_segment)
        self.table = SegmentTable(self._encode)
        self.differing: set[str] = set()  # segments that the rebuilt tokenizer encodes differently
        self.altered: set[str] = set()  # segments that decoding doesn't give back

    def _encode(self, segments: list[str]) -> Iterator[bytes]:
        if not self.table:
            self.differing.clear()
            self.altered.clear()
        texts = [" " + s for s in segments] if self.by_segment else segments
        ids = [found.ids for i in range(0, len(texts), 4096)
               for found in self.rebuilt.encode_batch_fast(texts[i:i + 4096], add_special_tokens=False)]
        # Texts that can be cut into segments can be joined from them, so many are checked at once.
        size = 256 if self.by_segment else 1
        groups = [range(i, min(i + size, len(texts))) for i in range(0, len(texts), size)]
        for group, wanted, same, back in self._compare(texts, ids, groups):
            if not (same and back):
                for (i,), wanted, same, back in self._compare(texts, ids, [(i,) for i in group]):
                    ids[i] = wanted
                    self.differing.update([segments[i]] * (not same))
                    self.altered.update([segments[i]] * (not back))
        return map(pack, ids)

    def _compare(self, texts: list[str], ids: list[list[int]], groups: list) -> Iterator[tuple]:
        """Per group of texts: the original library's ids, if ``ids`` are the same, if the text comes back."""
        joined = ["".join(texts[i] for i in group) for group in groups]
        original = self.original.encode(joined, num_threads=1)
        decoded = self.rebuilt.decode_batch(original, skip_special_tokens=False)
        for group, text, wanted, back in zip(groups, joined, original, decoded):
            yield group, wanted, wanted == [*chain.from_iterable(ids[i] for i in group)], back == text

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bool, bool]]:
        """Per text: packed ids, whether the libraries agree, whether decoding gives the text back."""
        segmented = [self.split(text) for text in texts]
        self.table.learn(segmented)
        for segments in segmented:
            yield (b"".join(map(self.table.__getitem__, segments)), self.differing.isdisjoint(segments),
                   self.altered.isdisjoint(segments))


@lru_cache(maxsize=2)
def _codec(model_path: str) -> Codec:
    return Codec(model_path)


@lru_cache(maxsize=2)
def _decoder(model_path: str) -> Tokenizer:
    return build_tokenizer(spm.read_model(model_path))


def encode(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, ids, parity, round_trip``.

    ``ids`` holds the whole text's token ids as little-endian unsigned 32-bit
    numbers.  ``parity`` is true when the rebuilt tokenizer gives the ids that
    the sentencepiece library gives; where it doesn't, ``ids`` are the latter's.
    ``round_trip`` is true when decoding gives the text back.  A null text is
    encoded as an empty one: no ids, both flags true.  Null ids and repeated
    rows are kept; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(model_path)
        for batch in batches:
            for block in blocks(batch["text"]):
                ids, batch = batch["doc_id"][:len(block)], batch[len(block):]
                found = pd.DataFrame(codec.encode(block), columns=["ids", "parity", "round_trip"])
                found.insert(0, "doc_id", ids.to_numpy())
                yield found
        codec.table.forget()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, ids binary, parity boolean, round_trip boolean")


def decode(encoded: DataFrame, model_path: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The texts of packed ids: ``doc_id, text``.  Null ids give a null text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _decoder(model_path)
        for batch in batches:
            known = [b is not None for b in batch["ids"]]
            lists = [np.frombuffer(b, "<u4").tolist() for b in batch["ids"] if b is not None]
            texts = iter(tokenizer.decode_batch(lists, skip_special_tokens=False))
            yield batch[["doc_id"]].assign(text=[next(texts) if k else None for k in known])

    rows = encoded.select(F.col(doc_id).alias("doc_id"), F.col(ids).alias("ids"))
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")
