"""SentencePiece encoding that keeps the source position of every piece.

The text is normalised by longest-prefix matches in the model's compiled character map, which
records the source byte behind every normalised byte; each piece then maps back to a span of the
original text. Ids are those of the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE, MARK = b" ", "▁".encode()
#: Encoded words kept for reuse in each task.
CACHED_WORDS = 300_000


class CharacterMap:
    """The model's compiled replacements: a double-array trie of source bytes and a pool of results."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.pool = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        if not self.units:
            return None
        found, node = None, 0
        node ^= self._offset(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.pool[start : self.pool.index(b"\0", start)]
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


@dataclass
class Encoded:
    """Ids of a text, and the bytes ``starts[i]:ends[i]`` of it that piece ``i`` stands for."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class PieceEncoder:
    """Encodes whole texts with a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = model_format.ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kinds = model_format.ModelProto.SentencePiece
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces])
        # Words can be encoded one by one when no piece reaches over the start of the next.
        inner = re.compile("[^▁]▁")
        self.by_word = (
            not self.map.units and proto.trainer_spec.byte_fallback and self.rules.add_dummy_prefix
            and self.rules.escape_whitespaces and not self.rules.remove_extra_whitespaces
            and not proto.trainer_spec.treat_whitespace_as_suffix
            and not any(inner.search(p.piece) for p in proto.pieces)
        )
        self.mark = [self.library.piece_to_id(MARK.decode())]  # a space with nothing after it
        self.words = {"": np.array(self.mark, dtype=np.int32).tobytes()}

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source byte it starts from."""
        out, origin = bytearray(), []
        if self.map.units:
            at = 0
            while at < len(text):
                found = self.map.longest(text, at)
                if found is None:
                    length = next((n for n in range(1, 4) if at + n >= len(text) or text[at + n] & 0xC0 != 0x80), 4)
                    found = length, text[at : at + length]
                out += found[1]
                origin += [at] * len(found[1])
                at += found[0]
            source = np.array([*origin, len(text)], dtype=np.int64)
        else:
            out, source = text, np.arange(len(text) + 1, dtype=np.int32 if len(text) < 2**31 else np.int64)
        data = np.frombuffer(bytes(out), dtype=np.uint8)
        if self.rules.remove_extra_whitespaces:
            space = data == 0x20
            keep = ~space | ~np.concatenate([[True], space[:-1]])
            while len(keep) and space[np.flatnonzero(keep)[-1:]].any():
                keep[np.flatnonzero(keep)[-1]] = False
            data, source = data[keep], np.concatenate([source[:-1][keep], source[-1:]])
        if self.rules.add_dummy_prefix and len(data):
            data, source = np.concatenate([[0x20], data]).astype(np.uint8), np.concatenate([source[:1], source])
        if self.rules.escape_whitespaces:
            widths = np.where(data == 0x20, len(MARK), 1)
            source = np.concatenate([np.repeat(source[:-1], widths), source[-1:]])
            return data.tobytes().replace(SPACE, MARK), source
        return data.tobytes(), source

    def _words(self, text: str) -> list[str]:
        """The text cut before every run of spaces, each word without its first space."""
        words = text.split(" ") if text else []
        if "" in words or "▁" in text:
            return [w[1:] for w in re.findall("[ ▁]+[^ ▁]*", " " + text)]
        return words

    def _learn(self, words: set[str]) -> None:
        if len(self.words) > CACHED_WORDS:
            self.words = {"": np.array(self.mark, dtype=np.int32).tobytes()}
        new = list(words - self.words.keys())
        for word, ids in zip(new, self.library.encode(new, num_threads=1), strict=True):
            self.words[word] = array("i", ids).tobytes()

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids that the library gives for each whole text."""
        if not self.by_word:
            return [np.array(x, dtype=np.int32) for x in self.library.encode(texts, num_threads=1)]
        cut = [self._words(t) for t in texts]
        self._learn(set().union(*cut))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32) for words in cut]

    def encode(self, texts: list[str]) -> Iterator[Encoded]:
        for text, ids in zip(texts, self.ids(texts), strict=True):
            normal, source = self.normalise(text.encode())
            lengths = self.lengths[ids]
            if lengths.sum() != len(normal):  # unknown characters stand for themselves
                lengths = np.array([len(p.encode()) for p in self.library.encode(text, out_type=str)], dtype=np.int64)
            at = source[np.concatenate([[0], np.cumsum(lengths)])]
            yield Encoded(ids, at[:-1], at[1:])

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist()) if len(ids) else ""


def joined_numbers(ids: np.ndarray) -> bytes:
    """Whole numbers from zero in decimal, joined by commas."""
    places = len(str(ids.max(initial=0)))
    digits = ids[:, None] // 10 ** np.arange(places - 1, -1, -1, dtype=ids.dtype)
    shown = np.ones((len(ids), places + 1), dtype=bool)
    shown[:, : places - 1] = digits[:, :-1] > 0
    cells = np.full((len(ids), places + 1), ord(","), dtype=np.uint8)
    cells[:, :places] = digits % 10 + ord("0")
    return cells[shown].tobytes()[:-1]


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file of the tokenizer folder, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _texts(column: pa.Array) -> list[str]:
    return [(x or b"").decode("utf-8", "replace") for x in column.to_pylist()]


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row with ``ids`` and the source byte spans ``starts`` and ``ends``.

    The whole text is encoded, without begin or end ids. A NULL text counts as empty and has no ids.
    """
    rows = docs.select(*keep, F.col(text_col).cast("binary").alias("_text"))
    lists = ("ids", "starts", "ends")
    schema = rows.drop("_text").withColumns({c: F.lit(None).cast("array<int>") for c in lists}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for i in range(0, len(batch), 64):  # a few texts at a time: their pieces outweigh them
                part = batch.slice(i, 64)
                found = list(encoder.encode(_texts(part.column("_text"))))
                columns = [pa.array([getattr(e, c).astype(np.int32) for e in found], pa.list_(pa.int32())) for c in lists]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *columns], names=schema.names)

    return rows.mapInArrow(run, schema)


def encoding_digests(docs: DataFrame, model: bytes, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with a checkable summary of every text's encoding.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas), ``decoded_sha256`` (of the
    text decoded from the ids), and ``spans_exact``: the pieces' source spans are in order and cover
    the whole text. The ids stay in the task, so nothing larger than a digest is moved.
    """
    rows = docs.select(*keep, F.col(text_col).cast("binary").alias("_text"))
    schema = rows.drop("_text").withColumns({
        "n_tokens": F.lit(0).cast("long"), "ids_sha256": F.lit(""), "decoded_sha256": F.lit(""), "spans_exact": F.lit(True),
    }).schema

    def digests(encoder: PieceEncoder, text: str, found: Encoded) -> tuple[int, str, str, bool]:
        size = len(text.encode())
        exact = not size if not len(found.ids) else bool(
            found.starts[0] == 0 and found.ends[-1] == size and (found.starts[1:] == found.ends[:-1]).all()
        )
        hashes = (hashlib.sha256(x).hexdigest() for x in (joined_numbers(found.ids), encoder.decode(found.ids).encode()))
        return len(found.ids), *hashes, exact

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                texts = _texts(part.column("_text"))
                found = [digests(encoder, t, e) for t, e in zip(texts, encoder.encode(texts), strict=True)]
                kinds = (pa.int64(), pa.string(), pa.string(), pa.bool_())
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *columns], names=schema.names)

    return rows.mapInArrow(run, schema)


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return encoding_digests(spark.read.parquet(f"{base_dir}/documents.parquet"), read_model())
