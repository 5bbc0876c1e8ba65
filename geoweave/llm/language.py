"""Language identification by compression.

Text in a language compresses best with a dictionary of that language. Every piece of a text is
compressed with one raw-content zstandard dictionary per language; the language with the smallest
total is chosen, and the choice is rejected when the runner-up is about as small. Only
letters count, in lower case. Most texts are settled by fast compression; the rest are compressed
again with a more thorough search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Training sample: rows a language, and characters taken from each.
SAMPLE_ROWS, SAMPLE_CHARS = 300, 400
#: Bytes compressed at a time. Small pieces keep the dictionary decisive in long texts.
PIECE_BYTES = 512
#: Compression level; the thorough search of this one tells short texts apart best.
LEVEL = 12
#: A faster level settles texts whose best language it finds smaller than the runner-up by so many bytes.
FAST_LEVEL, CLEAR_MARGIN = 5, 32
#: A choice is rejected when the runner-up needs no byte more, or less than this share of the smallest size (in whole bytes) more.
#: Labelled texts in a learned language nearly all have a wider margin, those in any other rarely.
MIN_MARGIN = 0.03
UNKNOWN = "und"


def letters_only(text: Column) -> Column:
    """Lower-case words between single spaces, without digits and signs."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"\P{L}+", " "), F.lit(" "))


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A dictionary of raw text for each language.

    Fitted on a bounded sample: the ``SAMPLE_ROWS`` rows of each language that a hash of the id
    puts first, ``SAMPLE_CHARS`` characters of each. Rows without text or language are left out.
    """
    ranked = Window.partitionBy("lang").orderBy("hash", "id")
    sample = (
        labelled.select(
            F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
            letters_only(F.substring(text_col, 1, SAMPLE_CHARS)).alias("text"), F.xxhash64(id_col).alias("hash"),
        )
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("place", F.row_number().over(ranked))
        .where(F.col("place") <= SAMPLE_ROWS)
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.select("lang", "place", "text").collect()):
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: "".join(rows).encode() for lang, rows in texts.items()}


class Classifier:
    """Compresses texts with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.fast, self.thorough = (
            [self._compressor(dictionaries[lang], level) for lang in self.languages] for level in (FAST_LEVEL, LEVEL)
        )

    @staticmethod
    def _compressor(text: bytes, level: int) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=level)
        return zstandard.ZstdCompressor(dict_data=known, write_content_size=False)

    def sizes(self, text: bytes) -> np.ndarray:
        """Compressed bytes of the whole text with each language's dictionary.

        The thorough level is used unless the fast one already gives a clear answer.
        """
        pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
        sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in self.fast])
        if np.count_nonzero(sizes < sizes.min() + CLEAR_MARGIN) == 1:
            return sizes
        return np.array([sum(len(c.compress(p)) for p in pieces) for c in self.thorough])

    def predict(self, text: bytes) -> tuple[str, float, int, bool]:
        """The language, how sure it is (0 to 1), by how many bytes it beats the runner-up, and whether that is too few."""
        sizes = self.sizes(text)
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        margin = int(others.min() - sizes[best]) if len(others) else len(text)
        return self.languages[best], float(1 / np.exp(np.minimum(0, sizes[best] - sizes)).sum()), margin, margin < max(1, int(MIN_MARGIN * sizes[best]))


def identify(docs: DataFrame, dictionaries: dict[str, bytes], keep: tuple[str, ...], text_col: str = "text") -> DataFrame:
    """``keep`` columns of every row with ``lang_pred``, ``score``, ``margin`` and ``rejected``.

    The whole text is read. A NULL text and one without any letter are ``und`` with score 0, and so
    is every text when nothing was learned; these and narrow choices are ``rejected``. Equally small
    languages are settled by name.
    """
    rows = docs.select(*keep, letters_only(F.col(text_col)).cast("binary").alias("_text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = rows.drop("_text", "_letters").withColumns({
        "lang_pred": F.lit(""), "score": F.lit(0.0), "margin": F.lit(0).cast("long"), "rejected": F.lit(False),
    }).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in batches:
            found = [
                classifier.predict(text.as_py()) if letters and dictionaries else (UNKNOWN, 0.0, 0, True)
                for text, letters in zip(batch.column("_text"), batch.column("_letters").to_pylist(), strict=True)
            ]
            lang, score, margin, narrow = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(margin, pa.int64()),
                 pa.array([bool(n) for n in narrow], pa.bool_())],
                names=schema.names,
            )

    return rows.mapInArrow(run, schema)


def held_out(id_col: Column) -> Column:
    """True for the quarter of ids that is never learned from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    dictionaries = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, dictionaries, ("doc_id",)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected",
    )
