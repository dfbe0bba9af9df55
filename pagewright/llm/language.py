"""Language identification by compression: the language whose sample text helps zstandard most."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType, StructType

from pagewright.llm.frames import table

UNKNOWN = "und"
DICTIONARY_BYTES = 200_000
#: Labelled texts taken for each language, and characters taken of each. They bound what is fetched.
SAMPLE_TEXTS, SAMPLE_CHARS = 200, 20_000
#: Long texts are encoded in blocks, so that they keep leaning on the dictionary and not on themselves.
BLOCK = 8192
LEVEL = 6
#: Only letters tell languages apart here: other ASCII characters become spaces.
LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))
PREDICTION = StructType().add("lang", StringType()).add("margin", DoubleType())


def _plain(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(LETTERS).split())


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> dict[str, bytes]:
    """A raw-content dictionary for each language, the most frequent language first.

    They come from the first 20,000 characters of at most 200 labelled texts a language, chosen by a
    hash of the id. Rows without text or language teach nothing; without any row the result is empty.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.substring(text, 1, SAMPLE_CHARS).alias("text"), F.xxhash64(doc_id).alias("place"))
    order = Window.partitionBy("lang").orderBy("place", "text")
    sample = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS)
    counts = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    texts: dict[str, list[bytes]] = {row["lang"]: [] for row in counts}
    for row in sample.orderBy("lang", "n").select("lang", "text").collect():
        texts[row["lang"]].append(_plain(row["text"]))
    return {name: b" ".join(parts)[-DICTIONARY_BYTES:] for name, parts in texts.items() if any(parts)}


def predict_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of `lang` and `margin`: how much smaller, from 0 to 1, the best encoding is than the next one.

    Equal sizes go to the more frequent language with margin 0. Null texts, texts without a letter, and
    all texts if no language was learned, are `und` with margin 0.
    """

    @pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = [
            (name, zstandard.ZstdCompressor(
                level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False,
                dict_data=zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            ))
            for name, sample in dictionaries.items()
        ]

        def one(text: str | None) -> tuple[str, float]:
            if not coders or not text or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            data = _plain(text)
            blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
            sizes = [sum(len(coder.compress(block)) for block in blocks) for _, coder in coders]
            best = min(range(len(sizes)), key=sizes.__getitem__)
            following = min((s for i, s in enumerate(sizes) if i != best), default=len(data) + sizes[best])
            return coders[best][0], 1 - sizes[best] / following

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=PREDICTION.names)

    return predict(text)


def confident(prediction: Column, min_margin: float = 0.002) -> Column:
    """False for texts without a language, and where two languages encode them about equally well."""
    return (prediction["lang"] != UNKNOWN) & (prediction["margin"] >= min_margin)


def learnable(doc_id: str = "doc_id") -> Column:
    """False for the fifth of all documents that is held out to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, learned from the labels that aren't held out."""
    docs = table(spark, base, "documents")
    found = docs.select("doc_id", "text").withColumn("found", predict_language(F.col("text"), learn_languages(docs.where(learnable()))))
    return found.select(
        "doc_id", F.coalesce(~learnable(), F.lit(False)).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("score"), confident(F.col("found")).alias("confident")
    )
