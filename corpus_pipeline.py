"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves the input columns. The first stage drops documents whose text is null or
contains no letters; the second drops duplicate rows and rows without an id. Empty input produces
no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from listenlab.llm.credentials import redact_secrets
from listenlab.llm.decontamination import drop_contaminated
from listenlab.llm.language import train_language_identifier
from listenlab.llm.packing import pack_documents
from listenlab.llm.queries import END_ID, DEFAULT_TOKENIZER, read_table
from listenlab.llm.simhash import drop_near_duplicates
from listenlab.session import short_lived_shuffles
from listenlab.sources.filesystem import materialize, replace_checkpoint


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop unrecognized texts."""
    return train_language_identifier(docs).calibrated(docs).keep_recognized(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in ``text`` and recompute ``n_chars``."""
    redacted_df = redact_secrets(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("long")).select(
        docs.columns
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequence segments, each with a CRC32 of its token ids."""
    return pack_documents(docs, DEFAULT_TOKENIZER, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing after each stage."""
    (_, first_stage), *remaining_stages = STAGES
    with short_lived_shuffles(spark):
        docs = materialize(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in remaining_stages:
            docs = replace_checkpoint(docs, stage(spark, docs, sf_dir))
    return docs
