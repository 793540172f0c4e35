"""Jobs that run each corpus operator on the tables in a data directory and return compact results.

The directory holds ``documents``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet. Where an
operator returns long texts or token ids, its job returns their checksum instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    count_distinct,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    min_by,
    sha2,
    size,
    struct,
    transform,
)

from listenlab.llm.credentials import CREDENTIAL_PATTERNS, scan_secrets
from listenlab.llm.decontamination import find_leaks
from listenlab.llm.extraction import extract_main_text
from listenlab.llm.language import train_language_identifier
from listenlab.llm.language_model import train_language_model
from listenlab.llm.licenses import scan_licenses
from listenlab.llm.nearest import quantize, top_inner_products
from listenlab.llm.packing import pack_documents
from listenlab.llm.simhash import find_near_duplicate_groups
from listenlab.llm.substrings import remove_repeated_passages

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product for each id divisible by 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report word counts and a checksum of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which item is most similar."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    most_similar_item = min_by("item_id", struct(-col("similarity"), "item_id"))
    leak_stats_df = leaks.groupBy("doc_id").agg(
        count_distinct("item_id").alias("n_items"),
        most_similar_item.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    report_df = docs.select("doc_id").dropna().join(leak_stats_df, "doc_id", "left")
    return report_df.fillna(0, ["n_items", "similarity"]).select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by SimHash of 3-word shingles, linking within Hamming distance 3."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best-matching license for each document, and list all matching licenses."""
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    best_match = get("licenses", 0)
    return scanned_df.select(
        "doc_id",
        *(
            best_match[name].alias(name)
            for name in ("license", "dice", "start_word", "end_word")
        ),
        array_join(array_distinct("licenses.license"), ",").alias("licenses"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents, and predict the language of all."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    identifier = train_language_identifier(docs.filter(~col("held_out")))
    return identifier.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens, and list the pieces."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer, END_ID)
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents, and score all of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 10)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong-pattern secrets by kind, and list their spans and linked ones."""

    def format_spans(matches: Column) -> Column:
        spans = transform(
            matches, lambda m: concat_ws(":", m["kind"], m["start"], m["end"])
        )
        return array_join(spans, ",")

    def count_matches(kind: str) -> Column:
        matches = F.filter("secrets", lambda m: m["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    scanned_df = scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned_df.select(
        "doc_id",
        *(
            count_matches(pattern.name)
            for pattern in CREDENTIAL_PATTERNS
            if pattern.strong
        ),
        sha2(format_spans(F.filter("secrets", lambda m: m["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )
