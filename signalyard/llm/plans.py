"""Predefined plans that each apply one operator to a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, struct

from signalyard.llm import mixing
from signalyard.llm.chat import format_conversations
from signalyard.llm.documents import bind, split_words
from signalyard.llm.embedding_dedup import near_duplicate_vectors
from signalyard.llm.fingerprints import to_hex
from signalyard.llm.fragments import get_tokenizer_path
from signalyard.llm.line_dedup import remove_repeated_chunks
from signalyard.llm.packing import balance_steps, pack_documents
from signalyard.llm.quality import classify_quality, train_quality_model
from signalyard.llm.simhash_dedup import near_duplicate_groups
from signalyard.llm.substring_dedup import remove_repeated_substrings
from signalyard.llm.token_counts import count_tokens

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048
WEIGHT_CYCLE = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the weakly supervised classifier and return each document's score and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = classify_quality(docs, train_quality_model(docs))
    return scored.select("doc_id", "quality_score", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER)).selectExpr(
        "doc_id",
        "bigint(ifnull(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, removing blocks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 50-word duplicates, and hash the remaining text."""

    def summarize_words(words: Column) -> Column:
        digest = sha2(concat_ws(" ", words), 256)
        return struct(size(words).alias("words"), digest.alias("sha256"))

    deduped = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return deduped.withColumn(
        "kept", bind(split_words(col("text")), summarize_words)
    ).selectExpr(
        "doc_id",
        "kept.words + n_removed AS n_words",
        "n_removed",
        "kept.sha256 AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document in a corpus-sized mix with cyclic weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.count_sampled_words(
        mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations, excluding those that are a prefix of a longer one."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1024 tokens, with a checksum for each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    checksums = pieces.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return balance_steps(checksums)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 4-word shingles, linking pairs within Hamming distance 4."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex(col("fingerprint")))
