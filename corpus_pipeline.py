"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the ``documents`` schema.

Every stage handles nulls, empty and very long text, duplicate rows and empty tables as documented
by its operator. Extra columns pass through until packing, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from signalyard.llm.fragments import get_tokenizer_path
from signalyard.llm.line_dedup import keep_first_chunks
from signalyard.llm.mixing import assign_cyclic_weights, mix_sources, apply_mix
from signalyard.llm.packing import balance_steps, pack_documents
from signalyard.llm.plans import PACKING_TOKENIZER, WEIGHT_CYCLE, read_table
from signalyard.llm.quality import filter_by_quality, train_quality_model
from signalyard.llm.simhash_dedup import drop_near_duplicates
from signalyard.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those rejected by a classifier trained on weak labels."""
    return filter_by_quality(docs, train_quality_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines and drop any documents left empty."""
    return keep_first_chunks(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight; upsampled rows keep their ID."""
    return apply_mix(docs, mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their token IDs, checksum and training step."""
    segments = pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return balance_steps(segments.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
