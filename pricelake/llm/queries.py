"""Queries that run the corpus operators with production settings. Each takes a SparkSession and a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from pricelake.llm.embedding_dedup import embedding_groups
from pricelake.llm.frames import null_to_empty, repartition_if_small, word_count
from pricelake.llm.line_dedup import dedup_lines
from pricelake.llm.mixing import cycled_weights, mix_sources
from pricelake.llm.packing import tokenize_and_split, pack_pieces
from pricelake.llm.quality_rules import apply_quality_rules
from pricelake.llm.secret_scan import BASE_RULES, scan_secrets
from pricelake.llm.sharding import write_shards
from pricelake.llm.simhash import simhash_groups
from pricelake.llm.substring_dedup import dedup_substrings
from pricelake.sources.scratch import ScratchFolder, materialize

NUM_SHARDS = 24
WEIGHT_CYCLE = (5, 2, 1)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's duplicate group and its count of same-label matches with cosine similarity >= 0.93."""
    return embedding_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its duplicate group at Hamming distance <= 2."""
    groups = simhash_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return each document's removal counts and a hash of what remains."""
    removed_bytes = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return dedup_substrings(
        read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and return each document's text and removal counts."""
    return dedup_lines(read_documents(spark, folder).select("doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix, cycling source weights through 5, 2, 1."""
    docs = materialize(
        read_documents(spark, folder).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mix = mix_sources(docs, cycled_weights(docs, WEIGHT_CYCLE))
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write 24 shuffled shards balanced by row count, and read back each document's shard and position."""
    shards = write_shards(
        read_documents(spark, folder), f"{ScratchFolder(spark).path}/shards", NUM_SHARDS
    )
    text_bytes = null_to_empty("text").cast("binary")
    return shards.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality counts, a flag for short or repetitive text, and the result of all rules."""
    return apply_quality_rules(
        repartition_if_small(read_documents(spark, folder))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("broken", lit(["n_words", "repeat_word_ratio"])).alias(
            "base_failed"
        ),
        "kept",
        concat_ws(",", "broken").alias("broken"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return each piece's sequence and offset."""
    return pack_pieces(
        tokenize_and_split(read_documents(spark, folder), with_ids=False)
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan for secrets using a new ledger. Return each document's base-rule counts and hash, and all matched spans."""
    scanned = scan_secrets(
        repartition_if_small(read_documents(spark, folder)),
        f"{ScratchFolder(spark).path}/ledger",
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )
