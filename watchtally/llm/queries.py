"""Queries that run each operator with production settings on a full table from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from watchtally.distributed.ordered import with_global_running_totals
from watchtally.llm.decontamination import with_contamination
from watchtally.llm.documents import WHITESPACE_CHARS, get_tokenizer_path
from watchtally.llm.language import train_language_model, with_language
from watchtally.llm.mixing import Corpus
from watchtally.llm.near_duplicates import near_duplicate_groups
from watchtally.llm.repeated_passages import remove_repeated_passages
from watchtally.llm.repetition import with_repetition_metrics
from watchtally.llm.sharding import assign_shards, rendezvous_shard
from watchtally.llm.token_counts import count_tokens
from watchtally.llm.training_order import read_sequences, write_training_shards
from watchtally.llm.web_archives import (
    pages_to_captures,
    read_records,
    resolve_revisits,
    write_deduplicated,
)
from watchtally.sources.workspace import create_work_folder

N_SHARDS = 40
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 1024

# DuckDB equivalent of passage_removal. Expects a view named documents.
PASSAGE_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS content
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, count(content) OVER (PARTITION BY content) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table, including any extra columns."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards, then read back each sequence's metadata and checksum."""
    folder = create_work_folder(spark, "training-shards")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    write_training_shards(
        read_table(spark, sf_dir, "documents"), folder, tokenizer_path, key="epoch-0"
    )
    return (
        read_sequences(spark, folder)
        .withColumn("tokens_crc32", crc32("tokens"))
        .drop("tokens")
    )


def repetition_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's line and n-gram repetition metrics and whether it passes the filter."""
    return with_repetition_metrics(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).drop("text")


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would get if one shard were added."""
    text = coalesce(col("text").cast("binary"), lit(b""))
    # Each stored record has 16 bytes of overhead in addition to its text.
    size = (length(text).cast("long") + 16).alias("size")
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id", size, crc32(text).alias("text_crc32")
    )
    shard_after_resize = rendezvous_shard("doc_id", N_SHARDS + 1).alias("grown_shard")
    sharded = assign_shards(records, N_SHARDS)
    return sharded.select(
        *records.columns, lit("key").alias("law"), "shard", "slot", shard_after_resize
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as deduplicated WARC archives, then read back each page's record metadata."""
    folder = create_work_folder(spark, "archives")
    write_deduplicated(pages_to_captures(read_table(spark, sf_dir, "pages")), folder)
    records = resolve_revisits(read_records(spark, folder, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def plan_source_mix(documents: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` round-robin to sources sorted by name, nulls last."""
    corpus = Corpus(documents)
    ranked = with_global_running_totals(
        corpus.source_sizes(), [asc_nulls_last("source")], rank=lit(1)
    )
    weight = get(
        lit(list(SOURCE_WEIGHTS)), ((col("rank") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    )
    return corpus.plan_mix(
        ranked.select("source", weight.alias("weight")),
        budget=1.0,
        max_epochs=3,
        keep_lengths=True,
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    plan = plan_source_mix(read_table(spark, sf_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows and return per-document word counts and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window_words=35
    )
    normalized_text = trim(
        regexp_replace("text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language classifier with a 20% holdout, then predict the language of every document."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", coalesce(is_held_out, lit(True))
    )
    model = train_language_model(documents.filter(~col("held_out")))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and closest match."""
    scored = with_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return scored.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the context length."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
