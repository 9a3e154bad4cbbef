"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
input table directory. Every stage except the last preserves its input columns. Null ids, labels and sources
pass through. The first stage drops texts without letters, and the second drops duplicate rows. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from watchtally.llm.decontamination import decontaminate
from watchtally.llm.language import filter_by_language, train_language_model
from watchtally.llm.mixing import apply_mix_plan
from watchtally.llm.near_duplicates import drop_near_duplicates
from watchtally.llm.queries import N_SHARDS, plan_source_mix, read_table
from watchtally.llm.sharding import assign_shards, write_shards
from watchtally.session import create_session
from watchtally.sources import storage
from watchtally.sources.workspace import restage, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts that match no known language."""
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their id."""
    return apply_mix_plan(docs, plan_source_mix(docs))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, overwriting any existing columns with those names."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is staged as Parquet and deleted once the next is written."""
    (first_name, first_step), *remaining_stages = STAGES
    docs = stage(
        first_step(spark, read_table(spark, sf_dir, "documents"), sf_dir), first_name
    )
    for name, step in remaining_stages:
        docs = restage(docs, step(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and write the output shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new or empty folder for the shards")
    args = parser.parse_args(argv)
    spark = create_session("corpus-pipeline")
    output_dir = storage.make_empty_folder(spark, args.output)
    write_shards(run(spark, args.tables), output_dir)


if __name__ == "__main__":
    main()
