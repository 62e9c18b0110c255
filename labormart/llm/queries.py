"""Runnable corpus jobs: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labormart.llm import decontamination, jaccard_join, katz_model, personal_data, quality_rules, quality_trees, secret_scan, segment_sampling, sharding, url_rules, warc_zip, whitening
from labormart.llm.storage import stored
from labormart.session import fresh_output_dir

URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def ngram_jaccard_join(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return jaccard_join.near_duplicate_groups(_table(spark, base, "documents"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules.judge(_table(spark, base, "documents"))


def secret_ownership(spark: SparkSession, base: str) -> DataFrame:
    """Credentials of every document, live-looking ones apart from copied examples."""
    return secret_scan.scan(_table(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, base, "pages"), rules)


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in 16 shards of near equal bytes."""
    placed = sharding.assign_shards(_table(spark, base, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document, plain or disguised, by source span."""
    return personal_data.scan(_table(spark, base, "documents"))


def archive_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to packaged web archives and read their records back."""
    folder = fresh_output_dir(spark, "web-archives")
    packages = stored(warc_zip.write_packages(_table(spark, base, "pages"), folder), "web-archive-paths")
    return warc_zip.read_packages(packages.repartition(packages.count() or 1, "path"), folder)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items, with alignment scores."""
    return decontamination.find_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document; one in seven is held out of training."""
    docs = _table(spark, base, "documents")
    return katz_model.score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2))


def sampled_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """Two distinct segmentations of every document.  The vocabulary is read from
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return segment_sampling.sample_segmentations(_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first four whitened coordinates of every embedding, one a row."""
    vectors = _table(spark, base, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    explained = F.array(*[F.lit(float(share)) for share in model.explained()[:4]]).cast("array<double>")
    return (whitening.whiten(vectors, model, components=4)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "place").alias("explained"), F.lit(model.identity_error(4)).alias("identity_error")))


def learned_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; one in five is held out of training."""
    docs = _table(spark, base, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    scores = quality_trees.score_quality(docs, _table(spark, base, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
