"""Named jobs on a folder of corpus tables; each takes ``(spark, folder)``."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrocast.llm import (centroids, contamination, importance, language, licenses, near_duplicates, packing, page_text,
                           quality_model, quality_rules, repeated_lines, sequence_model, vector_search)
from hydrocast.llm.vectors import whole_vectors
from hydrocast.llm.words import fold


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    s = F.col("stats")
    return quality_rules.judge(table(spark, folder, "documents"), table(spark, folder, "labels")).select(
        "doc_id", s["n_words"].alias("n_words"), s["word_chars"].alias("word_chars"), s["n_symbols"].alias("n_symbols"),
        s["n_dup_lines"].alias("n_dup_lines"), s["n_repeat_words"].alias("n_repeat_words"),
        F.col("failed").alias("base_failed"), "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document and whether they contaminate it."""
    found = contamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"), offsets=False)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.contaminated(found).alias("contaminated"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Best licence notice of every document."""
    return licenses.license_summary(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the held-out third."""
    docs, held_out = table(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    model = quality_model.learn(docs.where(~held_out), table(spark, folder, "labels"))
    return quality_model.rate(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                                  (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without the held-out fifth."""
    docs, held_out = table(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    model = language.learn(language.training_rows(docs, held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text by the latent-state model and by word
    frequency, both learned without the held-out seventh."""
    docs, held_out = table(spark, folder, "documents"), fold(F.col("doc_id"), 7) == 2
    known = docs.where(~held_out)
    counts = sequence_model.count_words(known)
    return sequence_model.score(docs, sequence_model.train(known, counts), counts).withColumn("held_out", held_out)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack(table(spark, folder, "documents"), path, with_ids=False)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under 90 % similarity of three-word runs."""
    return near_duplicates.groups(table(spark, folder, "documents"), width=3, percent=90).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"))


def distinct_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without passages that an earlier one has."""
    cut = repeated_lines.without_later_copies(table(spark, folder, "documents"))
    return cut.select(F.col("row.doc_id").alias("doc_id"), F.col("removed").alias("n_removed_lines"), "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most similar to every fiftieth vector."""
    vectors = whole_vectors(table(spark, folder, "embeddings"), 256)
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster with the spread of the cluster and of all."""
    vectors = whole_vectors(table(spark, folder, "embeddings").where(F.size("embedding") == 64), 64)
    members, final = centroids.cluster(vectors, k=16, rounds=3)
    hashes = spark.createDataFrame([(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(final.tolist())],
                                   "cluster int, centroid_sha256 string")
    spread = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    spread = spread.join(hashes, "cluster").withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return members.join(F.broadcast(spread), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def target_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by likeness to the benchmark, and the tenth drawn."""
    drawn = importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
