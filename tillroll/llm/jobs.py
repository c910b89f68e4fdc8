"""The corpus operators over a folder of tables, with production parameters.

Each job takes the session and a folder that holds ``documents``, ``pages``
and ``benchmark`` as Parquet, covers its whole table, and returns one row per
document or page unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    archives,
    contamination,
    divergence,
    fingerprints,
    language,
    licenses,
    lines,
    mixing,
    near_duplicates,
    quality,
    repeats,
    url_trust,
    whitening,
)
from tillroll.llm.frames import send_few_rows
from tillroll.sinks.work import new_work_folder

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return send_few_rows(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document: its size, its source's size and target, and the words taken."""
    plan = mixing.mixing_plan(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages as web archives hold them: written as records, then read back from the files."""
    target = new_work_folder(spark, "archives")
    archives.write_archives(table(spark, folder, "pages"), target)

    def page(name: str):
        return F.regexp_extract(name, "([0-9-]+)", 1).try_cast("bigint")

    return (
        archives.read_archives(spark, target)
        .where("problem IS NULL")
        .select(
            page("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            page("refers_to").alias("refers_to"),
        )
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document, with the score of its surest detection."""
    found = licenses.scan_licenses(table(spark, folder, "documents"))
    labels = F.array_union("phrase_labels", F.transform("detections", lambda d: d["label"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_words").cast("bigint").alias("n_base"),
        F.array_min("phrase_words").alias("first_word"),
        F.array_max("phrase_words").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.when(F.size("phrase_words") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0)))
        .alias("score"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind each document's verdict: the base rules' and the final one."""
    return quality.judge_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents hold."""
    documents = table(spark, folder, "documents")
    index = lines.LineIndex(spark, new_work_folder(spark, "lines"))
    index.add(documents)
    return index.clean(documents.select("doc_id", "text")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by its host's standing."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_trust.judge_urls(table(spark, folder, "pages"), rules)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=3, percent=90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out quarter."""
    documents = table(spark, folder, "documents")
    held_out = language.held_out(F.col("doc_id"))
    network = language.train_network(documents.where(~held_out).select("text", "lang"))
    return language.predict_languages(documents, network).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents and benchmark items they hold, exactly or edited."""
    return contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere too."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits at most."""
    return fingerprints.fingerprint_groups(table(spark, folder, "documents"))


def white_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every sound embedding along the eight leading components, scaled to unit variance.

    ``deviation`` is missing where it is beyond the range of a bigint.
    """
    embeddings = table(spark, folder, "embeddings")
    whitener = whitening.fit_whitener(embeddings)
    shares = F.array(*[F.lit(float(share)) for share in whitener.explained]) if whitener else F.array().cast("array<double>")
    rows = whitening.whiten(embeddings, whitener).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitener.centre.count if whitener else 0).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(whitener.identity_error if whitener else None).cast("double").alias("identity_error"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source lies from the others' and from its language's, and through which words."""
    return divergence.audit_sources(table(spark, folder, "documents"))
