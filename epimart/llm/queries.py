"""Ad hoc queries that run the text operators on a directory of tables: documents, benchmark and pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm import mixing, quality
from epimart.llm.capture_index import merge_index
from epimart.llm.columns import text_or_empty
from epimart.llm.decontamination import find_contamination
from epimart.llm.html_text import bootstrap_extractor, extract_main_text
from epimart.llm.licences import scan_licences
from epimart.llm.repeats import remove_repeats
from epimart.llm.scoring import score_documents
from epimart.llm.sharding import assign_shards, shard_of
from epimart.llm.simhash import find_near_duplicate_groups
from epimart.llm.staging import stage_and_free_shuffle
from epimart.llm.warc import read_archives, write_archives
from epimart.runtime.scratch import create_scratch_folder

SHARDS = 40

# Storage overhead per document, in addition to its text.
_RECORD_OVERHEAD_BYTES = 16


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on about 6/7 of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(read_table(spark, data_dir), learn_from=~is_held_out)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeated passages and a digest of the remaining text."""
    normalised_text = F.trim(F.regexp_replace("text", r"[\t-\r]\s*| \s+", " "))
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if the shard count were increased by one."""
    text_bytes = text_or_empty().cast("binary")
    metadata = read_table(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(stage_and_free_shuffle(metadata), SHARDS).withColumn(
        "grown_shard", shard_of(F.col("doc_id"), SHARDS + 1)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, comma-separated, and the similarity of the best match."""
    return scan_licences(read_table(spark, data_dir)).select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        F.size("matches").alias("n_matches"),
        "similarity",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mixture that meets every target exactly."""
    return mixing.summarize_sampling(
        plan_cyclic_weight_mixture(
            read_table(spark, data_dir), mixing.MixtureConfig(whole_documents=False)
        )
    )


def plan_cyclic_weight_mixture(
    documents: DataFrame, config: mixing.MixtureConfig = mixing.MixtureConfig()
) -> mixing.MixturePlan:
    """Plan a mixture whose weights cycle through 1, 2, 3 in source order."""
    document_sizes = mixing.measure(documents)
    weights = {
        source: index % 3 + 1
        for index, source in enumerate(mixing.collect_source_totals(document_sizes))
    }
    return mixing.plan_mixture(document_sizes, weights, config)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, bootstrap_extractor(pages))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its distances from the language reference and whether it passes."""
    documents = read_table(spark, data_dir)
    assessed = quality.assess_quality(
        documents, quality.build_language_references(documents)
    )
    return assessed.select("doc_id", *quality.RESULT_COLUMNS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a digest of the matched item ids."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to temporary WARC archives, read them back and return the capture index."""
    with create_scratch_folder(spark) as archive_dir:
        write_archives(read_table(spark, data_dir, "pages"), archive_dir.path)
        captures = stage_and_free_shuffle(
            read_archives(spark, archive_dir.path, with_payload=False)
        )
    return merge_index(captures).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
    )
