"""The training-data jobs over a folder of tables, each a function of (spark, tables_dir).

They read whole tables and whole texts.  Vocabulary files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.llm import block_naming, language_spans, linear_bpe, mixture_packing, page_text, pivot_search, simhash, suffix_dedup, token_files, url_filter, vector_clusters
from relaylens.llm.linear_bpe import default_file
from relaylens.llm.tables import read_table
from relaylens.llm.url_filter import Rule
from relaylens.session import run_folder

#: Addresses that are always or never taken; the longest rule that fits decides.
URL_RULES = [
    Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
]


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents written to binary files and read back: where each document starts, its length and checksum."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    files = token_files.write_token_files(docs, default_file("byte_bpe_50k.json"), 2, run_folder(spark, "token-files"))
    return token_files.read_token_files(files)


def run_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    return page_text.extract_pages(pages, page_text.learn_labeller(pages))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, letter case of A-Z aside."""
    return block_naming.exact_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside a fixed fifth that is held out."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = language_spans.learn_languages(docs.where(~held_out))
    found = language_spans.predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), scores)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector id, among all vectors."""
    vectors = pivot_search.scaled_vectors(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))
    return pivot_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0)


def run_pack_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens that keep the mixture of sources."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "source")
    return mixture_packing.pack_mixture(docs, default_file("byte_bpe_50k.json"))


def run_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded with the rank file and decoded again, as checksums."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return linear_bpe.round_trip(docs, default_file("byte_bpe_50k.tiktoken"))


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is taken, by rule or by the language models."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages", "page_id", "url"), URL_RULES)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most three bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte passages that an earlier one holds."""
    return suffix_dedup.repeated_passages(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def run_vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the 64-dimensional vectors, after three rounds."""
    vectors = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return vector_clusters.cluster_vectors(vector_clusters.whole_vectors(vectors, dimensions=64, scale=64))
