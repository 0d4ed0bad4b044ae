"""Jobs that run each corpus operator with default settings, given a Spark session and an input directory.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from mergecast.llm import language, mixing, packing, quality, token_files, toxicity
from mergecast.llm.corpus import read_repartitioned, read_table
from mergecast.llm.embedding_dedup import find_embedding_duplicates
from mergecast.llm.exact_dedup import find_exact_duplicates
from mergecast.llm.html_text import extract_main_text
from mergecast.llm.simhash import find_simhash_duplicates
from mergecast.llm.tokenization import TokenizerConfig

TOKENIZER_FILE = "word_bpe_49k.json"


def get_word_tokenizer_config(
    end_id: int, tokenizer_dir: str | None = None
) -> TokenizerConfig:
    """Return the config for the subword tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return TokenizerConfig(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        end_id,
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language ID training for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum instead of token ids."""
    chunks_df = packing.chunk_documents(
        docs, get_word_tokenizer_config(0, tokenizer_dir)
    )
    return packing.pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def embedding_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95, and keep the first of each cluster."""
    return find_embedding_duplicates(read_table(spark, input_dir, "embeddings"))


def simhash_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints (three-word shingles) are connected by Hamming distance <= 2."""
    return find_simhash_duplicates(read_repartitioned(spark, input_dir, "documents"))


def toxicity_severity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on the labelled documents, then score every document's expected toxicity severity from 0 to 3."""
    model = toxicity.fit_toxicity_model(
        *(read_table(spark, input_dir, name) for name in ("documents", "labels"))
    )
    return toxicity.grade_toxicity(
        read_repartitioned(spark, input_dir, "documents"), model
    )


def token_id_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    docs = read_table(spark, input_dir, "documents")
    token_dir = token_files.write_token_files(
        docs, get_word_tokenizer_config(1, tokenizer_dir), output_dir
    )
    return (
        token_files.read_token_files(spark, token_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, then predict the language of every document."""
    model = language.fit_language_model(
        read_table(spark, input_dir, "documents").filter(~held_out())
    )
    predictions_df = language.identify_languages(
        read_repartitioned(spark, input_dir, "documents"), model
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def best_fit_packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into 2048-token sequences, aiming for as few as possible. Returns one row per chunk."""
    return build_packing_layout(
        read_repartitioned(spark, input_dir, "documents"), tokenizer_dir
    )


def source_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a sampling schedule as long as the corpus, weighting each source by the square root of its size."""
    docs = read_table(spark, input_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.compute_temperature_weights(docs), n_slots=docs.count()
    )


def html_extraction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_repartitioned(spark, input_dir, "pages"))


def exact_dedup(
    spark: SparkSession, input_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Group documents that are identical apart from whitespace, and keep the longest of each group."""
    return find_exact_duplicates(read_table(spark, input_dir, "documents"), index_dir)


def quality_rating(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the quality of every document from its text and origin.

    The documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    model = quality.fit_quality_model(
        *(read_table(spark, input_dir, name) for name in ("documents", "labels"))
    )
    docs = read_repartitioned(spark, input_dir, "documents")
    return quality.rate_quality(docs, model, host=col("source"), path=col("lang"))
