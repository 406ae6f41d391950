"""The operators applied to a folder of tables: each job takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm import collocations, hamming, licences, minhash, mixture, page_text, passages, quality, sentencepiece_wfst, simhash, spelling, warc
from tardy.llm.staging import shared_folder, staged

#: Texts of at least so many words are the long-form domain, the others the short-form one.
LONG_FORM_WORDS = 400


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_form(text: Column) -> Column:
    """The domain of a text by its form: ``long`` or ``short``."""
    return F.when(mixture.word_count(text) >= LONG_FORM_WORDS, "long").otherwise("short")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training run reads, and in which passes, when forms, languages and sources are
    balanced by smoothed shares within a budget of as many words as there are."""
    docs = _read(spark, data_dir, "documents").withColumn("domain", text_form(F.col("text")))
    return mixture.mixed(docs).select("doc_id", "epoch", "domain", "lang", "source", "n_chars")


def tokenizer_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenize_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the document back."""
    model = sentencepiece_wfst.read_model(model_path or tokenizer_path())
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    tokens = sentencepiece_wfst.encoded(docs, model, restored_col="restored")
    return tokens.select("doc_id", "ids", F.size("ids").alias("n_tokens"), "restored")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum, that no model learns from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """The quality model of a folder's labelled documents, without the held-out ones."""
    labels = _read(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality.fit(_read(spark, data_dir, "documents"), labels)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, with the decision to keep (1) or reject (0) it."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    scores = quality.scored(docs, quality_model(spark, data_dir), score_col="score")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality.REJECT_BELOW).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(_read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document recurs elsewhere, and a digest of the words that stay."""
    docs = passages.remove_repeats(_read(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives without repeated payloads, and lists what the archives hold."""
    path = f"{shared_folder(spark)}/archives/{uuid.uuid4().hex}"
    warc.write_archives(_read(spark, data_dir, "pages"), path)
    records = warc.resolved(warc.read_archives(spark, path))
    return records.select(F.col("capture_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("original").cast("long").alias("refers_to"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.with_main_text(_read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    found = licences.with_licences(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", F.col("n_stated").alias("n_base"), "first_word", "last_word",
                        F.col("stated_labels").alias("base_labels"), "labels", F.col("licence_score").alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, its ten nearest among all by the signs of their dimensions."""
    codes = staged(hamming.sign_codes(_read(spark, data_dir, "embeddings"), "vec_id", "embedding"))
    return hamming.top_k(codes, codes.where("id % 50 = 0"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest id among the documents similar to it."""
    return minhash.near_duplicates(_read(spark, data_dir, "documents"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language, with their counts and an example document."""
    return collocations.collocations(_read(spark, data_dir, "documents"))


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every common word with its likely right spelling. One occurrence in 97 loses a letter first, by a checksum of
    document and word, so that there are slips to find whose right spelling is known."""
    slips = spelling.word_counts(_read(spark, data_dir, "documents"), slip_every=97)
    return spelling.variants(slips.where("n >= 3"))
