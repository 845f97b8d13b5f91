"""Entry points that take ``(spark, data_dir)`` and run each corpus operator over its full input table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.exact_dedup import find_duplicate_groups
from porchlight.llm.fingerprints import compute_fingerprints
from porchlight.llm.html_extraction import extract_articles
from porchlight.llm.language_id import identify_languages, train_identifier
from porchlight.llm.language_model import score_texts, train_model
from porchlight.llm.packing import split_into_pieces, pack_pieces
from porchlight.llm.sentence_pieces import PieceModel, encode_texts
from porchlight.llm.simhash import find_near_duplicate_groups
from porchlight.llm.toxicity import THRESHOLD, score_toxicity, train_scorer
from porchlight.llm.warc import read_archives, resolve_revisits, write_archives
from porchlight.sources.inputs import load_table
from porchlight.sources.workspace import new_temp_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold. Null for rows with a null id, which are also excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and return record metadata."""
    files_df = write_archives(
        load_table(spark, data_dir, "pages"), new_temp_path(spark, "archives")
    )
    records_df = (
        read_archives(files_df)
        .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
        .drop("payload")
    )
    resolved_df = resolve_revisits(records_df, ["payload_bytes", "payload_digest"])
    return resolved_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_articles(load_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a quarter of the labels from training."""
    docs_df = load_table(spark, data_dir, "documents")
    scorer = train_scorer(
        docs_df, load_table(spark, data_dir, "labels").filter(~held_out(4, 2))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs_df, scorer).select(
        "doc_id", held_out(4, 2), "score", predicted, "terms", "evidence"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    docs_df = load_table(spark, data_dir, "documents")
    model = train_model(
        docs_df.filter(~held_out(10, 0)), new_temp_path(spark, "language_model")
    )
    train_tokens = F.lit(model.lexicon.tokens).cast("long").alias("train_tokens")
    scores_df = score_texts(docs_df, model)
    return scores_df.select(
        "doc_id",
        held_out(10, 0),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on 75% of the corpus."""
    docs_df = load_table(spark, data_dir, "documents")
    identifier = train_identifier(docs_df.filter(~held_out(4, 2)))
    return identify_languages(docs_df, identifier).select(
        "doc_id", held_out(4, 2), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_duplicate_groups(load_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group."""
    groups_df = find_near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's weighted-sampling fingerprint."""
    return compute_fingerprints(load_table(spark, data_dir, "documents"))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether decoding restores its text."""
    encoded_df = encode_texts(
        load_table(spark, data_dir, "documents"),
        PieceModel(resolve_tokenizer_path(PIECE_MODEL)),
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").alias("n_pieces"),
        "score",
        "round_trip",
        "ids",
        "alternatives",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each piece."""
    return sequence_layout(load_table(spark, data_dir, "documents"))


def sequence_layout(docs_df: DataFrame) -> DataFrame:
    """Split and pack the given documents, replacing each piece's token ids with a checksum."""
    pieces_df = split_into_pieces(docs_df, resolve_tokenizer_path(WORD_TOKENIZER))
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
