"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; `run` stores every result
and reads it again before the next stage.  All stages but the last return the columns of
the documents they get.  Every row is a document of its own, also when its id is null or
found in other rows; of rows with equal texts, one is left after the stage that removes
near copies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weiscope.llm.line_dedup import drop_shared_lines
from weiscope.llm.near_copies import near_copies
from weiscope.llm.packing import document_pieces, pack
from weiscope.llm.personal_data import mask_personal_data
from weiscope.llm.quality_model import fit_quality, with_score
from weiscope.llm.queries import MIN_SCORE, PACKING_END_ID, SEQUENCE_TOKENS
from weiscope.llm.tables import read_corpus_table, stored
from weiscope.llm.word_ids import tokenizer_file


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of `docs`, with the number of characters of the new texts."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score low; the trees learn from the labelled ones.

    All documents stay if the labels are missing, too few or all the same, because the trees
    then give every document the same score.
    """
    model = fit_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    if model.is_constant():
        return docs
    return with_score(docs, model, "_quality").where(F.col("_quality") >= MIN_SCORE).select(docs.columns)


def keep_shared_lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them."""
    return _like(docs, drop_shared_lines(docs, with_counts=False))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the largest id.

    Shared lines, too, stay in the document with the largest id, so near copies that share a
    line leave it in the one that is kept.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_copies(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    order = F.struct("doc_id", F.xxhash64("text").alias("text"), "_row")
    last = rows.select("_row", order.alias("_last")).join(groups, "_row").groupBy("class_id").agg(F.max("_last").alias("_last"))
    return rows.join(last.select("_last._row"), "_row", "left_semi").select(docs.columns)


def mask_private_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that disclose it."""
    return _like(docs, mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into token sequences; one row per piece with its place."""
    return pack(document_pieces(docs, tokenizer_file("byte_bpe_50k.json"), PACKING_END_ID, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", keep_shared_lines_once),
    ("near copies", keep_one_of_near_copies),
    ("personal data", mask_private_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
