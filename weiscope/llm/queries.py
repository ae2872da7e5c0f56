"""The operators applied to whole tables of a folder, one function per job.

Each function takes the session and a folder with the tables, and returns one row per
document, piece or match.  Ids and texts are summed up as checksums, which is enough to
compare two runs; the operators themselves return or store the full data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weiscope.llm import line_dedup, packing, quality_model, quality_rules, resharding, token_files, vector_graph, word_pieces
from weiscope.llm.host_trust import Rule, judge_pages
from weiscope.llm.labelled import held_out
from weiscope.llm.near_copies import near_copies
from weiscope.llm.personal_data import KINDS, find_personal_data
from weiscope.llm.source_divergence import divergence
from weiscope.llm.tables import new_shared_path, read_corpus_table
from weiscope.llm.text_stats import COUNTS, text_counts
from weiscope.llm.whitening import whiten
from weiscope.llm.word_ids import tokenizer_file

SEQUENCE_TOKENS = 1024
PACKING_END_ID = 2
FILES_END_ID = 1
SHARDS = 16
NEAREST = 20
MIN_SCORE = 0.7
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
COMPONENTS = 8


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the personal data in every document and list where it is.

    `base_sha256` sums up the spans that the fixed patterns find, as kind:start:end.
    """
    found = find_personal_data(read_corpus_table(spark, sf_dir, "documents"))
    kinds = [k.name for k in KINDS]
    spans = lambda kind: F.transform(kind, lambda m: F.concat_ws(":", F.lit(kind), m["start"], m["end"]))
    base = F.concat(*[spans(k) for k in kinds])
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, spans("term")), ",").alias("spans"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; one row per piece with its place."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    pieces = packing.document_pieces(documents, tokenizer_file("byte_bpe_50k.json"), PACKING_END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and its number of links."""
    return near_copies(read_corpus_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every twentieth vector, by id, the 20 vectors with the largest inner product."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return vector_graph.nearest(vectors.where("vec_id % 20 = 0"), vectors, NEAREST)


def even_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spread documents that lie in one shard per few sources evenly over 16 shards."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    by_source = F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(SHARDS)).cast("int")
    return resharding.reshard(documents, by_source, SHARDS, size).select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def refused_by_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by fixed limits and by rules learned from the labels.

    `rule` is the number of the first learned rule that the document matches.
    """
    documents, labels = (read_corpus_table(spark, sf_dir, t) for t in ("documents", "labels"))
    rules = quality_rules.fit_rules(documents, labels)
    counts = F.col("counts")
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
    return (
        documents.select("doc_id", text_counts(F.col("text")).alias("counts"))
        .select("doc_id", *[counts[c].alias(c) for c in COUNTS], failed.alias("base_failed"), quality_rules.matched_rule(rules, counts).alias("rule"))
        .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with trees learned from the labels; a quarter is held out."""
    documents, labels = (read_corpus_table(spark, sf_dir, t) for t in ("documents", "labels"))
    scores = quality_model.with_score(documents, quality_model.fit_quality(documents, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def lines_kept_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that five or more documents share from all but one of them."""
    documents = line_dedup.drop_shared_lines(read_corpus_table(spark, sf_dir, "documents"))
    return documents.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    path = new_shared_path(spark, "tokens")
    documents = read_corpus_table(spark, sf_dir, "documents")
    token_files.write_token_files(documents, path, tokenizer_file("word_bpe_49k.json"), FILES_END_ID)
    return token_files.token_checksums(spark, path)


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents to sentencepiece ids and decode them again."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = word_pieces.encode_pieces(read_corpus_table(spark, sf_dir, "documents"), model, with_decoded=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page, by URL rules or by what its host is linked to."""
    return judge_pages(read_corpus_table(spark, sf_dir, "pages"), URL_RULES)


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first whitened components of every vector, one row per vector and component.

    Entries count in steps of 1/1024, moved up so that they are positive.
    """
    steps = F.transform("embedding", lambda v: F.floor(1024 * v.cast("double")) + 100_000)
    result = whiten(read_corpus_table(spark, sf_dir, "embeddings"), COMPONENTS, steps)
    explained = F.array(*[F.lit(e) for e in result.explained]).cast("array<double>")
    return result.rows.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(result.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(result.identity_error).alias("identity_error"),
    )


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return divergence(read_corpus_table(spark, sf_dir, "documents"))
