"""The corpus operators applied to the tables of a folder, with the settings
used in production. Texts, ids and bytes are reduced to digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import exact_dedup, filter_audit, hidden_markov, packing, periodic_runs, repeated_lines, repeated_phrases, secret_scan, simhash, token_counts, top_k, toxicity, tree_bpe
from loanlens.llm.common import read, tokenizer_file


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def encoded_and_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = tree_bpe.decode(tree_bpe.encode(read(spark, base_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.token_counts(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the document that stays."""
    return exact_dedup.exact_duplicates(read(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it is in."""
    return simhash.near_duplicates(read(spark, base_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = read(spark, base_dir, "embeddings")
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document, without random-looking strings that are copied widely."""
    found = secret_scan.spans_by_text(secret_scan.scan(read(spark, base_dir, "documents"), "doc_id", "source"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_mixed", "n_live", "n_shared")


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    model = toxicity.fit(docs, labels.where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    return hidden_markov.scores(read(spark, base_dir, "documents"), fold(7) == 2)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without passages that an earlier one has."""
    left = repeated_phrases.remove_repeats(read(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def filter_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove in every order, for each source."""
    return filter_audit.filter_effects(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without lines that three or more have."""
    left = repeated_lines.remove_lines(read(spark, base_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def run_summary(found: DataFrame) -> DataFrame:
    """Of each document's runs: how many, the one repeated most often, and digests
    of all runs and of the text without repetitions."""
    exponent = lambda r: r["length"] / r["period"]
    top = F.array_max(F.transform("runs", lambda r: F.struct(exponent(r).alias("e"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = -F.col("top.s"), F.col("top.length"), -F.col("top.p")
    thousandths = F.expr("1000 * top.length div -top.p").alias("exponent_milli")
    return rows.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"), thousandths, "runs_sha256", "collapsed_sha256")
