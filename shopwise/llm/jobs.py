"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.llm import (
    byte_pairs, language, lines, packing, page_text, personal, phrases, pieces, quality, simhash, spelling, vectors,
    whitening,
)
from shopwise.session import ensure_checkpoint_dir
from shopwise.sources.tables import table_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints at most three bits apart."""
    return simhash.near_duplicate_groups(_read(spark, folder, "documents"), shingle_words=3, max_bits=3)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    encoded = pieces.encode_documents(_read(spark, folder, "documents"), pieces.read_model())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 ids, with a checksum of each piece's ids."""
    packed = packing.pack_documents(_read(spark, folder, "documents"), packing.read_tokenizer(),
                                    length=2048, end_id=1)
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four of five documents."""
    docs = _read(spark, folder, "documents")
    model = language.train(docs.filter(_fold(5) != 0))
    return (language.identify(docs, model)
            .select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of three of four documents."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    model = quality.train(docs, labels.filter(_fold(4) != 2))
    return (quality.score(docs, model)
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    ensure_checkpoint_dir(spark)
    scanned = personal.scan(_read(spark, folder, "documents")).checkpoint()
    spans = personal.accepted_spans(scanned, personal.learn(scanned))
    clear = F.filter("spans", lambda s: s["clear"])
    kinds = F.array(*map(F.lit, personal.KINDS))

    def listed(found: Column) -> Column:
        return F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: int) -> Column:
        return F.size(F.filter(clear, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{personal.KINDS[kind]}")

    counts = map(count, range(len(personal.KINDS)))
    return spans.select("doc_id", *counts, F.sha2(listed(clear), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def page_text_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return (page_text.extract(_read(spark, folder, "pages"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors found nearest to every twentieth vector."""
    every = _read(spark, folder, "embeddings")
    return vectors.nearest(every, every.filter("vec_id % 20 = 0"), k=20)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of line runs of 50 words or more."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return lines.without_repeated_runs(docs, min_words=50).select("doc_id", "lines_removed", "text")


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited copy's and the next document's."""
    return phrases.compare_with_edits(_read(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The preferred spelling of every word of five letters or more that occurs three times or more.

    One word of a document in 97 loses a letter first, so that the words hold known misspellings.
    """
    words = spelling.count_words(_read(spark, folder, "documents"), noise=97)
    return spelling.variant_groups(words.filter((F.length("word") >= 5) & (F.col("n") >= 3)))


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that they decode to."""
    encoded = byte_pairs.encode_documents(_read(spark, folder, "documents"), byte_pairs.read_ranks())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on up to 32 principal components, scaled to unit variance; one row per vector and component."""
    every = _read(spark, folder, "embeddings")
    model = whitening.fit(every, most=32, scale=64)
    whitened = whitening.whiten(every, model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    error = whitening.identity_error(whitened)
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error")))
