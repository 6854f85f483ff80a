"""From raw documents to training sequences in five stages.

Each stage takes the documents that the one before kept (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) and returns them in the same form; the last
returns packed sequences. ``run`` applies them to the documents of a folder.
Null and empty texts, repeated rows and empty tables pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.llm import language, lines, packing, personal, simhash
from shopwise.llm.batches import bound_batches
from shopwise.session import ensure_checkpoint_dir, new_run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The documents' columns, with ``n_chars`` as the text has them now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the language found and drops texts in none: null ones and those without letters."""
    bound_batches(spark)
    model = language.train(docs)
    return _documents(language.with_language(docs, model).filter(~F.col("lang").eqNullSafe(language.UNDETERMINED)))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes later copies of line runs of 50 words or more, and documents of which nothing else is left."""
    bound_batches(spark)
    cut = lines.without_repeated_runs(docs, min_words=50)
    return _documents(cut.filter((F.col("lines_removed") == 0) | (F.length("text") > 0)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest doc_id."""
    bound_batches(spark)
    return _documents(simhash.keep_one(docs, shingle_words=3, max_bits=3))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets."""
    bound_batches(spark)
    ensure_checkpoint_dir(spark)
    return _documents(personal.redact(docs, personal.learn(personal.scan(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2048 ids; one row per piece with its ids."""
    bound_batches(spark)
    return packing.pack_documents(docs, packing.read_tokenizer(), length=2048, end_id=1)


STAGES = [
    ("language", identify_language),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``sf_dir``; each result is stored in the shared folder and reread."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
