"""Turns a table of documents into token ids for training, in five steps.

`STAGES` lists the steps in order. Each takes the session, the documents that the step
before kept and the folder of the input tables, and returns a table; all but the last
return the columns of the documents. `run` writes every step's result as Parquet under the
session's checkpoint folder and reads it again for the next one, so a lost executor never
costs more than one step.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.language import UNDETERMINED, identify, learn_languages
from tally.llm.mixing import mixed_documents
from tally.llm.ngram_join import similar_groups
from tally.llm.pii import mark_personal_data
from tally.llm.prefix_bpe import encode_texts
from tally.session import scratch_folder, stored
from tally.sources.tables import read_table

#: Documents that share less than this with every language's n-grams are rejected.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    filters = learn_languages(docs)
    found = identify(docs, filters)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words: the first one of
    the table. Rows are told apart by a number of their own, so different texts that share an
    id, or have none, all stay."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = similar_groups(numbered.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return numbered.join(others, "_row", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    marked = mark_personal_data(docs)
    return marked.withColumns(
        {"text": F.col("redacted"), "n_chars": F.length("redacted").cast(docs.schema["n_chars"].dataType)}
    ).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixed_documents(docs)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, as little-endian 32-bit numbers, in place of its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks)
    return encoded.select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("personal data", redact_personal_data),
    ("mix", mix_to_weights),
    ("tokens", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token table of all documents in a folder."""
    out = scratch_folder(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
