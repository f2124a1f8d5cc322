"""Prepare a training corpus: filter, deduplicate, mix and pack documents.

``run`` applies the stages in turn. Each takes all documents that the one before
it kept, and its result is written to the shared work folder before the next
one starts, so an interrupted run loses one stage at most. All but the last
return the columns of the table ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.context import table
from millrace.llm import jobs, mixing, near_duplicates, packing, repeated_text, toxicity
from millrace.llm.frames import stored
from millrace.llm.token_ids import read_tokenizer

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# The columns that stages read or replace; all others pass through untouched.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def passes_columns(stage: Stage) -> Stage:
    """Give other columns neutral names during a stage, so that none clashes with
    a column that the stage adds for itself."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        done = stage(spark, docs.withColumnsRenamed(others), sf_dir)
        return done.withColumnsRenamed({new: c for c, new in others.items()})

    return run


@passes_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labels = table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    machine = toxicity.train(docs, labels)
    return toxicity.score_texts(docs, machine).where("score < 0.5").select(*docs.columns)


@passes_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return near_duplicates.keep_first_of_groups(docs, words=3, k=3)


@passes_columns
def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    cut = repeated_text.remove_repeats(docs, as_text=True)
    changed = {"text": F.when(F.col("text").isNotNull(), F.col("kept")), "n_chars": F.length("kept")}
    return cut.select(*(
        changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(c) for c in docs.columns
    ))


@passes_columns
def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target words."""
    mix = stored(mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS, jobs.MOST_COPIES), "mix")
    return mixing.repeat_documents(docs, mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token pieces placed in training sequences."""
    tokenizer = read_tokenizer(jobs.tokenizer_path())
    return packing.pack_documents(docs, tokenizer, end_id=1, capacity=jobs.SEQUENCE_IDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed pieces of the whole corpus in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
