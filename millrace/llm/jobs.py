"""The training-data operators applied to whole tables with production settings.

Each job is a function ``(spark, tables_dir) -> DataFrame`` over the tables
``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.context import table, work_folder
from millrace.llm import (
    clustering,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_text,
    repeated_words,
    sharding,
    source_divergence,
    token_output,
    toxicity,
    url_reputation,
    vector_search,
)
from millrace.llm.frames import stored
from millrace.llm.token_ids import read_tokenizer
from millrace.llm.url_reputation import Rule

# A shard's limit in bytes of text: what a data loader shuffles in memory at once.
SHARD_BYTES = 8 << 20

# Words of successive sources are mixed 1 : 2 : 3, with three copies at most.
SOURCE_WEIGHTS = (1, 2, 3)
MOST_COPIES = 3

# Length of a training sequence in token ids.
SEQUENCE_IDS = 4096

URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

# Suffixes of several parts under which unrelated owners register their sites.
PUBLIC_SUFFIXES = tuple(
    f"{second}.{top}"
    for top, seconds in {
        "ar": "com edu gob gov net org", "at": "ac co gv or", "au": "asn com edu gov id net org",
        "br": "art blog com edu eco gov ind net org", "cn": "ac com edu gov net org", "co": "com edu gov net org",
        "eg": "com edu gov net org", "es": "com edu gob nom org", "fr": "asso com gouv nom", "hk": "com edu gov idv net org",
        "hu": "co info org", "id": "ac co go my or sch web", "il": "ac co gov muni net org",
        "in": "ac co edu firm gen gov ind net nic org res", "it": "edu gov", "jp": "ac ad co ed go gr lg ne or",
        "ke": "ac co go ne or", "kr": "ac co go ne or pe re", "mx": "com edu gob net org", "my": "com edu gov name net org",
        "ng": "com edu gov net org", "nz": "ac co geek gen govt iwi maori net org school", "pe": "com edu gob net nom org",
        "ph": "com edu gov net org", "pk": "com edu gov net org", "pl": "com edu gov info net org waw",
        "pt": "com edu gov org", "ro": "com info org", "ru": "com msk net org pp spb", "sa": "com edu gov net org",
        "sg": "com edu gov net org", "th": "ac co go in net or", "tr": "bel com edu gen gov k12 net org web",
        "tw": "com edu gov idv net org", "ua": "com edu gov in kiev net org", "uk": "ac co gov ltd me net nhs org plc police sch",
        "ve": "co com edu gob net org", "vn": "com edu gov net org", "za": "ac co gov net nom org web",
        "com": "blogspot herokuapp", "io": "github gitlab", "app": "netlify vercel web", "dev": "pages workers",
    }.items()
    for second in seconds.split()
)


def tokenizer_path() -> str:
    """The tokenizer of the training corpus, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document: ``doc_id``, ``n_bytes`` and ``shard``."""
    sizes = table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return sharding.assign_shards(sizes, ["doc_id"], "n_bytes", SHARD_BYTES)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every document that bring its source to the source's target words."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MOST_COPIES)


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source differs from the others of its language, and in which terms."""
    return source_divergence.audit_sources(table(spark, tables_dir, "documents"), fewest=10, top=10)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL. A page is bad where the label row of its id
    says so: low quality or toxic."""
    labels = table(spark, tables_dir, "labels")
    outcomes = labels.select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad")
    )
    pages = table(spark, tables_dir, "pages")
    return url_reputation.judge_urls(pages, outcomes, URL_RULES, public_suffixes=PUBLIC_SUFFIXES)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document: 3-word shingles, 3 bits apart at most."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), words=3, k=3)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without its repeated 200-byte strings, as a digest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeated_text.remove_repeats(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without 20-word sequences that occurred earlier, as a digest."""
    cut = repeated_words.remove_repeated_words(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 ids, each ended by id 1."""
    return packing.pack_documents(
        table(spark, tables_dir, "documents"), read_tokenizer(tokenizer_path()), end_id=1, capacity=SEQUENCE_IDS
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality.judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a machine that never saw the held-out fifth."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    machine = toxicity.train(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score_texts(docs.select("doc_id", "text"), machine).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to compressed token files, and what the files hold."""
    folder = work_folder(spark, "token-files")
    docs = table(spark, tables_dir, "documents")
    token_output.write_tokens(docs, read_tokenizer(tokenizer_path()), end_id=2, folder=folder)
    return token_output.read_tokens(spark, folder)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every 64-dimensional vector after five rounds around 40 centroids,
    with its squared distance, the summed distances of its cluster and of all
    clusters (at most the greatest BIGINT), and a digest of its centroid."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found = clustering.cluster_vectors(vectors, clusters=40, rounds=5, length=64, scale=256, seed="2")
    members = stored(found.members, "cluster-members")
    sums = members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()
    total, most = sum(int(s) for _, s in sums), 2**63 - 1
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    rows = [(c, min(int(s), most), min(total, most), digests[c]) for c, s in sums]
    fields = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return members.join(F.broadcast(spark.createDataFrame(rows, fields)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
