"""Corpus preparation: from raw documents to token ids, in five stages.

Each stage takes the documents that the one before kept, is written as Parquet
and read again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.byte_pairs import encode_documents, multilingual_ranks
from stresslens.llm.mixing import mix_sources, word_count
from stresslens.llm.personal_data import learn_span_field, mask_column
from stresslens.llm.quality import KEEP_FROM, corpus_grade_model, grade_column
from stresslens.llm.shingle_join import jaccard_components
from stresslens.llm.storage import stored


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality grades take for junk; texts without a word are junk."""
    model = corpus_grade_model(spark, data_dir)
    return docs.where(grade_column("text", model, spark)["reach"][0] >= KEEP_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares its five-word shingles.

    Repeated rows of one id count as one document; rows without an id stay.
    """
    groups = jaccard_components(docs, "doc_id", "text", length=5, percent=80)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    return left.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).union(left.where("doc_id IS NULL"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", mask_column("text", learn_span_field(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by source weight, some more than once, shuffled within output shards."""
    sized = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count("text").alias("size"))
    dealt = mix_sources(sized, "source", "size", "doc_id").select("row", F.posexplode("shards").alias("turn", "shard"))
    order = F.xxhash64("shard", "turn", "row.doc_id")
    return dealt.repartition("shard", F.pmod(order, F.lit(64))).sortWithinPartitions("shard", order).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return encode_documents(docs, multilingual_ranks())


STAGES = [
    ("quality", keep_prose),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
