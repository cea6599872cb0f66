"""From raw documents to packed training sequences.

Each stage takes the session, the rows its predecessor kept and the folder of
tables, and returns the rows it keeps; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import mixing, neardup, packing, quality, toxicity
from starmart.session import materialize

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("quality rules", quality.keep_good),
    ("near duplicates", neardup.keep_one_of_each),
    ("source mix", mixing.take_mix),
    ("packing", packing.pack_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each stage's rows before the next reads them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
