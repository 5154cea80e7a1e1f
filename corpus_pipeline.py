"""The corpus pipeline: documents to token counts in five stages.

Every stage takes ``(spark, docs, source_dir)`` and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.common import checkpoint_root, read_documents
from orderlake.llm.exact_dedup import drop_copies
from orderlake.llm.language_id import keep_identified
from orderlake.llm.mixture import mix
from orderlake.llm.sentencepiece_bpe import encode_stage
from orderlake.llm.simhash import drop_near_copies
from orderlake.session import new_run_id

STAGES = [
    ("language identification", keep_identified),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("mixing to target weights", mix),
    ("tokenisation", encode_stage),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored in the shared checkpoint folder
    and read again, so that a failure later on costs no earlier stage."""
    docs = read_documents(spark, source_dir)
    folder = f"{checkpoint_root(spark)}/orderlake/corpus-{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
