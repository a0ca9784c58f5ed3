"""Prepare a corpus for training: drop poor texts and copies, benchmark passages and personal data, then tokenise.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` in
``folder``. Each stage's rows are written to the shared folder that
``spark.checkpoint.dir`` names and read from there by the next one.
"""

from pyspark.sql import DataFrame, SparkSession

from lyricstar.llm.bpe import tokenize_stage
from lyricstar.llm.common import read_table, store
from lyricstar.llm.decontamination import drop_contaminated
from lyricstar.llm.near_duplicates import keep_one_of_each_group
from lyricstar.llm.personal_data import remove_personal_data
from lyricstar.llm.quality import drop_low_quality

STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("personal data", remove_personal_data),
    ("tokens", tokenize_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, folder))
    return docs
