import random

from odd_rows import clashing, odd_documents, prose, table
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.session import work_dir


def test_all_stages_over_odd_rows(spark):
    rng = random.Random(11)
    rows = odd_documents() + [(n, prose(rng, 70), "aa", "s1") for n in range(500, 540)]
    folder = work_dir(spark, "corpus")
    clashing(table(spark, rows)).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert used <= 1024
