import os

import pytest

from pyspark.sql import functions as F

from wordstats import jobs
from wordstats.plans import incremental


def exact(normalized):
    words = normalized.select("year", "subreddit", F.explode("tokens").alias("word"))
    return {
        (r.subreddit, r.word): (r.n, r.lo, r.hi, r.ys)
        for r in words.groupBy("subreddit", "word").agg(
            F.count("*").alias("n"), F.min("year").alias("lo"), F.max("year").alias("hi"),
            F.countDistinct("year").alias("ys"),
        ).collect()
    }


def table(df):
    return {(r.subreddit, r.word): (r.occurrences, r.first_year, r.last_year, r.years) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_is_idempotent_and_resumes(spark, data_dir, scratch, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.exists(os.path.join(tables, "raw_comments.parquet")):
        pytest.skip(f"no tables in {tables}")
    normalized = jobs.normalized(spark, tables).cache()
    folder = os.path.join(scratch, "merge")
    batches = incremental.stage_batches(normalized, folder)
    years = sorted(r.year for r in normalized.select("year").distinct().collect())
    # Merge the first two years, then "stop".
    for year in years[:2]:
        assert incremental.merge_batch(spark, folder, batches, year)
    assert not incremental.merge_batch(spark, folder, batches, years[0])
    first_two = table(incremental.current_table(spark, folder))
    assert first_two == exact(normalized.where(F.col("year").isin(years[:2])))
    # A rerun of the whole job skips merged years and finishes the rest.
    final = table(incremental.merge_all(spark, normalized, folder))
    assert final == exact(normalized)
    assert table(incremental.merge_all(spark, normalized, folder)) == final
