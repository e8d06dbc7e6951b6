"""Results do not depend on how the data is partitioned."""

import pytest

from verdictlab import jobs


@pytest.mark.parametrize("name", ["harvest_progress", "extract_posts", "cv_folds", "top_words_by_label"])
def test_same_answer_under_other_partitionings(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    baseline = sorted(map(tuple, getattr(jobs, name)(spark, data_dir).collect()))
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            again = sorted(map(tuple, getattr(jobs, name)(spark, data_dir).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.enabled")
        assert again == baseline
