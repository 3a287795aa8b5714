"""The key filter lets every wanted row pass, and few others."""

from pyspark.sql import functions as F

from landfall.operators import keyfilter
from landfall.operators.keyfilter import may_have_key_of


def test_passes_all_wanted_and_few_other_keys(spark, monkeypatch):
    monkeypatch.setattr(keyfilter, "WORDS", 256)
    stored = spark.range(200_000).select("id", F.concat(F.lit("k"), "id").alias("name"))
    batch = stored.where(F.col("id") % 200 == 7)
    kept = stored.where(may_have_key_of(batch, ["id", "name"]))
    assert kept.join(batch, "id").count() == 1000
    assert kept.count() < 20_000
    assert stored.where(may_have_key_of(batch.limit(0), ["id"])).count() == 0
