"""Classifying images that were read as very many small files."""

from pyspark.sql import functions as F

from tessera.ml import images


def test_training_runs_in_few_tasks(spark, monkeypatch):
    """Made-up images of four pixels, in a hundred partitions."""
    tasks = []

    def fit(train):
        tasks.append(train.rdd.getNumPartitions())
        return fit_multinomial(train)

    fit_multinomial = images.fit_multinomial
    monkeypatch.setattr(images, "fit_multinomial", fit)
    rows = spark.range(400).repartition(100).select(
        F.col("id").alias("vec_id"), F.concat(F.lit("class"), F.col("id") % 2).alias("image_label"),
        F.when(F.col("id") % 2 == 0, F.unhex(F.lit("00FF00FF"))).otherwise(F.unhex(F.lit("FF00FF00"))).alias("data"))
    predictions, accuracy = images.classify_images(rows)
    assert accuracy == 1 and predictions.where("prediction != image_label").count() == 0
    assert tasks[0] <= spark.sparkContext.defaultParallelism
