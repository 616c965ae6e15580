"""Categories for vulnerability articles, learned from those that have one.

The words that occur in title, threat and solution are weighed by a complement
naive Bayes model: a word speaks against all categories whose articles lack it. The
model reads the examples once, copes with categories of very different sizes, and a
few wrong labels hardly move its counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_COLUMNS = ("title", "threat", "solution")
FEATURES = 1 << 16
# Added to each of the many word counts, so it has to be small.
SMOOTHING = 0.01


def with_text(articles: DataFrame) -> DataFrame:
    """Add ``words_text``: the words of all texts in lower case, one space apart."""
    whole = F.lower(F.concat_ws(" ", *TEXT_COLUMNS))
    return articles.withColumn("words_text", F.trim(F.regexp_replace(whole, r"[^\p{L}\p{N}]+", " ")))


def predict_missing(articles: DataFrame, key: str = "article_id") -> DataFrame:
    """``key`` and a predicted ``category`` for every article without one.

    All articles with a category are examples. Articles of the same words get the
    same category; one without any words gets the most likely category overall.
    Without examples there is nothing to choose from, and the category is null."""
    texts = with_text(articles)
    unlabelled = F.coalesce(F.trim("category"), F.lit("")) == ""
    examples, asked = texts.where(~unlabelled), texts.where(unlabelled).select(key, "words_text")
    if examples.isEmpty():
        return asked.select(key, F.lit(None).cast("string").alias("category"))
    labels = StringIndexer(inputCol="category", outputCol="label").fit(examples)
    model = Pipeline(stages=[Tokenizer(inputCol="words_text", outputCol="words"),
                             HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True),
                             NaiveBayes(modelType="complement", smoothing=SMOOTHING)]).fit(labels.transform(examples))
    found = IndexToString(inputCol="prediction", outputCol="category", labels=labels.labels).transform(model.transform(asked))
    commonest = F.lit(labels.labels[0])
    return found.select(key, F.when(F.col("words_text") == "", commonest).otherwise(F.col("category")).alias("category"))
