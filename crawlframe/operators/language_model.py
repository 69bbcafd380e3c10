"""A language detector trained on labelled pages, for languages that have no list of function words."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from crawlframe import schemas
from crawlframe.functions.text import UNDETERMINED
from crawlframe.runtime import (
    collect_bounded,
    coalesce_for_aggregation,
    create_local_df,
    repartition_to_cores,
)
from crawlframe.sources.datasets import read_dataset, write_dataset

# The model is a dense languages-by-buckets matrix that every task holds in memory.
MAX_LANGUAGES = 500
BUCKETS = 1 << 15

# Matches subwords of up to three letters, and single Thai, kana, Han and Hangul characters.
_PIECE = r"[฀-๿぀-鿿가-힯]|\p{L}{1,3}"

# Smoothing adds a tenth of a page's weight in total, so it doesn't dominate languages with few pages.
_SMOOTHING = 0.1 / BUCKETS

_LANGUAGES = schemas.struct(lang=schemas.STRING)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes classifier over hashed subwords. ``bayes`` is None if there are fewer than two languages."""

    languages: list[str]
    bayes: NaiveBayesModel | None

    def predict(self, pages: DataFrame) -> DataFrame:
        """Add ``predicted_lang``, which depends only on ``text``."""
        if self.bayes is None:
            return pages.withColumn(
                "predicted_lang",
                lit(self.languages[0] if self.languages else UNDETERMINED),
            )
        language = lit(self.languages)[col("_prediction").cast("int")]
        return self.bayes.transform(_with_piece_counts(pages)).select(
            *pages.columns, language.alias("predicted_lang")
        )

    def relabel(self, pages: DataFrame) -> DataFrame:
        """Replace the ``lang`` of curated pages with the prediction, keeping the old value as ``previous_lang``.

        Prediction uses the main text if it contains a letter, and falls back to the title. A page with no letter in
        either is undetermined, and a page without a body keeps its null ``lang``.
        """
        input_text = when(_has_letter("text"), col("text")).otherwise(col("title"))
        predictions = self.predict(
            pages.withColumn("_text", col("text")).withColumn("text", input_text)
        )
        lang = when(_has_letter("text"), col("predicted_lang")).otherwise(UNDETERMINED)
        old_lang = col("lang")
        updates = {
            "previous_lang": old_lang,
            "lang": when(old_lang.isNotNull(), lang),
            "text": col("_text"),
        }
        return predictions.withColumns(updates).select(*pages.columns, "previous_lang")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        if self.bayes:
            self.bayes.write().overwrite().save(f"{path}/bayes")
        write_dataset(
            create_local_df(spark, zip(self.languages), _LANGUAGES), f"{path}/languages"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from ``path``."""
        languages = _collect_languages(
            read_dataset(spark, f"{path}/languages", _LANGUAGES)
        )
        return cls(
            languages,
            NaiveBayesModel.load(f"{path}/bayes") if len(languages) > 1 else None,
        )


def filter_labelled_pages(pages: DataFrame) -> DataFrame:
    """Return the pages with a determined ``lang`` and at least one letter in ``text``."""
    return pages.filter((col("lang") != UNDETERMINED) & _has_letter("text"))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train on ``text`` and ``lang`` in one aggregation pass, with partial sums per language before the shuffle.

    Pages are weighted equally, so one long mislabelled page can't dominate a language with few pages.
    """
    languages = _collect_languages(labelled)
    if len(languages) < 2:
        return LanguageModel(languages, None)
    normalized = Normalizer(p=1.0, inputCol="_counts", outputCol="_shares").transform(
        _with_piece_counts(labelled)
    )
    examples = normalized.withColumn(
        "_label", (array_position(lit(languages), col("lang")) - 1).cast("double")
    )
    estimator = NaiveBayes(
        featuresCol="_shares",
        labelCol="_label",
        predictionCol="_prediction",
        smoothing=_SMOOTHING,
    )
    return LanguageModel(
        languages,
        estimator.fit(coalesce_for_aggregation(examples)).setFeaturesCol("_counts"),
    )


def _has_letter(column: str) -> Column:
    return col(column).rlike(r"\p{L}")


def _collect_languages(df: DataFrame) -> list[str]:
    return sorted(
        row.lang
        for row in collect_bounded(
            df.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
    )


def _with_piece_counts(pages: DataFrame) -> DataFrame:
    subwords = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_PIECE), 0)
    hashing_tf = HashingTF(inputCol="_pieces", outputCol="_counts", numFeatures=BUCKETS)
    return hashing_tf.transform(
        repartition_to_cores(pages).withColumn("_pieces", subwords)
    )
