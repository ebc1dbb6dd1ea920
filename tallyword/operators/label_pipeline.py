"""A Spark ML text classification pipeline for small label sets, using feature hashing and naive Bayes.

Model size is independent of the data volume, so the model is shipped to executors and prediction needs no shuffle. It
is saved as a standard PipelineModel that maps `text` to `predicted_label`, which any Spark application can load.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    desc,
    lit,
    struct,
    when,
)

from tallyword.functions.columns import nested_literal
from tallyword.functions.text import WORD
from tallyword.operators.partitioning import cached, run_concurrently, spread
from tallyword.operators.sampling import deduplicate_examples, assign_train_eval_split

# The model stores one weight per label and feature, so these limits cap its size at 128 MB.
MAX_LABELS, FEATURES = 256, 1 << 16

_SMOOTHINGS = (1.0, 0.3, 0.05)
_VALIDATION_SEED = 1


@dataclass(frozen=True)
class LabelPipeline:
    """A pipeline saved at `path`, with its `labels` (most frequent first) and `validation` accuracy per smoothing."""

    spark: SparkSession
    path: str
    labels: Sequence[str]
    validation: dict[str, float]

    @classmethod
    def train(
        cls, examples: DataFrame, text_col: str, label_col: str, path: str
    ) -> "LabelPipeline":
        """Tune the smoothing parameter on a 20% validation split, refit on all labelled examples, and save to `path`.

        Raises ValueError if there are more than MAX_LABELS labels; use TextClassifier in that case.
        """
        spark = examples.sparkSession
        examples = examples.dropna(subset=[text_col, label_col])
        label_counts = (
            examples.groupBy(label_col)
            .count()
            .orderBy(desc("count"), label_col)
            .limit(MAX_LABELS + 1)
        )
        labels = [name for name, _ in label_counts.collect()]
        if len(labels) > MAX_LABELS:
            raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
        if not labels:
            return cls(spark, path, labels, {})

        label_index = (
            array_position(nested_literal(labels, "array<string>"), col("label")) - 1.0
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(labels)}}
        train_df = (
            deduplicate_examples(examples, text_col, label_col)
            .withColumn("label", label_index)
            .withMetadata("label", label_metadata)
        )
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True
        )
        feature_stages = [
            RegexTokenizer(
                inputCol="text", outputCol="words", pattern=WORD, gaps=False
            ),
            hashing_tf,
        ]
        with cached(
            PipelineModel(feature_stages).transform(spread(train_df)).drop("words")
        ) as hashed:
            scores = run_concurrently(
                spark,
                [partial(_validation_accuracy, hashed, value) for value in _SMOOTHINGS],
            )
            label_decoder = IndexToString(
                inputCol="prediction", outputCol="predicted_label", labels=labels
            )
            model = Pipeline(
                stages=[
                    _build_naive_bayes(_SMOOTHINGS[scores.index(max(scores))]),
                    label_decoder,
                ]
            ).fit(hashed)
        PipelineModel([*feature_stages, *model.stages]).write().session(spark).save(
            path
        )
        return cls(spark, path, labels, dict(zip(map(str, _SMOOTHINGS), scores)))

    @property
    def most_common(self) -> Column:
        """The most frequent label in the training data."""
        return lit(self.labels[0] if self.labels else None).cast("string")

    def predict(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add the predicted label for each text, or null if the text is null or the training set was empty."""
        if not self.labels:
            return df.withColumn(output_col, self.most_common)
        model_input = df.select(
            struct("*").alias("row"), coalesce(text_col, lit("")).alias("text")
        )
        prediction = when(col("row")[text_col].isNotNull(), col("predicted_label"))
        return self._model.transform(model_input).select(
            "row.*", prediction.alias(output_col)
        )

    @cached_property
    def _model(self) -> PipelineModel:
        return PipelineModel.read().session(self.spark).load(self.path)


def _build_naive_bayes(smoothing: float) -> NaiveBayes:
    return NaiveBayes(
        smoothing=smoothing, weightCol="weight", rawPredictionCol="", probabilityCol=""
    )


def _validation_accuracy(hashed: DataFrame, smoothing: float) -> float:
    is_train = assign_train_eval_split(["text"], seed=_VALIDATION_SEED) == "train"
    if hashed.filter(is_train).isEmpty():
        return 0.0
    predictions = (
        _build_naive_bayes(smoothing)
        .fit(hashed.filter(is_train))
        .transform(hashed.filter(~is_train))
    )
    return (
        predictions.agg(avg((col("prediction") == col("label")).cast("int"))).first()[0]
        or 0.0
    )
