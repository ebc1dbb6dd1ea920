"""Train a lightweight text classifier on the rows of a table that were labeled by humans or an LLM."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    log1p,
    when,
)

from tallyword.functions.draws import DEFAULT_SEED
from tallyword.functions.numbers import safe_divide
from tallyword.functions.text import has_letter
from tallyword.operators.cue_scores import BIAS_CUE, extract_cues, with_best_label
from tallyword.operators.joins import join_lookup
from tallyword.operators.label_pipeline import LabelPipeline
from tallyword.operators.partitioning import spread
from tallyword.operators.sampling import (
    deduplicate_examples,
    store_split,
    assign_train_eval_split,
)
from tallyword.sources.model_store import ModelStore
from tallyword.sources.workspace import materialize

# Feature selection: keep a cue if its chi-squared statistic exceeds this multiple of the value expected by chance.
_MIN_EVIDENCE = 3
# Additive smoothing: the pseudocount for each cue, distributed across labels in proportion to their priors.
_PRIOR_PSEUDOCOUNT = 3
_WEIGHT_SCHEMA = (
    "cue string, label string, weight bigint, prior bigint, precedence bigint"
)


@dataclass(frozen=True)
class TextClassifier:
    """Naive Bayes over cues: discriminative unigram and bigram features (Yang and Pedersen, 1997).

    The table at `path` has one row per observed (cue, label) pair, holding the log-likelihood ratio against a label
    never observed with that cue. Prediction joins texts to this table, so both can be arbitrarily large.
    """

    spark: SparkSession
    path: str

    @classmethod
    def train(
        cls, examples: DataFrame, text_col: str, label_col: str, path: str
    ) -> "TextClassifier":
        """Train on labeled rows and write the weights to `path`."""
        deduplicated = spread(deduplicate_examples(examples, text_col, label_col))
        occurrences = deduplicated.withColumn(
            "cue", explode(array_append(extract_cues("text"), BIAS_CUE))
        )
        counts = occurrences.groupBy("cue", "label").agg(F.sum("weight").alias("seen"))
        _compute_cue_weights(materialize(counts, "cue-counts")).write.parquet(path)
        return cls(examples.sparkSession, path)

    @property
    def most_common(self) -> Column:
        """The most frequent label in the training data."""
        return self.weights.filter(col("cue") == BIAS_CUE).select("label").scalar()

    @property
    def weights(self) -> DataFrame:
        """The model weights, in the schema expected by `with_best_label`."""
        return self.spark.read.schema(_WEIGHT_SCHEMA).parquet(self.path)

    def predict(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add the most likely label for each text, or null if the training set was empty."""
        return with_best_label(df, col(text_col), self.weights, output_col)


def train_and_predict_labels(
    df: DataFrame,
    text_col: str,
    label_col: str,
    output_col: str,
    model_name: str,
    folder: str,
    seed: int = DEFAULT_SEED,
    kind: type[TextClassifier | LabelPipeline] = TextClassifier,
) -> DataFrame:
    """Train on 80% of the labeled rows, evaluate on the rest, and predict for every row whose text contains a letter.

    Adds `split` (train, eval or unlabeled) and `output_col`. Identical texts share a train/eval split. Writes the
    `train` and `eval` tables and the `models` store under `folder`, and reloads the model from that store to predict.
    The store records the model's accuracy alongside a majority-class baseline.
    """
    spark = df.sparkSession
    split = when(col(label_col).isNull(), "unlabeled").otherwise(
        assign_train_eval_split([text_col], seed=seed)
    )
    df = df.filter(has_letter(text_col)).withColumn("split", split)
    train_df, _ = store_split(df, folder)
    store = ModelStore(spark, f"{folder}/models")
    model = kind.train(train_df, text_col, label_col, store.new_path())
    store.save(
        model_name,
        {field: value for field, value in vars(model).items() if field != "spark"},
    )
    classifier = kind(spark, **store.details(model_name))
    predictions = classifier.predict(df, text_col, output_col)

    correct_flags = [
        (col(label_col) == prediction).cast("int")
        for prediction in (col(output_col), classifier.most_common)
    ]
    eval_df = (
        predictions.filter(col("split") == "eval")
        .select(correct_flags)
        .toDF("accuracy", "baseline_accuracy")
    )
    metrics = (avg(column).alias(column) for column in eval_df.columns)
    store.record(model_name, eval_df.agg(count("*").alias("eval_rows"), *metrics))
    return predictions


def label_scores(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute per-label precision and recall, along with the labeled, predicted and correct row counts."""
    labels = explode(
        array_compact(array_distinct(array(label_col, prediction_col)))
    ).alias("_label")
    is_actual = col(label_col) == col("_label")
    is_predicted = col(prediction_col) == col("_label")
    return (
        predictions.select(label_col, prediction_col, labels)
        .groupBy(col("_label").alias("label"))
        .agg(
            count_if(is_actual).alias("labeled_rows"),
            count_if(is_predicted).alias("predicted_rows"),
            count_if(is_actual & is_predicted).alias("correct_rows"),
        )
        .withColumn("precision", safe_divide("correct_rows", "predicted_rows"))
        .withColumn("recall", safe_divide("correct_rows", "labeled_rows"))
    )


def _compute_cue_weights(counts: DataFrame) -> DataFrame:
    """Compute fixed-point weights (scaled by 1e6) for discriminative cues from the (cue, label) counts in `seen`."""
    labels = counts.filter(col("cue") == BIAS_CUE)
    label_count, total_weight = labels.agg(count("*"), F.sum("seen")).first()
    priors = labels.select("label", (col("seen") / total_weight).alias("share"))
    observed = col("seen")
    prior = col("share")
    cue_window = Window.partitionBy("cue")
    cue_total = F.sum(observed).over(cue_window)
    chi_squared = (
        F.sum(observed / prior * observed).over(cue_window) / cue_total - cue_total
    )
    scored = join_lookup(counts, priors, "label").withColumn(
        "evidence", F.round(chi_squared, 6)
    )
    selected = scored.filter(col("evidence") > _MIN_EVIDENCE * (label_count - 1))
    majority_class = priors.orderBy(desc("share"), "label").limit(1)

    def to_fixed_point(value: Column) -> Column:
        return F.round(value * 1e6).cast("bigint")

    lifts = selected.select(
        "cue",
        "label",
        to_fixed_point(log1p(observed / prior / _PRIOR_PSEUDOCOUNT)).alias("weight"),
        prior,
    )
    weights = lifts.union(majority_class.select(lit(BIAS_CUE), "label", lit(0), prior))
    return weights.withColumns(
        {"prior": to_fixed_point(log(prior)), "precedence": to_fixed_point(-log(prior))}
    ).drop("share")
