"""Fitting the text model: label index, tokens, stop words, vocabulary, IDF,
logistic regression, as one MLlib ``PipelineModel``.

The vocabulary is computed with DataFrame operators (ties broken by term, so
it does not depend on partitioning) and handed to ``CountVectorizerModel``;
everything else is the stock MLlib stage with the parameters given below.
The stages are fitted one by one over a single persisted tokenization of the
training set and assembled into the same ``PipelineModel`` that
``Pipeline.fit`` would return.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizerModel, StringIndexer, StringIndexerModel, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.config import LABEL_COL, MAX_ITER, SEED, TEXT_COL, VOCAB_SIZE
from commentflow.functions.text import stop_word_remover
from commentflow.operators.balance import balance_classes, class_counts, class_keep_rates
from commentflow.operators.features import build_vocabulary
from commentflow.session import broadcast_lookup, materialize
from commentflow.sources.models import export_labels, save_model


def fit_text_models(df: DataFrame, reg_params: Sequence[float], text_col: str = TEXT_COL, label_col: str = LABEL_COL,
                    vocab_size: int = VOCAB_SIZE, max_iter: int = MAX_ITER, prepared: bool = False) -> list[PipelineModel]:
    """Fit a six-stage text model on every row of ``df`` for each strength of the L2 penalty.

    The models share all stages but the classifier, so the texts are tokenized and counted once.
    Labels are indexed most frequent first, ties alphabetical; the classifier
    is logistic regression (softmax for more than two classes) with at most
    ``max_iter`` iterations.  The input is checkpointed
    first, since the fit reads it several times, unless ``prepared`` says it
    is already a written table with rows.  A set of one class gives a model
    that always answers with it."""
    train = df.select(text_col, label_col)
    if not prepared:
        train = materialize(train)
        if train.isEmpty():
            raise ValueError("no rows to fit a model on")
    indexer = StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="frequencyDesc").fit(train)
    tokenizer = Tokenizer(inputCol=text_col, outputCol="words")
    remover = stop_word_remover("words", "filtered")
    # Tokenize once: the vocabulary, IDF and classifier passes all read this.
    tokens = remover.transform(tokenizer.transform(indexer.transform(train))).select(
        "label", "filtered").persist()
    try:
        vocab = build_vocabulary(tokens, "filtered", vocab_size)
        terms = [r["term"] for r in vocab.orderBy("term_index").collect()]
        if not terms:
            raise ValueError("the training texts have no terms")
        counter = CountVectorizerModel.from_vocabulary(terms, inputCol="filtered", outputCol="rawFeatures")
        counted = counter.transform(tokens)
        idf = IDF(inputCol="rawFeatures", outputCol="features").fit(counted)
        weighted = idf.transform(counted)
        classifiers = [LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param).fit(weighted)
                       for reg_param in reg_params]
    finally:
        tokens.unpersist()
    return [PipelineModel(stages=[indexer, tokenizer, remover, counter, idf, classifier]) for classifier in classifiers]


def fit_text_model(df: DataFrame, text_col: str = TEXT_COL, label_col: str = LABEL_COL,
                   vocab_size: int = VOCAB_SIZE, max_iter: int = MAX_ITER,
                   reg_param: float = 0.0, prepared: bool = False) -> PipelineModel:
    """Fit one text model, unregularised by default; see :func:`fit_text_models`."""
    return fit_text_models(df, [reg_param], text_col, label_col, vocab_size, max_iter, prepared)[0]


def model_labels(model: PipelineModel) -> list[str]:
    """The class labels in index order (from the fitted label indexer)."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    raise ValueError("model has no label indexer stage")


def model_input_col(model: PipelineModel) -> str:
    for stage in model.stages:
        if isinstance(stage, Tokenizer):
            return stage.getInputCol()
    raise ValueError("model has no tokenizer stage")


@dataclass
class Version:
    name: str
    model: PipelineModel
    labels: list[str]


def train_series(sets: DataFrame, names: Sequence[str], root: str | None = None,
                 balance_key: Sequence[str] = ("line_no",), text_col: str = TEXT_COL,
                 label_col: str = LABEL_COL, seed: int = SEED, set_col: str = "model_name",
                 parallelism: int = 4, min_classes: int = 1,
                 **fit_args) -> tuple[dict[str, Version], DataFrame]:
    """Fit one model per set of ``sets`` (a ``set_col`` column names the set).

    Each version is balanced and fitted from scratch with its own vocabulary,
    IDF and label order, saved with its label list under ``root`` (when given),
    and reported as ``(model_name, label, class_index, set_rows, train_rows)``:
    rows of the label before and after balancing.  A set with fewer than
    ``min_classes`` classes gives no version.  Up to ``parallelism`` versions are fitted at
    once."""
    spark: SparkSession = sets.sparkSession
    versions: dict[str, Version] = {}
    by = (set_col,)
    sets = sets.select(set_col, *balance_key, text_col, label_col)
    rates = broadcast_lookup(class_keep_rates(sets, label_col, by))
    balanced = materialize(balance_classes(sets, label_col, seed, "random", list(balance_key),
                                           by=by, rates=rates))
    after = class_counts(balanced, label_col, by).withColumnRenamed("rows", "train_rows").collect()
    fit_names = [n for n in names if len({r[label_col] for r in after if r[set_col] == n}) >= min_classes]

    def fit_one(name: str) -> Version:
        part = balanced.where(F.col(set_col) == name)
        model = fit_text_model(part, text_col, label_col, prepared=True, **fit_args)
        labels = model_labels(model)
        if root:
            save_model(model, root, name)
            export_labels(spark, labels, root, name)
        return Version(name, model, labels)

    # Versions are independent: their (small, sequential) jobs run side by
    # side, as MLlib's own parallel model selection does.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(fit_names)))) as pool:
        for v in pool.map(fit_one, fit_names):
            versions[v.name] = v
    reports = [(v.name, lab, i) for v in versions.values() for i, lab in enumerate(v.labels)]
    schema = f"{set_col} string, {label_col} string, class_index int"
    orders = spark.createDataFrame(reports, schema)
    trained = spark.createDataFrame(after, f"{set_col} string, {label_col} string, train_rows bigint")
    summary = (orders.join(rates.select(set_col, label_col, F.col("rows").alias("set_rows")),
                           [set_col, label_col], "left")
               .join(trained, [set_col, label_col], "left")
               .select(F.col(set_col).alias("model_name"), F.col(label_col).alias("label"),
                       "class_index", "set_rows", "train_rows"))
    return versions, summary
