"""Jobs over hand-checked title labels: dictionary accuracy, conflicts, a learned classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.brands import FALLBACK_LABEL, brand_of, indexed, labels_in, occurrences
from reviewlens.functions.text import WHITE_SPACE
from reviewlens.session import new_work_dir
from reviewlens.sources.collection import comment_docs, title_labels


def dictionary_accuracy_of(labels: DataFrame) -> DataFrame:
    """Precision and recall of the built-in dictionary per brand, one case per label row."""
    cases = labels.select(F.col("brand").alias("actual"), brand_of("reference_name").alias("predicted"))
    roles = cases.select(F.explode(F.array(
        F.struct(F.col("actual").alias("brand"), F.lit(1).alias("a"), F.lit(0).alias("p"),
                 (F.col("actual") == F.col("predicted")).cast("int").alias("c")),
        F.struct(F.col("predicted").alias("brand"), F.lit(0).alias("a"), F.lit(1).alias("p"),
                 F.lit(0).alias("c")))).alias("r")).select("r.*")
    grouped = roles.groupBy("brand").agg(
        F.sum("a").cast("long").alias("n_actual"), F.sum("p").cast("long").alias("n_predicted"),
        F.sum("c").cast("long").alias("n_correct"))
    return grouped.select(
        "brand", "n_actual", "n_predicted", "n_correct",
        F.when(F.col("n_predicted") > 0, F.col("n_correct") / F.col("n_predicted")).cast("double").alias("precision"),
        F.when(F.col("n_actual") > 0, F.col("n_correct") / F.col("n_actual")).cast("double").alias("recall"))


def dictionary_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall per brand of the built-in dictionary against hand-checked labels."""
    return dictionary_accuracy_of(title_labels(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that labellers gave different brands, with the most frequent label."""
    per_label = title_labels(spark, tables_dir).groupBy("reference_name", "brand").agg(
        F.count(F.lit(1)).alias("_n"))
    grouped = per_label.groupBy("reference_name").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.array_sort(F.collect_list("brand")).alias("labels"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("brand").alias("b"))).alias("_top"))
    return (grouped.where(F.size("labels") >= 2)
            .select("reference_name", "n_rows", "labels", F.col("_top.b").alias("top_label")))


def alias_suggestions_of(labels: DataFrame) -> DataFrame:
    """Words that would correct wrong brands as further aliases, with the cases each would correct and break.

    An alias has no white space, so a title contains it if one of its words does.
    What it changes depends only on a case's brand now and its true brand; cases are
    counted by those before they meet the candidates.
    """
    place = F.create_map(*[x for k, name in enumerate(labels_in()) for x in (F.lit(name), F.lit(k))])
    cases = labels.groupBy("reference_name", "brand").agg(F.count(F.lit(1)).alias("n")).select(
        F.lower("reference_name").alias("title"), F.array_distinct(F.split(F.lower("reference_name"), f"{WHITE_SPACE}+")).alias("words"),
        F.col("brand").alias("actual"), brand_of("reference_name").alias("now"), "n")
    listed = [name for name in labels_in() if name != FALLBACK_LABEL]
    words = (cases.where((F.col("actual") != F.col("now")) & F.col("actual").isin(listed))
             .select(F.explode("words").alias("alias"), F.col("actual").alias("brand")).where("alias != ''").distinct())
    held = (cases.join(occurrences(cases, "title", indexed(words.select("alias").distinct())), "title")
            .groupBy("alias", "actual", "now").agg(F.sum("n").alias("n")))
    # The alias only wins where its brand comes before the one found now.
    changed = held.join(words, "alias").where(F.element_at(place, F.col("brand")) < F.element_at(place, F.col("now")))
    total = lambda when: F.sum(F.when(when, F.col("n")).otherwise(0)).cast("long")
    return (changed.groupBy("alias", "brand").agg(
        total(F.col("actual") == F.col("brand")).alias("fixed_cases"),
        total(F.col("actual") == F.col("now")).alias("broken_cases")).where("fixed_cases > 0"))


def alias_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that would correct wrong brands if added to the built-in dictionary, and what each would break."""
    return alias_suggestions_of(title_labels(spark, tables_dir))


# ---------------------------------------------------------------- learned classifier

# Hashed feature space shared by all token kinds; the model keeps one weight
# per feature and brand, so this bounds its size (and what each task holds).
NUM_FEATURES = 1 << 16


# How many times the dictionary's guess counts as a token. With unstandardised
# features this makes the guess the default the n-grams must argue against,
# so the model learns the exceptions (accessories, makers outside the list)
# rather than relearning each brand from scratch.
DICTIONARY_WEIGHT = 5


def title_features(titles: DataFrame, title_col: str = "reference_name") -> DataFrame:
    """Token arrays for a title: words, characters, and the dictionary's guess."""
    lowered = F.lower(F.col(title_col))
    chars = F.filter(F.split(lowered, ""), lambda c: c != F.lit(" "))
    guess = F.concat(F.lit("dict:"), brand_of(F.col(title_col)))
    return titles.select(
        "*",
        F.split(F.trim(lowered), r"\s+").alias("_words"),
        chars.alias("_chars"),
        F.array_repeat(guess, DICTIONARY_WEIGHT).alias("_dict"))


def brand_model_pipeline(reg_param: float = 0.01, max_iter: int = 30) -> Pipeline:
    """Hashed word, character bigram and trigram features; multinomial logistic regression.

    Features are not standardised, so token counts (and the weight of the
    dictionary's guess) keep their scale.
    """
    bigrams = NGram(n=2, inputCol="_chars", outputCol="_bi")
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_tri")
    tokens = SQLTransformer(statement=(
        "SELECT *, concat(transform(_words, x -> concat('w:', x)), transform(_bi, x -> concat('b:', x)), "
        "transform(_tri, x -> concat('t:', x)), _dict) AS _tokens FROM __THIS__"))
    tf = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=NUM_FEATURES)
    indexer = StringIndexer(inputCol="brand", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=max_iter, family="multinomial", standardization=False)
    return Pipeline(stages=[bigrams, trigrams, tokens, tf, indexer, lr])


def train_brand_model(labels: DataFrame, model_dir: str | None = None) -> PipelineModel:
    """Fit the classifier on every label row (conflicts included) and save it if asked."""
    training = title_features(labels.select("reference_name", "brand"))
    model = brand_model_pipeline().fit(training)
    if model_dir:
        model.write().overwrite().save(model_dir)
    return model


def predict_brands(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """``(reference_name, brand)`` for each row of ``titles``."""
    labels = model.stages[-2].labels
    scored = model.transform(title_features(titles).withColumn("brand", F.lit(labels[0])))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return back.transform(scored).select("reference_name", F.col("predicted").alias("brand"))


def agreement_report(predicted: DataFrame, labels: DataFrame) -> DataFrame:
    """Agreement of the model and of the dictionary on titles with one distinct label."""
    single = (labels.groupBy("reference_name").agg(F.collect_set("brand").alias("_b"))
              .where(F.size("_b") == 1).select("reference_name", F.col("_b")[0].alias("label")))
    joined = predicted.join(single, "reference_name")
    return joined.agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg((F.col("brand") == F.col("label")).cast("double")).alias("model_agreement"),
        F.avg((brand_of("reference_name") == F.col("label")).cast("double")).alias("dictionary_agreement"))


def brand_classifier_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on hand-checked labels, save the model, report agreement, predict every title."""
    labels = title_labels(spark, tables_dir)
    model_dir = f"{new_work_dir(spark, 'brand_classifier_learned')}/model"
    model = train_brand_model(labels, model_dir)
    titles = (comment_docs(spark, tables_dir).select("reference_name")
              .where(F.col("reference_name").isNotNull()).distinct())
    saved = PipelineModel.load(model_dir)
    labelled = titles.join(labels.select("reference_name").distinct(), "reference_name", "left_semi")
    report = agreement_report(predict_brands(saved, labelled), labels).first()
    print(f"brand model saved to {model_dir}; agreement on labelled titles: "
          f"model {report['model_agreement']}, dictionary {report['dictionary_agreement']} "
          f"over {report['titles']} titles")
    return predict_brands(saved, titles)
