"""Cluster free-text campaign names into themes for reporting on untagged campaigns.

Names are too short to model as topic mixtures, so each is assigned a single theme using k-means on
L2-normalised TF-IDF vectors. All steps are language-independent.
"""

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    first,
    lit,
    log1p,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sendtally.functions.names import label_words
from sendtally.functions.numbers import rate, total
from sendtally.functions.text import all_non_empty
from sendtally.models.clustering import iter_k_means_fits
from sendtally.operators.facts import outcome_aggregates
from sendtally.operators.keyed import lookup, with_offsets
from sendtally.session import reliable_checkpoint

NO_THEME = -1
_WORDS_PER_TITLE = 3
_NUM_RESTARTS = 4


def assign_themes(
    catalogue: DataFrame, themes: int = 12, max_features: int = 2**18
) -> DataFrame:
    """Assign each campaign a ``theme`` and its ``top_words``, based on the campaign's latest name.

    Names that share no word with another campaign get ``NO_THEME``. All shared words are used. If
    the vocabulary is larger than ``max_features``, multiple words map to the same feature index.
    """
    campaigns = reliable_checkpoint(
        catalogue.filter(all_non_empty("id"))
        .groupBy("id")
        .agg(
            label_words(F.max(struct("last_edited", "name"))["name"]).alias("words"),
            (count_if(size(array_compact("tags")) > 0) == 0).alias("untagged"),
        )
    )
    campaign_words = campaigns.select("id", explode("words").alias("word"))
    shared_words = (
        campaign_words.groupBy("word")
        .count()
        .filter("count > 1")
        .withColumn("draw", xxhash64("word"))
    )
    vocabulary = reliable_checkpoint(
        with_offsets(shared_words, [], ["draw", "word"], lit(1))
    )
    if not (num_features := min(vocabulary.count(), max_features)):
        null_top_words = lit(None).cast("string").alias("top_words")
        return campaigns.select(
            "id", "untagged", lit(NO_THEME).alias("theme"), null_top_words
        )

    terms = reliable_checkpoint(lookup(campaign_words, vocabulary, ["word"], "inner"))
    indices = sort_array(collect_set((col("offset") % num_features).cast("string")))
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(num_features))), "slots", "tf"
    )
    indexed = campaigns.join(
        terms.groupBy("id").agg(indices.alias("slots")), "id", "left"
    )
    indexed = indexed.withColumn("slots", coalesce("slots", array()))
    term_counts = vectorizer.transform(reliable_checkpoint(indexed))
    tfidf = (
        IDF(inputCol="tf", outputCol="weights").fit(term_counts).transform(term_counts)
    )
    vectors = Normalizer(inputCol="weights", outputCol="features").transform(tfidf)
    has_words = size("slots") > 0
    model = _fit_best_clustering(
        vectors.filter(has_words).groupBy("features").count(), themes
    )
    theme = when(has_words, col("prediction")).otherwise(NO_THEME).alias("theme")
    assignments = reliable_checkpoint(
        model.transform(vectors).select("id", "untagged", theme)
    )
    return lookup(
        assignments, _top_words_by_theme(assignments, terms), ["theme"]
    ).select(*assignments.columns, "top_words")


def _fit_best_clustering(vector_counts: DataFrame, themes: int) -> KMeansModel:
    """Cluster the distinct feature vectors, weighted by campaign count.

    k-means has many poor local optima on sparse data, so the best of several restarts is kept.
    """
    points = reliable_checkpoint(vector_counts.select("features", "count"))
    models = iter_k_means_fits(
        points, themes, _NUM_RESTARTS, weightCol="count", tol=0.01
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _top_words_by_theme(assignments: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each theme's ``top_words`` by TF-IDF, dropping any below a third of the top weight."""
    weight = count("*") * log1p(assignments.count() / F.max("count"))
    rank_window = Window.partitionBy("theme").orderBy(desc("weight"), "word")
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        terms.join(assignments, "id")
        .groupBy("theme", "word")
        .agg(weight.alias("weight"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= _WORDS_PER_TITLE)
        .withColumn("lead", first("weight").over(rank_window))
        .filter(col("weight") >= col("lead") / 3)
        .groupBy("theme")
        .agg(array_join(ranked_words, " ").alias("top_words"))
    )


def results_by_theme(assignments: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate campaign counts and outcomes by theme, with subtotals for untagged campaigns."""
    outcomes = facts.distinct().groupBy("id").agg(*outcome_aggregates())
    return (
        assignments.join(outcomes, "id", "left")
        .groupBy("theme", "top_words")
        .agg(
            count("*").alias("campaigns"),
            count_if("untagged").alias("untagged_campaigns"),
            *(
                total(name).alias(name)
                for name in ("recipients", "conversions", "revenue")
            ),
            total(when(col("untagged"), col("revenue"))).alias("untagged_revenue"),
        )
        .withColumn("conversion_rate", rate(col("conversions"), col("recipients")))
    )
