"""Theme extraction from free-text comments.

A theme is a community in the word co-occurrence graph, excluding words that are about as strongly
connected to other communities. All recurring words are included, the number of themes follows from
the number of communities, and the cost per comment is linear in its length. A vocabulary that
accounts for over two thirds of all words is treated as background rather than a theme.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    lower,
    regexp_extract_all,
    rlike,
    row_number,
    sort_array,
    split,
    struct,
    xxhash64,
)

from pulsemart.functions.measures import percentage
from pulsemart.operators.communities import find_communities
from pulsemart.operators.conform import conform
from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.operators.numbering import number_rows
from pulsemart.runtime.scratch import materialize, materialize_with_cleanup
from pulsemart.surveys import ROW_IDX

MIN_COMMENTS_PER_WORD = 3
MAX_KEYWORDS = 8

COOCCURRENCE_WINDOW = 10
"""Number of following words that each word is paired with, excluding stop words."""

MIN_LOYALTY = 0.25
"""Minimum margin over chance by which a word's edges must favour a theme for it to be a member."""

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{2,}"


def themes_by_work_mode(responses: DataFrame) -> DataFrame:
    """Compare each theme's share of comments per work mode with its overall share.

    Each comment is assigned to the theme with the most matching words; ties go to the larger
    theme. Comments that have words but match no theme are assigned to theme 0.
    """
    tokenized_df = responses.where(rlike("comments", lit(_WORD_PATTERN))).withColumn(
        "words", _extract_words()
    )
    comments = materialize(
        conform(tokenized_df, "work_mode", keep=(ROW_IDX, "words")), "comments"
    )
    themes = materialize_with_cleanup(
        responses.sparkSession, lambda: find_themes(comments), "themes"
    )

    counts = (
        _assign_dominant_themes(comments, themes).groupBy("theme", "work_mode").count()
    )
    counts = materialize(counts.withColumnRenamed("count", "comments"), "counts")
    theme_sizes = counts.groupBy("theme").agg(F.sum("comments").alias("in_theme"))
    theme_summary = materialize(
        theme_sizes.join(_collect_top_keywords(themes), "theme", "left"), "themes"
    )
    return (
        join_lookups(counts, Lookup(theme_summary, ["theme"]), spread_by=["work_mode"])
        .withColumn("in_mode", F.sum("comments").over(Window.partitionBy("work_mode")))
        .withColumn("in_all", lit(comments.count()).cast("long"))
        .selectExpr(
            "theme",
            "keywords",
            "work_mode",
            "comments",
            f"{percentage('comments', 'in_mode')} AS share_pct",
            f"{percentage('in_theme', 'in_all')} AS overall_share_pct",
        )
        .withColumn("share_gap", expr("round(share_pct - overall_share_pct, 1)"))
    )


def find_themes(comments: DataFrame) -> DataFrame:
    """Return each theme ``word`` with its ``theme`` (1 is the most used) and its ``strength``.

    Args:
        comments: ``row_idx`` and the comment's distinct ``words`` in order of first occurrence.
    """
    word_counts = (
        comments.select(explode("words").alias("word")).groupBy("word").count()
    )
    vocabulary = word_counts.where(col("count") >= MIN_COMMENTS_PER_WORD)
    vocabulary = materialize(
        vocabulary.select("word", xxhash64("word").alias("node")), "words"
    )

    members = find_communities(_build_cooccurrence_edges(comments, vocabulary)).where(
        col("loyalty") >= MIN_LOYALTY
    )
    members = members.join(vocabulary.hint("merge"), "node")
    members = materialize(
        members.withColumn("strength", expr("degree * loyalty")), "members"
    )
    communities = members.groupBy("community").agg(
        F.sum("degree").alias("use"), count("*")
    )
    communities = communities.toDF("community", "use", "n_words").where("n_words > 1")
    theme_lookup = Lookup(
        number_rows(communities, [desc("use"), "community"], "theme"), ["community"]
    )
    theme_words = join_lookups(members, theme_lookup, spread_by=["node"]).where(
        "theme IS NOT NULL"
    )
    return theme_words.selectExpr("word", "INT(theme)", "strength")


def _extract_words() -> Column:
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    return array_except(
        regexp_extract_all(lower("comments"), lit(_WORD_PATTERN), 0), stop_words
    )


def _build_cooccurrence_edges(comments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build word edges weighted by the number of comments in which ``b`` closely follows ``a``."""
    context_sql = f"slice(words, place + 2, {COOCCURRENCE_WINDOW})"
    pairs_sql = (
        f"flatten(transform(words, (word, place) -> transform({context_sql}, "
        "near -> struct(xxhash64(word) AS a, xxhash64(near) AS b))))"
    )
    edges = comments.select(inline(expr(pairs_sql))).groupBy("a", "b").count()
    endpoint_lookups = (
        Lookup(vocabulary.selectExpr(f"node AS {e}", f"TRUE AS has_{e}"), [e])
        for e in "ab"
    )
    flagged_edges = join_lookups(
        materialize(edges, "links"), *endpoint_lookups, spread_by=["a", "b"]
    )
    return flagged_edges.where("has_a AND has_b").selectExpr(
        "a", "b", "count AS weight"
    )


def _assign_dominant_themes(comments: DataFrame, themes: DataFrame) -> DataFrame:
    comment_words = comments.select(
        ROW_IDX, "work_mode", explode_outer("words").alias("word")
    )
    dominant_theme_sql = "MIN(IF(theme IS NULL, NULL, struct(-count, theme))).theme"
    return (
        join_lookups(
            comment_words,
            Lookup(themes.drop("strength"), ["word"]),
            spread_by=[ROW_IDX],
        )
        .groupBy(ROW_IDX, "work_mode", "theme")
        .count()
        .groupBy(ROW_IDX, "work_mode")
        .agg(expr(f"zeroifnull({dominant_theme_sql}) AS theme"))
    )


def _collect_top_keywords(themes: DataFrame) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("theme").orderBy(desc("strength"), "word")
    )
    keywords = array_join(
        sort_array(collect_list(struct("place", "word")))["word"], ", "
    )
    top_words = themes.withColumn("place", rank).where(col("place") <= MAX_KEYWORDS)
    return top_words.groupBy("theme").agg(keywords.alias("keywords"))
