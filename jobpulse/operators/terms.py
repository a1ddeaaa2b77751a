"""From post text to states, hashtags and stemmed category terms.

States and hashtags are column expressions on the post row, so they run where the posts are,
with no shuffle.  Stems are computed once per distinct tag (:func:`tag_stems`) and joined to
occurrences or to aggregates; :func:`with_terms` stems every element of a post's tag array and
is meant for small inputs and for outputs that hold whole stemmed term lists.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.stem import stem
from jobpulse.functions.text import clean_text, hashtags, state_of, strip_locations, strip_urls

STOP_TERMS = ("job", "hire")


def with_state(posts: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Adds ``state``: the last state code among the raw text's tokens (URLs included)."""
    return posts.withColumn("state", state_of(F.col("text"), codes))


def with_url_free_text(posts: DataFrame) -> DataFrame:
    return posts.withColumn("clean_text", strip_urls(F.col("text")))


def with_location_free_text(posts: DataFrame, codes: Iterable[str]) -> DataFrame:
    return posts.withColumn("clean_text", strip_locations(strip_urls(F.col("text")), codes))


def with_tags(posts: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Adds ``tags``: cleaned, lower-cased hashtags in order, repeats kept."""
    return posts.withColumn("tags", hashtags(clean_text(F.col("text"), codes)))


def terms_of(tags, stop_terms: Iterable[str] = STOP_TERMS):
    """Stems of ``tags`` with the stop terms removed (compared after stemming)."""
    stops = list(stop_terms)
    stems = F.transform(tags, stem)
    if not stops:
        return stems
    return F.filter(stems, lambda t: ~t.isin(stops))


def with_terms(posts: DataFrame, codes: Iterable[str],
               stop_terms: Iterable[str] = STOP_TERMS) -> DataFrame:
    """Adds ``terms``: the ordered stemmed hashtag terms of each post, stop terms dropped."""
    return posts.withColumn("terms", terms_of(hashtags(clean_text(F.col("text"), codes)),
                                              stop_terms))


def explode_terms(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per term occurrence: ``keep`` columns, ``pos`` (0-based) and ``term``.

    The outer explode plus a null filter is deliberate: a plain explode makes the optimizer
    add a ``size(terms) > 0`` filter below it, which would compute every post's terms (and
    stems) a second time.
    """
    return (posts.select(*keep, F.posexplode_outer("terms").alias("pos", "term"))
            .where(F.col("term").isNotNull()))


def explode_values(values, name: str):
    """(select column, filter) pair exploding ``values`` without the optimizer's inferred
    pre-filter, which would evaluate ``values`` twice; see :func:`explode_terms`."""
    return F.explode_outer(values).alias(name), F.col(name).isNotNull()


def tag_stems(tags: DataFrame) -> DataFrame:
    """(tag, term) for the distinct values of column ``tag``: each distinct tag stemmed once.

    Hashtags follow a steep frequency curve, so the distinct tags are a tiny fraction of the
    occurrences; stemming them instead of every occurrence removes almost all stemming work.
    ``term`` is declared non-null: otherwise an inner join on it would make the optimizer infer
    ``term IS NOT NULL`` and push that test, and with it the stemming, below the distinct.
    Callers keep other filters on ``term`` out of plans over the dictionary for the same reason.
    """
    return tags.select("tag").distinct().select(
        "tag", F.coalesce(stem(F.col("tag")), F.lit("")).alias("term"))


def tags_of(posts_with_tags: DataFrame) -> DataFrame:
    """Column ``tag``: one row per hashtag occurrence."""
    tag, present = explode_values(F.col("tags"), "tag")
    return posts_with_tags.select(tag).where(present)


def stemmed_occurrences(posts_with_tags: DataFrame, dictionary: DataFrame,
                        stop_terms: Iterable[str] = STOP_TERMS, *keep: str) -> DataFrame:
    """One row per term occurrence: ``keep`` columns, ``pos`` among the post's remaining terms,
    ``tag`` and its stem ``term``.

    The tags of the stop terms are the few English forms of these words, so they are looked up once
    and dropped from the tag arrays; positions are then right without regrouping.  Stems come from a
    join with the distinct-tag dictionary.
    """
    stops = dictionary.agg(F.collect_set(F.when(F.col("term").isin(list(stop_terms)), F.col("tag")))).first()[0]
    kept = posts_with_tags.withColumn("_kept", F.filter("tags", lambda t: ~t.isin(stops)) if stops else F.col("tags"))
    occurrences = (kept.select(*keep, F.posexplode_outer("_kept").alias("pos", "tag"))
                   .where(F.col("tag").isNotNull()))
    return occurrences.join(dictionary, "tag")


def term_dictionary(posts_with_tags: DataFrame) -> DataFrame:
    """(tag, term, n): each distinct hashtag, its stem and its number of occurrences.

    Tags are counted first (partial aggregation keeps the shuffle to distinct tags per task),
    then each distinct tag is stemmed once.
    """
    tag, present = explode_values(F.col("tags"), "tag")
    counts = (posts_with_tags.select(tag).where(present)
              .groupBy("tag").agg(F.count(F.lit(1)).alias("n")))
    return counts.select("tag", stem(F.col("tag")).alias("term"), "n")


def stemmed_contexts(posts_with_tags: DataFrame, dictionary: DataFrame, *keep: str,
                     stop_terms: Iterable[str] = STOP_TERMS, skip: str = "job") -> DataFrame:
    """One row per term occurrence other than ``skip``, beside the post's whole term list,
    stemming only through the distinct-tag ``dictionary``.

    Occurrences get their stems from the dictionary join and are regrouped per post (a
    row id assigned right after the scan) to rebuild each post's ordered term list; that one
    shuffle of a post's occurrences costs far less than stemming every occurrence.
    """
    stemmed = stemmed_occurrences(
        posts_with_tags.withColumn("_row", F.monotonically_increasing_id()), dictionary,
        stop_terms, "_row", *keep)
    ordered = F.array_sort(F.collect_list(F.struct("pos", "term")))
    contexts = (stemmed.groupBy("_row", *keep).agg(ordered.alias("_ctx"))
                .select(*keep, F.transform("_ctx", lambda x: x["term"]).alias("context")))
    term, present = explode_values(F.col("context"), "term")
    return (contexts.select(*keep, term, "context")
            .where(present & (F.col("term") != skip)))
