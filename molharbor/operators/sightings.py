"""Find where and when a user's structures occur in the feed.

The feed is aggregated to one row per structure, or per structure and patent, before it is joined
to the compounds. This avoids join fan-out for structures that are frequent on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molharbor.functions import paths
from molharbor.functions.inchi import strip_whitespace
from molharbor.operators.dedup import group_by_text
from molharbor.operators.joins import (
    lookup_join,
    many_to_many_join,
    many_to_one_join,
    prefilter,
)
from molharbor.operators.linking import select_linkable_compounds
from molharbor.storage import checkpoint


def find_first_occurrences(
    compounds: DataFrame, archive_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Find each user structure's first occurrence in the feed and count the patents citing it."""
    linkable_compounds = select_linkable_compounds(compounds)
    occurrences = (
        archive_df.withColumn("_feed", F.lit(0))
        .unionByName(daily_df.withColumn("_feed", F.lit(1)))
        .withColumnRenamed("std_inchi", "inchi")
        .withColumn("year", paths.delivery_year("file_path"))
        .where(F.col("year").isNotNull() & (F.col("inchi") != ""))
    )
    sort_key = F.struct("year", "file_path", "line_no", "_feed", "patent_no")
    per_patent = group_by_text(
        prefilter(occurrences, linkable_compounds, "inchi"), "inchi", "patent_no"
    ).agg(F.min(sort_key).alias("first"))
    per_structure = group_by_text(per_patent, "inchi").agg(
        F.min("first").alias("first"), F.count("patent_no").alias("patent_total")
    )
    return many_to_one_join(
        linkable_compounds.distinct(), per_structure, "inchi"
    ).select(
        "compound_id",
        "inchi",
        F.col("first.year").alias("first_year"),
        F.col("first.file_path").alias("first_path"),
        F.col("first.patent_no").alias("first_patent"),
        "patent_total",
    )


def novelty_at_registration(compounds: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Classify each ``compound_id`` by whether the feed had a match when it was first registered.

    ``published_on`` is the earliest delivery date with an exact match, including subdirectories.
    Paths with only a year are dated to the start of that year, which biases towards 'known'.
    ``novelty`` is the first matching category:

    * 'unpublished': none of the compound's structures occur in the feed;
    * 'undated': the compound has no registration timestamp;
    * 'known': a match was delivered on or before the registration date;
    * 'seen_undated': a match, possibly an earlier one, is in a file with no date in its path;
    * 'published_later'.
    """
    occurrences = prefilter(
        _select_structures(feed_df, "file_path"), compounds, "inchi"
    )
    return _classify_novelty(
        compounds, occurrences.withColumn("shown_on", paths.delivery_date("file_path"))
    )


def novelty_by_patent_date(
    compounds: DataFrame, feed_df: DataFrame, patents: DataFrame
) -> DataFrame:
    """Classify novelty like :func:`novelty_at_registration`, using patent publication dates.

    ``patents`` is a lookup table of ``patent_no`` and ``published_on``. Patent numbers are trimmed
    and matched case-insensitively, and the earliest date per patent is used. A row falls back to
    its delivery date if that is earlier or if its patent has no date.
    """
    normalized_patent_no = F.nullif(
        F.upper(strip_whitespace("patent_no")), F.lit("")
    ).alias("patent_no")
    patent_dates = (
        patents.groupBy(normalized_patent_no)
        .agg(F.min("published_on").alias("published_on"))
        .dropna()
    )
    occurrences = prefilter(
        _select_structures(feed_df, "file_path", "patent_no"), compounds, "inchi"
    )
    occurrences = occurrences.select(
        "inchi",
        normalized_patent_no,
        paths.delivery_date("file_path").alias("delivered_on"),
    )
    joined_df = lookup_join(
        checkpoint(occurrences.distinct()), patent_dates, "patent_no", "left"
    )
    earliest_date = F.least("published_on", "delivered_on")
    return _classify_novelty(compounds, joined_df.withColumn("shown_on", earliest_date))


def find_citing_patents(compounds: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Count distinct shared structures per patent and compound set, and their share of the patent.

    A high share suggests the patent focuses on the user's compounds; a low one, incidental overlap.
    """
    citations = checkpoint(
        _select_structures(feed_df, "patent_no")
        .where(F.col("patent_no") != "")
        .distinct()
    )
    patent_counts = citations.groupBy("patent_no").agg(
        F.count("*").alias("patent_structures")
    )
    set_structures = compounds.select("compound_set", "inchi").dropna().distinct()
    overlap_counts = (
        many_to_many_join(
            prefilter(citations, compounds, "inchi"), set_structures, "inchi"
        )
        .groupBy("patent_no", "compound_set")
        .agg(F.count("*").alias("shared_structures"))
    )
    patent_share = F.col("shared_structures") / F.col("patent_structures")
    return overlap_counts.join(patent_counts, "patent_no").withColumn(
        "patent_share", patent_share
    )


def _classify_novelty(compounds: DataFrame, occurrences: DataFrame) -> DataFrame:
    registrations = (
        compounds.where(F.col("compound_id").isNotNull())
        .groupBy("compound_id", "inchi")
        .agg(paths.utc_date(F.min("registered_at")).alias("registered_on"))
    )
    first_publications = occurrences.groupBy("inchi").agg(
        F.min("shown_on").alias("published_on"),
        F.bool_or(F.isnull("shown_on")).alias("undated"),
    )
    registered_on = F.min("registered_on")
    published_on = F.min("published_on")
    novelty = (
        F.when(F.count("undated") == 0, "unpublished")
        .when(registered_on.isNull(), "undated")
        .when(published_on <= registered_on, "known")
        .when(F.bool_or("undated"), "seen_undated")
        .otherwise("published_later")
    )
    per_compound = many_to_one_join(
        registrations, first_publications, "inchi", "left"
    ).groupBy("compound_id")
    return per_compound.agg(
        registered_on.alias("registered_on"),
        published_on.alias("published_on"),
        novelty.alias("novelty"),
    )


def _select_structures(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, F.col("std_inchi").alias("inchi")).where(
        F.col("inchi") != ""
    )
