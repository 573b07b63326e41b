"""Exact near-duplicate detection based on the Jaccard similarity of word shingle sets.

Documents with identical shingle sets are collapsed into a single point. Points that provably have
no neighbour are pruned, and the rest go through a :mod:`pivot-based join <brontide.llm.voronoi>`.
No link is estimated or missed; the only approximation is representing shingles by 64-bit hashes.
"""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from brontide.intermediates import broadcast_if_small
from brontide.llm.components import connected_components
from brontide.llm.frames import Store, keep, temp_column_name, working_tables
from brontide.llm.regions import JoinSettings
from brontide.llm.shingles import shingle_set, shingle_sketch
from brontide.llm.voronoi import metric_join

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def group_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    **task_limits: int,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``similarity``.
    ``n_links`` is the number of other rows linked to a row, and ``component_id`` is the smallest
    ``doc_id`` in its connected component. ``task_limits`` override the task sizes of
    ``JoinSettings``.

    Text that is null or has no words yields an empty set and has no links. Duplicate rows are linked
    like any other identical texts, but a shared id alone does not create a link. ``component_id``
    is null only if every id in the component is null. Other columns are ignored.
    """
    components = _groups(documents, width, similarity, task_limits)
    return components.select("identity.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each connected component.

    Rows are returned unchanged. Rows without words belong to no component and are always kept.
    """
    key_col = temp_column_name()
    retain_col = temp_column_name()
    duplicate_keys = keep(
        _groups(documents, width, similarity, {})
        .filter("n_links > 0")
        .groupBy("identity")
        .agg(F.max("is_first").alias("stays"), count("*").alias("rows"))
        .filter("NOT stays OR rows > 1")
        .select(col("identity").alias(key_col), col("stays").alias(retain_col))
    )
    keyed = documents.withColumn(key_col, _row_key())
    tied_keys = duplicate_keys.filter(col(retain_col))
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_keys, duplicate_keys.count()), key_col, "left_anti"
    )
    if n_tied_keys := tied_keys.count():
        # Rows with the same id and text are indistinguishable, so keep an arbitrary one.
        tied_rows = keyed.join(
            broadcast_if_small(tied_keys, n_tied_keys), key_col, "left_semi"
        )
        deduplicated = deduplicated.union(tied_rows.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)


def _row_key() -> Column:
    """Build a join key that tolerates null or duplicate ids and avoids shuffling the text."""
    return struct("doc_id", xxhash64(col("text").cast("string")).alias("text_hash"))


def _groups(
    documents: DataFrame, width: int, similarity: float, task_limits: dict[str, int]
) -> DataFrame:
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Shingles need a word or more, and the similarity must be in (0, 1]."
        )
    settings = replace(
        JoinSettings(Fraction(similarity).limit_denominator(10**6)), **task_limits
    )
    with working_tables() as store:
        # This sampling fraction gives a typical text enough unique shingles to prove it has no links.
        sketch = shingle_sketch(col("text"), width, min(settings.radius + 0.15, 1.0))
        sketches = store(
            documents.select(_row_key().alias("identity"), sketch.alias("sketch"))
            .select("identity", "sketch.*")
            .withColumn("row", monotonically_increasing_id())
        )
        sort_key = struct(
            col("identity.doc_id").isNull().alias("unnamed"), "identity", "row"
        )
        points = store(
            sketches.filter("size > 0")
            .groupBy("fingerprint", "size")
            .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
            .withColumn("set_id", col("first.row"))
        )
        shingle_sets = store(
            _build_shingle_sets(
                store(_drop_isolated_sets(points, sketches, settings)), documents, width
            )
        )
        links = store(metric_join(shingle_sets, settings, store))
        roots = connected_components(links.select("set_id", "reaches"), store)
        return keep(_label_rows(sketches, _label_points(points, links, roots, store)))


def _drop_isolated_sets(
    points: DataFrame, sketches: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Prune sets that have too many unique shingles to meet the similarity threshold.

    The count from the sample is a lower bound, so a set with a link is never pruned.
    """
    unique_counts = (
        sketches.select(col("row").alias("set_id"), "sample")
        .join(points.select("set_id").hint("shuffle_hash"), "set_id")
        .select("set_id", explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("set_id")
        .agg(count("*").alias("own"))
    )
    is_candidate = coalesce("own", lit(0)) <= settings.may_lack(col("size"))
    return (
        points.join(unique_counts, "set_id", "left")
        .filter(is_candidate)
        .select("set_id", "copies", "first.*")
    )


def _build_shingle_sets(
    points: DataFrame, documents: DataFrame, width: int
) -> DataFrame:
    candidates = broadcast_if_small(
        points.select("identity", "set_id", "copies"), points.count()
    )
    return (
        documents.select(_row_key().alias("identity"), "text")
        .join(candidates, "identity")
        .dropDuplicates(["set_id"])
        .select("set_id", "copies", shingle_set(col("text"), width).alias("shingles"))
    )


def _label_points(
    points: DataFrame, links: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Return ``n_links`` and the component's ``first`` row for sets with duplicates or links."""
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = store(
        points.join(link_counts, "set_id", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select(
            "fingerprint", "n_links", "first", coalesce("root", "set_id").alias("root")
        )
    )
    representatives = store(linked.groupBy("root").agg(F.min("first").alias("first")))
    return store(linked.drop("first").join(representatives, "root"))


def _label_rows(sketches: DataFrame, points: DataFrame) -> DataFrame:
    return sketches.join(points, "fingerprint", "left").select(
        "identity",
        col("size").alias("n_shingles"),
        coalesce("first.identity.doc_id", "identity.doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (col("row") == col("first.row")).alias("is_first"),
    )
