"""Package names that are one typing error away from far more downloaded ones.

Two names are one edit apart exactly if they share a variant: the name itself or the name
without one of its characters. So names are joined on their variants, each name having one
more variant than characters, and pairs are confirmed on the whole names. Replaced and
swapped characters are covered too: deleting both of them gives the same rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_name
from ..sources.events import distinct_downloads
from ..tables import materialize


def deletion_variants(name: Column) -> Column:
    """The name and every distinct name that lacks one of its characters."""
    size = F.char_length(name)
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size)),
    )
    return F.array_distinct(F.concat(F.array(name), shorter))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two names are equal or one insertion, deletion, replacement or swap of neighbours apart."""
    size = F.char_length(a)
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))),
        lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.reverse(F.substring(a, i, F.lit(2))), F.substring(a, i + 2, size)) == b,
    )
    # a swap counts as two replacements here
    edits = F.levenshtein(a, b, 2)
    return edits.between(0, 1) | ((edits == 2) & (size == F.char_length(b)) & swapped)


def name_downloads(package_index: DataFrame, downloads: DataFrame) -> DataFrame:
    """All positive downloads of every listed name, whatever the repository; 0 without any."""
    rows = distinct_downloads(downloads.where("count > 0").select("download_id", "package", "count"))
    totals = rows.groupBy(clean_name("package").alias("package")).agg(F.sum("count").alias("downloads"))
    names = package_index.select(clean_name("package").alias("package")).distinct()
    return names.join(totals, "package", "left").select("package", F.coalesce("downloads", F.lit(0)).alias("downloads"))


def lookalike_packages(package_index: DataFrame, downloads: DataFrame, factor: int = 100) -> DataFrame:
    """Pairs of look-alike names of which ``original`` has at least ``factor`` times the downloads.

    Case does not count when names are compared. Only names with ``factor`` downloads or
    more can be originals, and only names with few enough can imitate one, so most names are
    on one side of the join at most. Both sides are written first: a variant that very many
    names share is then split by adaptive execution.
    """
    names = materialize(name_downloads(package_index, downloads), "names")
    lowered = names.withColumn("name", F.lower("package"))
    variants = lowered.withColumn("variant", F.explode(deletion_variants(F.col("name"))))
    most = names.agg(F.max("downloads")).first()[0] or 0
    originals = materialize(variants.where(F.col("downloads") >= factor), "original-names")
    copies = materialize(variants.where(F.greatest("downloads", F.lit(1)) * factor <= most), "imitating-names")
    a, b = copies.alias("a"), originals.alias("b")
    far_more = F.col("b.downloads") >= F.greatest("a.downloads", F.lit(1)) * factor
    pairs = a.join(b, (F.col("a.variant") == F.col("b.variant")) & far_more & (F.col("a.package") != F.col("b.package")))
    pairs = pairs.where(one_edit_apart(F.col("a.name"), F.col("b.name")))
    columns = {"package": "a.package", "original": "b.package", "package_downloads": "a.downloads", "original_downloads": "b.downloads"}
    return pairs.select(*[F.col(source).alias(name) for name, source in columns.items()]).distinct()
