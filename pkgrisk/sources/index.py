"""Package listings: raw index text and the current listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_name, utc_date, version_key

# A record ends at one or more blank (empty or white-space only) lines.
_RECORD_SEPARATOR = r"\r?\n(?:[ \t]*\r?\n)+"
# A line that starts with white space continues the previous field.
_CONTINUATION = r"\r?\n[ \t]+"


def _field(record, name: str):
    """Value of field ``name`` in a record whose continuations are joined."""
    pattern = rf"(?m)^{name}:(.*)$"
    return F.when(record.rlike(pattern), clean_name(F.regexp_extract(record, pattern, 1)))


def parse_index_text(index_files: DataFrame) -> DataFrame:
    """Parse raw index files into one row per package record.

    Input: ``(repository, fetched_at, body)`` where ``body`` holds records in
    ``Field: value`` form separated by blank lines. Output: distinct
    ``(repository, fetched_at, package, version, imports)`` over records with
    a ``Package`` field. ``imports`` is the comma list of the ``Imports``
    field (continuation lines included), trimmed, empty items dropped, and an
    empty array when the field is absent.
    """
    records = index_files.select(
        "repository",
        "fetched_at",
        F.explode(F.split(F.col("body"), _RECORD_SEPARATOR)).alias("record"),
    ).withColumn("record", F.regexp_replace("record", _CONTINUATION, " "))
    imports_raw = _field(F.col("record"), "Imports")
    parsed = records.select(
        "repository",
        "fetched_at",
        _field(F.col("record"), "Package").alias("package"),
        _field(F.col("record"), "Version").alias("version"),
        F.when(
            imports_raw.isNull(), F.array().cast("array<string>")
        )
        .otherwise(
            F.filter(
                F.transform(F.split(imports_raw, ","), lambda x: clean_name(x)),
                lambda x: x != F.lit(""),
            )
        )
        .alias("imports"),
    ).where(F.col("package").isNotNull())
    return parsed.groupBy("repository", "fetched_at", "package", "version").agg(
        F.min("imports").alias("imports")
    )


def index_listings(parsed: DataFrame) -> DataFrame:
    """One row per (repository, listing date, package) with its highest version.

    A listing is all index files of a repository fetched on the same UTC day.
    A package listed twice takes its highest non-null version.
    """
    return (
        parsed.withColumn("listing", utc_date("fetched_at"))
        .groupBy("repository", "listing", "package")
        .agg(
            F.max(
                F.when(
                    F.col("version").isNotNull(),
                    F.struct(version_key("version").alias("k"), F.col("version").alias("v")),
                )
            )["v"].alias("version")
        )
    )


def current_package_index(package_index: DataFrame) -> DataFrame:
    """Reduce the listing to one row per (repository, package).

    Keeps the highest non-null version (compared part by part as integers)
    and takes ``index_row_id``, ``license`` and ``published_at`` from the row
    holding it; ties and all-null versions go to the smallest
    ``index_row_id``. ``listings`` counts the input rows of the pair.

    A single grouped aggregation of a struct maximum: Spark combines it
    map-side, so a package listed many times costs no more than one row per
    task before the shuffle.
    """
    best = F.max(
        F.struct(
            version_key("version").alias("k"),
            (-F.col("index_row_id")).alias("neg_id"),
            F.col("version").alias("version"),
            F.col("index_row_id").alias("index_row_id"),
            F.col("license").alias("license"),
            F.col("published_at").alias("published_at"),
        )
    )
    return (
        package_index.withColumn("package", clean_name("package"))
        .groupBy("repository", "package")
        .agg(best.alias("b"), F.count(F.lit(1)).alias("listings"))
        .select(
            "repository",
            "package",
            F.col("b.version").alias("version"),
            F.col("b.index_row_id").alias("index_row_id"),
            F.col("b.license").alias("license"),
            F.col("b.published_at").alias("published_at"),
            "listings",
        )
    )


def highest_versions(package_index: DataFrame) -> DataFrame:
    """``(repository, package, version)``: highest non-null listed version per pair."""
    return (
        package_index.withColumn("package", clean_name("package"))
        .groupBy("repository", "package")
        .agg(
            F.max(
                F.when(
                    F.col("version").isNotNull(),
                    F.struct(version_key("version").alias("k"), F.col("version").alias("v")),
                )
            )["v"].alias("version")
        )
    )


def resolve_refs(names: DataFrame, package_index: DataFrame) -> DataFrame:
    """Turn ``(repository, package)`` names into package references.

    ``listed`` tells whether the pair is in the listing, ``version`` is its
    highest listed version (NULL when unlisted or never versioned) and
    ``source`` is ``'index'`` or ``'unlisted'``.
    """
    listed = highest_versions(package_index).withColumn("listed", F.lit(True))
    return (
        names.select("repository", clean_name("package").alias("package"))
        .distinct()
        .join(listed, ["repository", "package"], "left")
        .select(
            "repository",
            "package",
            F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
            "version",
            F.when(F.col("listed"), F.lit("index")).otherwise(F.lit("unlisted")).alias("source"),
        )
    )


def package_universe(package_index: DataFrame) -> DataFrame:
    """Distinct ``(repository, package)`` of the listing, names trimmed."""
    return package_index.select("repository", clean_name("package").alias("package")).distinct()


def direct_imports(package_index: DataFrame) -> DataFrame:
    """Edges ``(package, dependency)``: union of imports over a package's listings.

    Names and import items are trimmed; the repository is ignored; empty
    items are dropped.
    """
    return (
        package_index.select(
            clean_name("package").alias("package"),
            F.explode("imports").alias("dependency"),
        )
        .withColumn("dependency", clean_name("dependency"))
        .where(F.col("dependency").isNotNull() & (F.col("dependency") != ""))
        .distinct()
    )


def index_version_changes(listings: DataFrame) -> DataFrame:
    """Compare each listing of a repository with the one before it.

    ``listings`` holds ``(repository, listing, package, version)`` with one
    row per package and listing. For every listing after a repository's
    first, each package in it or in the previous listing gets ``added``,
    ``removed``, ``upgraded``, ``downgraded``, ``same``, or ``unknown`` when
    a version is missing.

    ``listings`` is written once to the shared work folder and read by the
    calendar and both sides of the comparison, so the raw
    index text behind it is parsed once.
    """
    from pyspark.sql import Window

    from ..tables import materialize

    listings = materialize(listings, "index-listings")
    cal = listings.select("repository", "listing").distinct()
    w = Window.partitionBy("repository").orderBy("listing")
    cal = cal.select(
            "repository",
            "listing",
            F.lag("listing").over(w).alias("prev_listing"),
            F.lead("listing").over(w).alias("next_listing"),
        )
    new = (
        listings.join(cal, ["repository", "listing"], "inner")
        .where(F.col("prev_listing").isNotNull())
        .select("repository", "listing", "package", F.col("version").alias("new_version"), F.lit(True).alias("_in_new"))
    )
    old = (
        listings.join(cal, ["repository", "listing"], "inner")
        .where(F.col("next_listing").isNotNull())
        .select(
            "repository",
            F.col("next_listing").alias("listing"),
            "package",
            F.col("version").alias("old_version"),
            F.lit(True).alias("_in_old"),
        )
    )
    both = old.join(new, ["repository", "listing", "package"], "full_outer")
    ko, kn = version_key("old_version"), version_key("new_version")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(F.col("old_version").isNull() | F.col("new_version").isNull(), F.lit("unknown"))
        .when(kn > ko, F.lit("upgraded"))
        .when(kn < ko, F.lit("downgraded"))
        .otherwise(F.lit("same"))
    )
    return both.select("repository", "listing", "package", "old_version", "new_version", change.alias("change"))
