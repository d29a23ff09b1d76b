"""Licence detection for every file in a collection of repositories, using native Spark operations.

Headers and licence files are matched against templates by the cosine similarity of their sparse TF-IDF vectors,
computed with a join on terms. A file that declares no licence inherits one from the nearest ancestor directory that
contains a licence file.
"""

import tomllib
from functools import reduce
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from gigboard.functions.arrays import let, integers, once
from gigboard.llm.rows import pack_other_columns
from gigboard.workspace import prepare_for_skew_join, stage

UNRECOGNISED_LICENSE = "NOASSERTION"
RESULT_COLUMNS = ("license", "similarity", "evidence", "license_path")

# Matches common licence file names such as LICENSE, COPYING.txt or LICENSE-MIT, but not license.py.
_LICENSE_FILE_PATTERN = r"(?i)\A(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?\z"
# A passage is considered licence-related if it contains any of these keywords.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "cc0",
    "warrant",
)
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\R?)++"
_DELIMITED_BLOCK_PATTERN = (
    r"""(?s)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|("{3}|'{3}).*?(?:\1|\z)"""
)
_SPDX_PATTERN = r"(?i)SPDX-License-Identifier:[ \t]*+([\w(][\w.+():\t -]*?)(?=[ \t]*+(?:-->|[^\w.+():\t -]|\z))"
_SPDX_SUFFIX_PATTERN = r"(?:-only|-or-later|\+)?\.?\z"

# Match kinds in ascending priority: a bare rights-reserved notice, a template match with an unknown version number,
# a template match, and an SPDX declaration.
_FALLBACK, _OTHER_VERSION, _WORDING, _DECLARED = range(4)


def load_built_in_templates(spark: SparkSession) -> DataFrame:
    """Load common licence notices as `(license, text, fallback)`. A fallback applies only if nothing else matches."""
    definitions = tomllib.loads(
        (package_files(__package__) / "license_templates.toml").read_text("utf-8")
    )
    rows = [
        struct(lit(name), lit(text), lit(entry.get("fallback", False)))
        for name, entry in definitions.items()
        for text in entry["texts"]
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rows)))
        .toDF("license", "text", "fallback")
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.8
) -> DataFrame:
    """Detect the licence of each `(repo, path, text)` row, replacing `text` with `RESULT_COLUMNS`.

    Headers are the comments, docstrings, paragraphs and lines that contain a licence keyword, anywhere in the file.
    Licence files are also matched in full. `license` comes from the template with the highest `similarity`, provided
    it is at least `min_similarity` and the passage contains the template's version number. Ties go to the name that
    sorts last. An SPDX declaration takes precedence over any template match. `evidence` is `header`, `license file` or
    `inherited`, and `license_path` is the file containing that evidence.

    A file that declares a licence never inherits one. It gets `NOASSERTION` if it declares a different version of a
    known licence, or if its SPDX lines name anything other than exactly one known licence. An unmatched licence file
    also gets `NOASSERTION`, which files below it inherit, since it overrides any licence in a parent directory.

    Every input row, including duplicates, produces one output row, with nulls if no licence is found. A null text has
    no headers, and a row with a null repository or path neither inherits nor propagates a licence. Other columns are
    preserved unless their names collide with the result columns.
    """
    if templates is None:
        templates = load_built_in_templates(files.sparkSession)
    path_segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_license_file = coalesce(
        substring_index("path", "/", -1).rlike(_LICENSE_FILE_PATTERN), lit(False)
    )
    scanned = stage(
        files.select(
            pack_other_columns(files, "text", *RESULT_COLUMNS).alias("row"),
            monotonically_increasing_id().alias("file"),
            "repo",
            "path",
            let(
                path_segments,
                lambda parts: F.slice(
                    parts, 1, greatest(array_size(parts) - 1, lit(0))
                ),
            ).alias("folder"),
            is_license_file.alias("is_license_file"),
            _extract_passages(col("text"), is_license_file).alias("passages"),
        ),
        "passages",
    )

    # Many files share the same header, so deduplicate passages and match each only once.
    passages = scanned.select("file", explode("passages").alias("text")).withColumn(
        "key", sha2("text", 256)
    )
    passage_matches = _match_templates(
        passages.select("key", "text").distinct(), templates, min_similarity
    )
    file_matches = (
        passages.drop("text")
        .join(prepare_for_skew_join(passage_matches), "key")
        .select("file", "match")
    )
    best_matches = (
        file_matches.union(_match_spdx_declarations(scanned, templates))
        .groupBy("file")
        .agg(F.max("match").alias("match"))
    )
    unrecognised = _match_struct(
        lit(_FALLBACK), lit(None).cast("double"), lit(UNRECOGNISED_LICENSE)
    )
    matched = stage(
        scanned.drop("passages")
        .join(best_matches, "file", "left")
        .withColumn(
            "match", coalesce("match", when(col("is_license_file"), unrecognised))
        )
        .withColumn("match", col("match").withField("path", col("path"))),
        "matches",
    )

    resolved_match = coalesce("match", "above")
    evidence = (
        when(col("is_license_file"), "license file")
        .when(col("match").isNotNull(), "header")
        .when(col("above").isNotNull(), "inherited")
    )
    values = (
        resolved_match["license"],
        resolved_match["similarity"],
        evidence,
        resolved_match["path"],
    )
    with_inherited = matched.join(
        prepare_for_skew_join(_find_nearest_license_files(matched)),
        ["repo", "folder"],
        "left",
    )
    return with_inherited.select(
        "row.*", *(value.alias(name) for value, name in zip(values, RESULT_COLUMNS))
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    def has_keyword(passage: Column) -> Column:
        return let(
            lower(passage),
            lambda lowered: reduce(
                lambda a, b: a | b, map(lowered.contains, _LICENSE_KEYWORDS)
            ),
        )

    blocks = (
        regexp_extract_all(text, lit(pattern), 0)
        for pattern in (_COMMENT_BLOCK_PATTERN, _DELIMITED_BLOCK_PATTERN)
    )
    paragraphs = split(text, r"(?>\R)\s*\R")
    headers = F.filter(concat(*blocks, paragraphs, split(text, r"\R")), has_keyword)
    license_file_passages = concat(headers, paragraphs, array(text))
    return array_distinct(
        when(is_license_file, license_file_passages).when(has_keyword(text), headers)
    )


def _match_spdx_declarations(scanned: DataFrame, templates: DataFrame) -> DataFrame:
    """Return `(file, match)` for files with SPDX lines. Identifiers are matched exactly, never by similarity."""

    def extract_identifiers(passage: Column) -> Column:
        raw_identifiers = regexp_extract_all(passage, lit(_SPDX_PATTERN), 1)
        return transform(
            raw_identifiers,
            lambda name: regexp_replace(lower(name), _SPDX_SUFFIX_PATTERN, ""),
        )

    declared = array_join(
        array_distinct(flatten(transform("passages", extract_identifiers))), " and "
    )
    known_licenses = prepare_for_skew_join(
        templates.select(lower("license").alias("declared"), "license").distinct()
    )
    similarity = when(col("license").isNotNull(), 1.0)
    name = coalesce("license", lit(UNRECOGNISED_LICENSE))
    files = scanned.select("file", once(declared).alias("declared")).filter(
        "declared != ''"
    )
    return files.join(known_licenses, "declared", "left").select(
        "file", _match_struct(lit(_DECLARED), similarity, name)
    )


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Replace `text` with one row per `term` and its log-scaled `tf`. `Licence v2.0` tokenizes to license, v and 2."""
    normalized = regexp_replace(
        replace(lower("text"), lit("licenc"), lit("licens")), r"(?<=\d)\.0\b", ""
    )
    terms = regexp_extract_all(normalized, lit(r"\p{L}++|\d++(?:\.\d++)*+"), 0)
    exploded = texts.withColumn("term", explode(terms)).drop("text")
    return exploded.groupBy(*exploded.columns).agg((1 + log(count("*"))).alias("tf"))


def _match_templates(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best `(key, match)` for each `(key, text)` passage that reaches `min_similarity` with a template.

    IDF is computed over the templates only, so a file's result does not depend on other files. An out-of-vocabulary
    term, such as a copyright holder's name, gets the same minimum IDF as a term that appears in every template.
    """
    version_number = regexp_extract("license", r"-(\d+(?:\.\d+)*?)(?:\.0)?\z", 1)
    version = when(
        (version_number != "") & col("text").contains(version_number), version_number
    ).alias("version")
    template = struct(
        "license",
        coalesce("fallback", lit(False)).alias("fallback"),
        version,
        xxhash64("text"),
    )
    templates = templates.filter("license IS NOT NULL AND text IS NOT NULL").select(
        template.alias("template"), "text"
    )
    template_terms = _term_frequencies(templates.distinct())
    idf = 1 + log(
        (1 + templates.distinct().count())
        / (1 + count("*").over(Window.partitionBy("term")))
    )
    inverted_index = stage(
        template_terms.withColumn("idf", idf)
        .withColumn("weight", _l2_normalize(col("tf") * col("idf"), "template"))
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "weight")).alias("postings"))
        .coalesce(1),
        "template-terms",
    )
    similarities = (
        _term_frequencies(passages)
        .join(inverted_index, "term", "left")
        .withColumn(
            "own_weight", _l2_normalize(col("tf") * coalesce("idf", lit(1.0)), "key")
        )
        .select("key", "term", "own_weight", inline("postings"))
        .groupBy("key", "template")
        .agg(
            # Round so that ties do not depend on floating-point summation order.
            F.round(F.sum(col("own_weight") * col("weight")), 9).alias("similarity"),
            bool_and(col("term") != col("template.version")).alias("lacks_version"),
        )
        .filter(col("similarity") >= min_similarity)
    )
    lacks_version = col("lacks_version")
    kind = (
        when(col("template.fallback"), _FALLBACK)
        .when(lacks_version, _OTHER_VERSION)
        .otherwise(_WORDING)
    )
    match = _match_struct(
        kind,
        col("similarity"),
        when(lacks_version, UNRECOGNISED_LICENSE).otherwise(col("template.license")),
    )
    return similarities.groupBy("key").agg(F.max(match).alias("match"))


def _find_nearest_license_files(matched: DataFrame) -> DataFrame:
    """Return `(repo, folder, above)`, where `above` is the best match among the folder's nearest licence files."""
    license_files = matched.filter("is_license_file").groupBy(
        "repo", col("folder").alias("ancestor")
    )
    depths = integers(lit(0), array_size("folder"))
    ancestors = transform(depths, lambda depth: F.slice("folder", 1, depth))
    return (
        matched.select("repo", "folder")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
        .join(
            prepare_for_skew_join(license_files.agg(F.max("match").alias("match"))),
            ["repo", "ancestor"],
        )
        .groupBy("repo", "folder")
        .agg(max_by("match", array_size("ancestor")).alias("above"))
    )


def _match_struct(kind: Column, similarity: Column, name: Column) -> Column:
    """Build a match struct with its fields ordered so that `max` selects the preferred match."""
    return struct(
        kind.alias("kind"), similarity.alias("similarity"), name.alias("license")
    )


def _l2_normalize(weight: Column, partition_col: str) -> Column:
    return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(partition_col)))
