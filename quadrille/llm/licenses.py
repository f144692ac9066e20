"""Detects the licence of each file using only native Spark expressions.

Texts and templates are sparse TF-IDF vectors of unigrams and bigrams, joined on term to compute cosine similarity.
A licence file is scored as a whole. For any other file, the full text and each comment block, paragraph and
sentence are scored if they contain a licence keyword; the longest of these *passages* that matches a licence is
used. A file without its own notice inherits from the licence file in the nearest enclosing directory.

Passages are deduplicated, so a header shared by many files is scored once. Results are materialized before they
are joined back to files, so that both sides get a fresh shuffle in which adaptive query execution can split
partitions skewed by a common header or a large directory.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    ifnull,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from quadrille.llm.frames import let, literal_rows, literal_table
from quadrille.llm.license_templates import PROPRIETARY, TEMPLATES
from quadrille.sources.storage import materialize

UNRECOGNISED = "NOASSERTION"
MAX_TEMPLATE_CHARS = 2_000_000
# A template with more words than this is treated as a full licence text rather than a notice.
_NOTICE_WORDS = 100
_LICENSE_KEYWORDS = (
    "licen",
    "rights reserved",
    "released under",
    "redistribut",
    "permission",
    "public domain",
    "creative commons",
)
_COMMENT_BLOCK = (
    r"(?m)(?:^[ \t]*+(?:#|//|--|;|%).*+\R?)++|(?s:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z))"
)
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;%-]*+\n"
_SENTENCE_BREAK = r"\n\s*+|(?<=[a-z0-9)]{2}[.!?]|\.[0-9]\.| [0-9]\.) +(?=\p{Lu})"
_LICENSE_NEGATION = r"(?i)(?:\b(?:not|never|no longer)|n't) (?:been )?(?:licen[sc]ed|released|available) under(?:[^.\n]|\.\S)*+"
_SPDX_ID = r"\(*+[A-Za-z0-9](?:[\w+-]|\.\w)*+\)*+"
_SPDX_TAG = (
    rf"SPDX-License-Identifier:[ \t]*+({_SPDX_ID}(?: (?:AND|OR|WITH) {_SPDX_ID})*+)"
)
# A name with a suffix must be uppercase, and only text file extensions are allowed: license_utils.py is source code.
_LICENSE_FILE = (
    r"(^|/)((?i:(un|mit-)?licen[sc]e|copying)|(LICEN[SC]E|COPYING)([-_]|\.(?=[A-Z]))[\w+-]*(\.\d[\w+-]*)*)"
    r"(?i:\.(txt|md|rst|lesser))?$"
)


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
    min_text_similarity: float = 0.8,
    min_margin: float = 0.01,
    key: str = "doc_id",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Detect the licence that applies to each file. Paths use ``/`` and start with a prefix unique to the repository.

    ``templates`` pairs each licence name with its full text or one of its notices. Returns one row per input row:
    ``key``, ``path``, ``license``, ``similarity`` (cosine), ``origin`` (``own``, ``inherited`` or ``none``) and
    ``license_path``, the file that declares the licence.

    A passage is a notice if its similarity to any template is at least ``min_similarity``. It matches the nearest
    licence if that licence leads all others by ``min_margin``, its version number appears in the passage and, for a
    full-text template, the similarity is at least ``min_text_similarity``. Any other notice, or an unmatched licence
    file, is ``NOASSERTION`` and overrides inherited licences. An SPDX tag is used verbatim and has the highest
    precedence, a licence grant takes precedence over a bare "all rights reserved", and negations such as
    "not licensed under" are ignored. Ties are broken by licence name.

    Null or empty text has no notice, and long text is not truncated. Null paths are excluded from inheritance.
    Rows with the same key and path, including nulls, share their best notice. Empty input returns no rows.
    Other columns are ignored.
    """
    if (
        not 0
        < sum(len(template_text) for _, template_text in templates)
        <= MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"the templates are broadcast, and must hold from 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    rows = files.select(
        struct(col(key).alias("id"), col(path).alias("path")), text
    ).toDF("file", "text")
    is_license_file = col("file.path").rlike(_LICENSE_FILE)
    passages = materialize(_extract_passages(rows, is_license_file))
    nearest = _nearest_templates(
        passages.filter("tag IS NULL").select("passage", "text").distinct(), templates
    )
    is_confident = expr(
        f"has_version AND margin >= {min_margin} AND (similarity >= {min_text_similarity} OR is_short)"
    )
    classified = nearest.select(
        "passage",
        when(is_confident, col("license")).otherwise(UNRECOGNISED),
        "similarity",
    )
    classified = materialize(
        classified.toDF("passage", "license", "similarity").filter(
            col("similarity") >= min_similarity
        )
    )
    matches = passages.join(classified, "passage", "left").filter(
        "coalesce(tag, license) IS NOT NULL"
    )
    notice_sql = "struct(nvl(tag, license) AS license, nvl(similarity, 1D) AS similarity, file.path AS license_path)"
    notices = materialize(
        _select_best_match(
            matches.withColumn("own", expr(notice_sql)), "file", "own", -length("text")
        )
    )

    unrecognised = expr(
        f"struct('{UNRECOGNISED}' AS license, 0D AS similarity, file.path AS license_path)"
    )
    file_notices = materialize(
        rows.select("file")
        .join(notices, "file", "left")
        .withColumn("own", coalesce("own", when(is_license_file, unrecognised)))
        .withColumn("directory", _directory_parts(col("file.path")))
    )
    inherited = _inherit_directory_licenses(
        file_notices.select("directory"),
        _select_best_match(file_notices.filter(is_license_file), "directory", "own"),
    )
    origin = (
        when(isnotnull("own"), "own")
        .when(isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    resolved = file_notices.join(inherited, "directory", "left").withColumn(
        "found", coalesce("own", "inherited")
    )
    result = resolved.select(
        "file.id",
        "file.path",
        "found.license",
        "found.similarity",
        origin,
        "found.license_path",
    )
    return result.toDF(key, path, "license", "similarity", "origin", "license_path")


def _has_license_keyword(text: Column) -> Column:
    return let(
        lower(text),
        lambda lowered: exists(
            lit(list(_LICENSE_KEYWORDS)), lambda keyword: lowered.contains(keyword)
        ),
    )


def _extract_passages(rows: DataFrame, is_license_file: Column) -> DataFrame:
    """Return ``file`` with either its SPDX ``tag`` or, per passage, the ``text`` and its hash as ``passage``."""

    def split_passages(text: Column) -> Column:
        blocks = regexp_extract_all(text, lit(_COMMENT_BLOCK), 0)
        parts = concat(
            array(text),
            blocks,
            split(text, _PARAGRAPH_BREAK),
            split(text, _SENTENCE_BREAK),
        )
        return when(is_license_file, array(text)).otherwise(
            array_distinct(F.filter(parts, _has_license_keyword))
        )

    def combine_tags(tags: Column) -> Column:
        bracketed = transform(
            tags, lambda tag: regexp_replace(tag, "^.* OR .*$", "($0)")
        )
        return when(size(tags) > 1, array_join(bracketed, " AND ")).otherwise(
            get(tags, 0)
        )

    tag = let(array_distinct(regexp_extract_all("text", lit(_SPDX_TAG))), combine_tags)
    tagged = rows.filter(_has_license_keyword(col("text"))).withColumn("tag", tag)
    texts = explode_outer(
        when(
            isnull("tag"),
            let(regexp_replace("text", _LICENSE_NEGATION, ""), split_passages),
        )
    )
    return tagged.withColumn("text", texts).withColumn("passage", unhex(md5("text")))


def _term_weights(text: Column) -> Column:
    """Return a struct of ``term`` and ``tf`` (sublinear term frequency) for each distinct unigram and bigram."""

    def add_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return sort_array(concat(words, array_compact(bigrams)))

    def count_terms(terms: Column) -> Column:
        def compute_frequencies(run_ends: Column) -> Column:
            def compute_tf(end: Column, run_index: Column) -> Column:
                count = end - zeroifnull(get(run_ends, run_index - 1))
                return struct(
                    terms[end - 1].alias("term"), (1 + log(count)).alias("tf")
                )

            return transform(run_ends, compute_tf)

        run_ends = transform(
            terms, lambda term, i: when(~term.eqNullSafe(get(terms, i + 1)), i + 1)
        )
        return let(array_compact(run_ends), compute_frequencies)

    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]++(?:\.[0-9]++)?"), 0)
    return let(let(words, add_bigrams), count_terms)


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], num_licenses: int
) -> DataFrame:
    """Build an inverted index of ``term``, ``idf`` and ``postings`` (the term's L2-normalized weight per template)."""
    template_rows = [
        (template_id, name, template_text, _extract_version(name, template_text))
        for template_id, (name, template_text) in enumerate(templates)
    ]
    template_table = literal_table(
        spark,
        template_rows,
        "template int, license string, text string, version string",
    )
    terms = materialize(
        template_table.select(
            "template", "license", "version", inline(_term_weights(col("text")))
        )
    )
    idf = terms.groupBy("term").agg(
        (1 + log(num_licenses / count_distinct("license"))).alias("idf")
    )
    weight = col("tf") * col("idf")
    normalized_weight = weight / sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    postings = terms.join(idf, "term").withColumns(
        {"unit": normalized_weight, "is_version": expr("term <=> version")}
    )
    posting = struct("template", "unit", "is_version")
    return postings.groupBy("term", "idf").agg(collect_list(posting).alias("postings"))


def _extract_version(name: str, template_text: str) -> str | None:
    """Return the licence's version number as written in the template text, or None if it does not appear."""
    variants = [
        variant
        for version in re.findall(r"\d+\.\d+", name)
        for variant in (version, version.removesuffix(".0"))
    ]
    return next(
        (
            word
            for word in re.findall(r"\w+(?:\.\d+)?", template_text)
            if word in variants
        ),
        None,
    )


def _nearest_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the ``license`` and cosine ``similarity`` of the nearest template for each ``passage``.

    ``margin`` is the gap to the next-best licence; ``has_version`` and ``is_short`` refer to the nearest template.
    IDF is computed over licences. Out-of-vocabulary terms contribute only to the norm of a passage's vector.
    """
    templates = sorted(templates)
    names = [name for name, _ in templates]
    index = _build_template_index(passages.sparkSession, templates, len(set(names)))
    terms = passages.select("passage", inline(_term_weights(col("text")))).join(
        broadcast(index), "term", "left"
    )
    weight = col("tf") * ifnull("idf", lit(1 + math.log(len(set(names)))))
    # Give each term an extra posting with a null template, so the same aggregation yields the passage's squared norm.
    norm_posting = struct(
        lit(None).cast("int").alias("template"),
        weight.alias("unit"),
        lit(False).alias("is_version"),
    )
    products = terms.select(
        "passage",
        "tf",
        "idf",
        inline(concat(array(norm_posting), ifnull("postings", array()))),
    )
    aggregates = F.round(F.sum(weight * col("unit")), 9).alias("dot"), bool_or(
        "is_version"
    ).alias("is_version")
    entry = struct(-col("dot"), "template", "dot", "is_version")
    by_passage = (
        products.groupBy("passage", "template")
        .agg(*aggregates)
        .groupBy("passage")
        .agg(
            F.max(when(isnull("template"), sqrt("dot"))).alias("length"),
            sort_array(collect_list(when(isnotnull("template"), entry))).alias(
                "ranked"
            ),
        )
    )

    metadata_rows = [
        (name, _extract_version(name, text) is None, len(text.split()) <= _NOTICE_WORDS)
        for name, text in templates
    ]
    metadata = literal_rows(
        metadata_rows, "license string, any_version boolean, is_short boolean"
    )
    nearest = get("ranked", 0)
    other_licenses = F.filter(
        "ranked",
        lambda other: metadata[other.template].license
        != metadata[nearest.template].license,
    )
    return by_passage.select(
        "passage",
        metadata[nearest.template].license.alias("license"),
        metadata[nearest.template].is_short.alias("is_short"),
        (metadata[nearest.template].any_version | nearest.is_version).alias(
            "has_version"
        ),
        F.round(nearest.dot / col("length"), 6).alias("similarity"),
        ((nearest.dot - zeroifnull(get(other_licenses, 0).dot)) / col("length")).alias(
            "margin"
        ),
    )


def _select_best_match(
    rows: DataFrame, group_col: str, notice_col: str, *sort_keys: Column
) -> DataFrame:
    notice = col(notice_col)
    low_priority_flags = notice.license == PROPRIETARY, notice.license == UNRECOGNISED
    order = struct(*low_priority_flags, *sort_keys, -notice.similarity, notice)
    return rows.groupBy(group_col).agg(min_by(notice, order).alias(notice_col))


def _directory_parts(path: Column) -> Column:
    """Split a file path into its directory components."""
    components = F.filter(split(path, "/"), lambda name: ~name.isin("", "."))
    return let(
        components, lambda parts: F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))
    )


def _inherit_directory_licenses(
    directories: DataFrame, directory_licenses: DataFrame
) -> DataFrame:
    """Join each distinct directory to itself and its ancestors, and keep the deepest that has a licence file."""
    depth = explode(sequence(lit(0), size("directory"))).alias("depth")
    directory_depths = directories.dropna().distinct().select("directory", depth)
    ancestors = directory_depths.withColumn(
        "ancestor", F.slice("directory", 1, col("depth"))
    )
    licensed_ancestors = ancestors.join(
        materialize(directory_licenses.toDF("ancestor", "notice")), "ancestor"
    )
    return materialize(
        licensed_ancestors.groupBy("directory").agg(
            max_by("notice", "depth").alias("inherited")
        )
    )
