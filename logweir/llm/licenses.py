"""License detection by TF-IDF cosine similarity to templates, with inheritance through the folder hierarchy.

A file takes the license declared in its own text, falling back to the license file in its nearest ancestor folder.
A license file that matches no template is reported as ``NOASSERTION`` and overrides those higher in the tree.

Null and empty texts declare no license. Notices are detected anywhere in a text, regardless of its length. Files with
a null path neither inherit nor propagate a license. Ids and paths may be duplicated, and each row is evaluated on its
own text. Ties are broken by license, then path, in code-point order. Empty input gives an empty result.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.license_notices import NoticeFinder
from logweir.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from logweir.llm.lookups import document_key, join_lookup
from logweir.llm.text import let, sanitize_utf8
from logweir.sources.scratch import checkpoint, materialize

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser|lib))?$"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Detect the license of each row in `files` (``doc_id``, ``path``, ``text``) using (license, text) `templates`.

    Returns ``doc_id``, ``path``, ``license``, ``cosine``, ``basis`` (``own`` or ``inherited``) and ``declared_in`` (the
    declaring file's path). The last four are null if no license applies. Texts are read once. Only passages that could
    reach `min_cosine` are shuffled, once per distinct passage.
    """
    is_license_file = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    scanned = materialize(
        files.select(
            document_key("path").alias("file"),
            "path",
            is_license_file.alias("is_license_file"),
            _extract_passages(
                is_license_file, NoticeFinder(templates, min_cosine)
            ).alias("passages"),
        )
    )
    passages = scanned.select("file", F.explode("passages").alias("text")).withColumn(
        "passage", F.md5("text")
    )
    matches = _match_templates(
        passages.select("passage", "text").distinct(), templates, min_cosine
    )
    # Prefer longer notices, and rank "All rights reserved" last because it often precedes an actual license grant.
    sort_key = F.struct(
        (F.col("license") == ALL_RIGHTS_RESERVED).alias("reserved"),
        -F.col("evidence"),
        "license",
        "cosine",
    )
    declared = join_lookup(passages.drop("text"), matches, "passage", spread_by="file")
    declared = declared.groupBy("file").agg(F.min(sort_key).alias("own"))
    return _inherit_folder_licenses(
        join_lookup(scanned.drop("passages"), declared, "file", "left")
    )


def _extract_passages(is_license_file: Column, finder: NoticeFinder) -> Column:
    """Extract candidate notices from ``text``. For license files, also include the full text."""

    @F.arrow_udf("array<string>")
    def find_notices(texts: pa.Array) -> pa.Array:
        return pa.array(
            (finder.passages(text.as_py()) for text in texts), pa.list_(pa.string())
        )

    text = F.coalesce(sanitize_utf8(), F.lit(""))
    return F.array_union(
        find_notices(text), F.when(is_license_file, F.array(text)).otherwise(F.array())
    )


def _term_counts(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute sublinear TF for unigrams and bigrams, normalizing "licence" and stripping ``.0`` from versions."""
    text = F.regexp_replace(
        F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens")),
        r"(?<=\d)\.0\b",
        "",
    )

    def build_ngrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    term = F.explode(
        let(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), build_ngrams)
    ).alias("term")
    return (
        texts.select(*keys, term)
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best match (``license``, ``cosine``, ``evidence``) for each ``passage`` that reaches `min_cosine`.

    Vectors are stored as sparse (term, weight) rows, so a passage joins only to templates that share a term with it.
    IDF is computed over licenses, and out-of-vocabulary terms get the highest weight.
    """
    if not templates:
        raise ValueError("a scan needs at least one template")
    licenses, texts = zip(*templates)
    template_data = pa.table(
        {"template": range(len(texts)), "license": licenses, "text": texts}
    )
    template_data = checkpoint(
        _term_counts(
            passages.sparkSession.createDataFrame(template_data), "template", "license"
        )
    )
    doc_freq = template_data.groupBy("term").agg(
        F.count_distinct("license").alias("licenses")
    )
    tf_idf = F.col("tf") * (
        1 + F.log((1 + len(set(licenses))) / (1 + F.coalesce("licenses", F.lit(0))))
    )

    def l2_norm(key: str) -> Column:
        return F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy(key)))

    postings = template_data.join(doc_freq, "term").select(
        "term",
        "template",
        "license",
        l2_norm("template").alias("length"),
        (tf_idf / l2_norm("template")).alias("theirs"),
    )
    counts = checkpoint(_term_counts(passages, "passage"))
    vectors = join_lookup(counts, doc_freq, "term", "left", spread_by="passage")
    vectors = vectors.select(
        "passage", "term", (tf_idf / l2_norm("passage")).alias("ours")
    )
    scores = (
        join_lookup(vectors, postings, "term", spread_by="passage")
        .groupBy("passage", "template", "license", "length")
        .agg(F.expr("round(sum(ours * theirs), 6) AS cosine"))
        .filter(F.col("cosine") >= min_cosine)
    )
    best_match = F.expr(
        "min(struct(-cosine, license, cosine, round(cosine * length, 6) AS evidence)) AS best"
    )
    return (
        scores.groupBy("passage")
        .agg(best_match)
        .select("passage", "best.license", "best.cosine", "best.evidence")
    )


def _inherit_folder_licenses(files: DataFrame) -> DataFrame:
    """Resolve inherited licenses by joining each distinct folder and its ancestors to folders with a license file."""
    parts = F.array_remove(F.array_remove(F.split("path", "/"), ""), ".")
    files = materialize(
        files.withColumn(
            "folder", F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
        )
    )
    own_license = F.struct(
        F.coalesce("own.license", F.lit(UNRECOGNISED)).alias("license"),
        "own.cosine",
        "path",
    )
    folder_licenses = files.filter("is_license_file").groupBy(
        F.col("folder").alias("ancestor")
    )
    folder_licenses = folder_licenses.agg(
        F.min_by(own_license, F.struct(F.isnull("own"), "own", "path")).alias("grant")
    )
    ancestors = F.expr(
        "explode(transform(sequence(0, size(folder)), depth -> slice(folder, 1, depth))) AS ancestor"
    )
    folder_ancestors = (
        files.filter("folder IS NOT NULL")
        .select("folder")
        .distinct()
        .select("folder", ancestors)
    )
    inherited = join_lookup(
        folder_ancestors, folder_licenses, "ancestor", spread_by="folder"
    ).groupBy("folder")
    inherited = inherited.agg(F.max_by("grant", F.size("ancestor")).alias("grant"))
    declares_license = F.col("own").isNotNull() | F.col("is_license_file")
    effective_license = F.when(declares_license, own_license).otherwise(F.col("grant"))
    return join_lookup(files, inherited, "folder", "left", spread_by="file").select(
        "file.doc_id",
        "path",
        effective_license.license.alias("license"),
        effective_license.cosine.alias("cosine"),
        F.when(declares_license, "own")
        .when(F.col("grant").isNotNull(), "inherited")
        .alias("basis"),
        effective_license.path.alias("declared_in"),
    )
