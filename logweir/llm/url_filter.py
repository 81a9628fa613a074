"""URL allowlists and blocklists, matched on short hash prefixes and verified against full digests.

The host spans from the first ``://`` to ``/``, ``?``, ``#`` or the end of the URL, with A-Z lowercased. The path spans
from there to ``?``, ``#`` or the end. A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if
its path is a prefix of the URL's. Precedence is the longest rule, then ``block`` over ``allow``, then the longer host.

A null URL, or one without ``://``, has an empty host and path and matches no rule. Candidate expansion for long URLs
is bounded by the rule lengths. IDs may be null or duplicated, and identical URLs get identical verdicts. Duplicate
rules are allowed, rules without a host are ignored, and a null path is treated as empty. Empty input produces an
empty result, and an empty rule set gives every page the default verdict.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.literals import literal_array
from logweir.functions.text import ascii_lower
from logweir.llm.lookups import column, join_lookup, with_lookup_entry
from logweir.operators.joins import prefilter_for_join
from logweir.sources.scratch import checkpoint

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (or null) and ``verdict`` to pages (``page_id``, ``url``).

    Existing columns with these names are overwritten. Shorter hash prefixes yield more candidates but the same result.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"the default must be one of {VERDICTS}, and a prefix 1 to 7 bytes"
        )
    rules = checkpoint(_with_digest(_normalize_rules(rules), prefix_bytes))
    summary = rules.agg(
        F.count("*").alias("rules"),
        F.count_if(~F.coalesce(F.col("verdict").isin(*VERDICTS), F.lit(False))).alias(
            "invalid"
        ),
        F.collect_set(F.size(F.split("host", r"\."))).alias("label_counts"),
        F.collect_set(F.length("path")).alias("path_lengths"),
    ).first()
    if summary.invalid:
        raise ValueError(
            f"{summary.invalid} rules have a verdict other than {VERDICTS}"
        )

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    address = F.struct(ascii_lower(host).alias("host"), path.alias("path"))
    expanded = _expand_url_candidates(
        pages.select(address.alias("address")),
        summary.label_counts,
        summary.path_lengths,
    )
    probes = _with_digest(expanded, prefix_bytes).select(
        "address", "prefix", F.col("digest").alias("own_digest")
    )
    candidates = join_lookup(
        prefilter_for_join(probes, rules, ["prefix"], summary.rules),
        rules,
        "prefix",
        spread_by="address",
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), "verdict", F.length("host"), rule.alias("rule")
    )
    best_matches = (
        candidates.filter("own_digest = digest")
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
    )

    joined, best_match = with_lookup_entry(
        pages,
        address,
        best_matches.select("address", "best.rule", "best.verdict"),
        "page_id",
    )
    verdict = F.coalesce(best_match.verdict, F.lit(default))
    new_columns = {
        "host": address.host,
        "path": address.path,
        "rule": best_match.rule,
        "verdict": verdict,
    }
    passthrough_columns = (
        column(name) for name in pages.columns if name.lower() not in new_columns
    )
    return joined.select(
        *passthrough_columns, *(expr.alias(name) for name, expr in new_columns.items())
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.withColumns(
        {"host": ascii_lower(F.col("host")), "path": F.coalesce("path", F.lit(""))}
    )
    return normalized.select("host", "path", "verdict").filter("host != ''").distinct()


def _expand_url_candidates(
    addresses: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each ``address`` into all pairs of host suffix and path prefix whose lengths occur in the rules."""
    host = F.col("address.host")
    path = F.col("address.path")
    suffixes = F.transform(
        literal_array(sorted(label_counts), "int"),
        lambda n: F.call_function("substring_index", host, F.lit("."), -n),
    )
    lengths = F.filter(
        literal_array(sorted(path_lengths), "int"), lambda n: n <= F.length(path)
    )
    prefixes = F.transform(lengths, lambda n: F.left(path, n))
    return addresses.withColumn(
        "host", F.explode(F.array_distinct(suffixes))
    ).withColumn("path", F.explode(prefixes))


def _with_digest(df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Add the SHA-256 ``digest`` of host and path, joined by a delimiter neither can contain, and its ``prefix``."""
    hashed = df.withColumn("digest", F.sha2(F.concat("host", F.lit("?"), "path"), 256))
    prefix = F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")
    return hashed.withColumns({"prefix": prefix, "digest": F.unhex("digest")})
