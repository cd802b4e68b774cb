"""Incrementally scan all document versions for credentials, deduplicating by content.

Each text is treated as a blob keyed by its SHA-256. A scan cache records the rule versions applied to each
blob and the match offsets; it never stores the secrets themselves. Each run scans only the (blob, rule version)
pairs missing from the cache, appends the results, and joins all findings back to every row with that
content. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from grantlens.functions.evaluation_order import bind
from grantlens.llm.corpus import join_lookup, unique_column_name, text_or_empty
from grantlens.llm.spans import merge_spans, replace_spans
from grantlens.scale.joins import lookup
from grantlens.storage.store import Store

SCANS_TABLE = "blob_scans"
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. Matches of `pattern` are leftmost, non-overlapping and non-empty.

    Capture group `group` holds the secret and must end where the match ends. Secrets shorter than `min_length`
    characters are dropped. `literal` is a prefilter that every match must contain: texts without it are skipped.
    A finding spans the secret, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    literal: str = ""
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of the rule. Changing any field causes every blob to be rescanned with this rule."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", literal="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus other credentials with published formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        # Match through the END line, across headers, indentation and escapes. If truncated, match the Base64 lines.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"|(?:[A-Za-z0-9+/=]++|[\r\n][\x20\t]*+|\\[rn])*+)",
        literal="PRIVATE KEY",
    ),
    Rule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}", literal="_"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", literal="xox"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}", literal="AIza"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}", literal="k_live_"),
    Rule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}",
        literal=".eyJ",
    ),
    Rule(
        "bearer",
        r"\bBearer ([A-Za-z0-9+/_.~=-]+)",
        group=1,
        min_length=20,
        literal="Bearer ",
    ),
    Rule("url_password", r"://[^\s:/@]*+:([^\s/@]++)(?=@)", group=1, literal="://"),
)

# Reports include an assignment's variable name in the span, whereas redaction leaves the name in place.
REPORT_RULES = tuple(replace(rule, whole_match=rule.kind == "assign") for rule in RULES)


def blob_id() -> Column:
    """Return the SHA-256 content hash of `text`, treating null as an empty string."""
    return sha2(text_or_empty(), 256)


def scan_blobs(
    versions: DataFrame, scan_cache: Store, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Update `scan_cache` with the texts in `versions` and return all cached findings for `rules`.

    Each finding has `blob_id`, `rule` (an index into `rules`), `kind`, `start` and `end` in code points, and
    `byte_start` and `byte_end`. Findings from earlier rule versions remain stored but are not returned.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("There must be a rule, and no two of one kind")
    rule_versions = lit([rule.version for rule in rules])
    blobs = versions.select(
        blob_id().alias("blob_id"),
        text_or_empty().alias("text"),
        rule_versions.alias("due"),
    )
    if scan_cache.has(SCANS_TABLE):
        scanned = (
            scan_cache.read(SCANS_TABLE)
            .groupBy("blob_id")
            .agg(flatten(collect_list("versions")).alias("done"))
        )
        pending_rules = coalesce(array_except("due", "done"), "due")
        blobs = (
            lookup(blobs, scanned, "blob_id", "left")
            .withColumn("due", pending_rules)
            .filter(size("due") > 0)
        )
    with scan_cache:
        scan_cache.append(SCANS_TABLE, _scan(blobs.dropDuplicates(["blob_id"]), rules))

    rule_index = (array_position(rule_versions, col("version")) - 1).cast("int")
    return (
        scan_cache.read(SCANS_TABLE)
        .select("blob_id", inline("findings"))
        .withColumn("rule", rule_index)
        .filter("rule >= 0")
        .withColumn("kind", get(lit([rule.kind for rule in rules]), "rule"))
        .drop("version")
    )


def find_secrets(
    versions: DataFrame, scan_cache: Store, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add a `secrets` array of (`start`, `rule`, `kind`, `end`) structs to each row, sorted by start and then rule.

    Only `text` is read, so any path and revision columns are allowed, as are duplicate rows. Spans of different
    kinds may overlap. Null or empty text yields an empty array. An existing `secrets` column is overwritten
    and all other columns are preserved. Empty input yields an empty result.
    """
    secrets = sort_array(collect_list(struct("start", "rule", "kind", "end"))).alias(
        "secrets"
    )
    joined = join_lookup(
        versions,
        blob_id(),
        scan_blobs(versions, scan_cache, rules).groupBy("blob_id").agg(secrets),
    )
    return joined.withColumn("secrets", coalesce("secrets", array()))


def redact_secrets(
    versions: DataFrame, scan_cache: Store, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Replace each merged secret span in `text` with `REDACTED`, preserving all rows, columns and null texts."""
    spans = scan_blobs(versions, scan_cache, rules).select(
        "blob_id", "byte_start", "byte_end"
    )
    spans_col = unique_column_name(versions, "spans")
    merged = merge_spans(
        spans.toDF("blob_id", "start", "end"), "blob_id"
    ).withColumnRenamed("spans", spans_col)
    redacted = replace_spans(col("text").cast("binary"), col(spans_col), REDACTED).cast(
        "string"
    )
    return (
        join_lookup(versions, blob_id(), merged)
        .withColumn("text", redacted)
        .drop(spans_col)
    )


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one scan cache row per blob. End offsets are the running sum of match and gap lengths."""
    matches = flatten(array_compact(array(*map(_matches, rules))))
    window = Window.partitionBy("blob_id", "version").orderBy("place")
    end, byte_end = col("end"), col("byte_end")
    finding = struct(
        "version",
        (end - col("chars")).alias("start"),
        end,
        (byte_end - col("bytes")).alias("byte_start"),
        byte_end,
    )
    return (
        blobs.select(
            "blob_id", "due", posexplode_outer(matches).alias("place", "match")
        )
        .select("blob_id", "due", "place", "match.*")
        .withColumns(
            {
                "end": F.sum("passed_chars").over(window),
                "byte_end": F.sum("passed_bytes").over(window),
            }
        )
        .groupBy("blob_id", col("due").alias("versions"))
        .agg(collect_list(when(col("counts"), finding)).alias("findings"))
    )


def _matches(rule: Rule) -> Column:
    """Return each match's span length and the length of text it consumes, or null if there are no matches."""
    text, pattern = col("text"), lit(rule.pattern)

    def measure_match(secret: Column, segment: Column) -> Column:
        span = segment["match"] if rule.whole_match else secret
        consumed = segment["passed"]
        return struct(
            lit(rule.version).alias("version"),
            (length(secret) >= rule.min_length).alias("counts"),
            length(span).alias("chars"),
            octet_length(span).alias("bytes"),
            length(consumed).alias("passed_chars"),
            octet_length(consumed).alias("passed_bytes"),
        )

    def build_segment(gap: Column, match: Column) -> Column:
        return struct(match.alias("match"), concat(gap, match).alias("passed"))

    def measure_all_matches(secrets: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(secrets))
        segments = zip_with(gaps, regexp_extract_all(text, pattern, 0), build_segment)
        return when(size(secrets) > 0, zip_with(secrets, segments, measure_match))

    should_scan = array_contains("due", rule.version) & text.contains(rule.literal)
    return when(
        should_scan,
        bind(regexp_extract_all(text, pattern, rule.group), measure_all_matches),
    )
