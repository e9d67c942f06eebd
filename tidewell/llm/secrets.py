"""Detect credentials and distinguish live secrets from examples by their frequency across owners.

A tutorial key appears under many owners, while a leaked key appears under few, so distinct
repositories and owners are counted per candidate hash across the corpus. Only built-in Spark
functions are used. Matched values are never shuffled or stored, only their hashes and positions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exists,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tidewell.functions.columns import ColumnOrName, any_of, as_column, is_true
from tidewell.llm.corpus import text_or_empty
from tidewell.operators.lookups import lookup_join
from tidewell.session import configure_session
from tidewell.storage.scratch import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule for one credential format.

    Attributes:
        pattern: A regular expression whose only capture group is the value and ends the match.
        marks: Prefilter substrings that let most texts skip the regex. Every match contains one.
        min_length: Minimum value length. Shorter matches are dropped but still consume their text.
        is_base: If true, report matches regardless of verdict. Otherwise report only live ones.
    """

    name: str
    pattern: str
    marks: tuple[str, ...] = ("",)
    min_length: int = 6
    is_base: bool = False


# Token prefixes used by common service providers.
_PROVIDER_PREFIXES = (
    "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_"
)

SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        (":", "="),
        is_base=True,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]{16,})", ("AKIA",), is_base=True),
    SecretPattern("hex", "([0-9a-f]{24,})", is_base=True),
    SecretPattern(
        "provider",
        rf"(?<![\w-])((?:{_PROVIDER_PREFIXES})[\w-]{{20,}})",
        ("_", "-", "AIza"),
    ),
    SecretPattern(
        "jwt", r"(?<![\w-])(eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,})", (".eyJ",)
    ),
    SecretPattern("bearer", r"[Bb]earer\x20++([\w+/.=~-]{20,})", ("earer ",)),
    SecretPattern("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", ("://",)),
    SecretPattern(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})",
        ("-----BEGIN",),
    ),
)
BASE_KINDS = [kind.name for kind in SECRET_PATTERNS if kind.is_base]

# Common placeholders used instead of real credentials.
_PLACEHOLDER_REGEX = (
    "(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxx|12345678"
)


def find_secrets(
    documents: DataFrame,
    repository: ColumnOrName = "doc_id",
    owner: ColumnOrName = "source",
    owner_threshold: int = 3,
    repository_threshold: int = 10,
) -> DataFrame:
    """Scan the full `text` of each document and return one row per candidate credential.

    The output columns are `doc_id`, `row_key`, `kind`, `start` and `end` (the span in code points),
    `value_bytes` (the value's UTF-8 start and end offsets), `value_hash`, `n_repositories`,
    `n_owners`, `verdict` and `is_reported`. A value is an `example` if it appears under at least
    `owner_threshold` owners, or under multiple owners in at least `repository_threshold`
    repositories. Otherwise it is `live` if it looks random, and a `placeholder` if not.

    For base kinds the span covers the full match, so an assignment's span starts at the name. For
    other kinds it covers only the value. Spans can overlap only if their kinds differ.

    Null and empty texts produce no findings. A null id, repository or owner is treated as one
    distinct value, and rows are deduplicated by id and text. Other columns are ignored.
    """
    configure_session(documents.sparkSession)
    keyed_docs = documents.select(
        "doc_id",
        row_key().alias("row_key"),
        xxhash64(as_column(repository)).alias("repository"),
        xxhash64(as_column(owner)).alias("owner"),
        text_or_empty().alias("text"),
    )
    candidates = materialize(_extract_candidates(keyed_docs))
    ownership_counts = materialize(
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash")
        .agg(
            count("*").alias("n_repositories"),
            count_distinct("owner").alias("n_owners"),
        )
    )
    n_owners = col("n_owners")
    n_repos = col("n_repositories")
    is_common = (n_owners >= owner_threshold) | (
        (n_owners > 1) & (n_repos >= repository_threshold)
    )
    verdict = (
        when(is_common, EXAMPLE).when(col("looks_live"), LIVE).otherwise(PLACEHOLDER)
    )
    occurrences = candidates.drop("repository", "owner")
    # Widely copied examples are hot keys that would skew the join.
    return (
        lookup_join(
            occurrences, ownership_counts, ["value_hash"], spread=spark_partition_id()
        )
        .distinct()
        .withColumn("verdict", verdict)
        .withColumn(
            "is_reported", col("kind").isin(BASE_KINDS) | (col("verdict") == LIVE)
        )
        .drop("looks_live")
    )


def redact(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Mask the value of each reported finding in the documents' `text`.

    Live values become `<SECRET>` and all others `<EXAMPLE>`; overlapping values share one mask.
    All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
    """
    span = struct(
        "value_bytes.start", "value_bytes.end", (col("verdict") == LIVE).alias(LIVE)
    )
    spans = (
        findings.filter("is_reported")
        .groupBy("row_key")
        .agg(sort_array(collect_list(span)).alias("spans"))
        .withColumn("reach", _prefix_scan(col("spans.end"), greatest))
        .withColumn("firsts", _overlap_group_offsets(col("spans"), col("reach")))
    )
    keyed_docs = documents.select(struct("*").alias("row"), row_key().alias("row_key"))
    data = array(text_or_empty("row.text").cast("binary"))
    text = when(isnull("spans"), col("row.text")).otherwise(
        transform(data, _mask_spans)[0]
    )
    masked_row = col("row").withField("text", text).alias("row")
    return keyed_docs.join(spans, "row_key", "left").select(masked_row).select("row.*")


def row_key() -> Column:
    """Build the key that joins findings to documents, even when ids are null or duplicated."""
    return struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text"))


def _extract_candidates(df: DataFrame) -> DataFrame:
    """Extract pattern matches, deriving offsets from the cumulative length of matches and gaps."""
    text = col("text")
    key_columns = df.drop("text").columns

    def match_pattern(kind: SecretPattern) -> Column:
        matches = struct(
            lit(kind.name).alias("kind"),
            lit(kind.min_length).alias("min_length"),
            split(text, kind.pattern).alias("gaps"),
            regexp_extract_all(text, lit(kind.pattern), 0).alias("match"),
            regexp_extract_all(text, lit(kind.pattern), 1).alias("value"),
        )
        return when(
            any_of(map(text.contains, kind.marks)) & text.rlike(kind.pattern), matches
        )

    def end_offsets(length: Callable[[Column], Column]) -> Column:
        return _prefix_scan(
            zip_with("gaps", "match", lambda a, b: length(a) + length(b)), add
        )

    value = col("value")
    span_text = when(col("kind").isin(BASE_KINDS), col("match")).otherwise(value)
    value_start = (col("byte_end") - octet_length(value)).alias("start")
    ends = end_offsets(F.length).alias("end"), end_offsets(octet_length).alias(
        "byte_end"
    )
    return (
        df.select(*key_columns, inline(array(*map(match_pattern, SECRET_PATTERNS))))
        .filter(isnotnull("kind"))
        .select(
            *key_columns,
            "kind",
            "min_length",
            inline(arrays_zip("match", "value", *ends)),
        )
        .filter(F.length(value) >= col("min_length"))
        .select(
            *key_columns,
            "kind",
            (col("end") - F.length(span_text)).alias("start"),
            "end",
            struct(value_start, col("byte_end").alias("end")).alias("value_bytes"),
            sha2(value, 256).alias("value_hash"),
            _looks_live(value).alias("looks_live"),
        )
    )


def _looks_live(value: Column) -> Column:
    """Check that a value has enough distinct characters and is not a plain word or placeholder."""
    n_distinct_chars = size(array_distinct(split(value, "")))
    is_varied = n_distinct_chars >= least(lit(8), F.length(value) / 2)
    return (
        is_varied & value.rlike("[0-9]|[a-z][A-Z]") & ~value.rlike(_PLACEHOLDER_REGEX)
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling, avoiding quadratic-time array appends."""

    def scan_step(acc: Column, step: Column) -> Column:
        def combine_at(value: Column, index: Column) -> Column:
            prev_index = index - F.pow(lit(2), step).cast("int")
            return when(
                prev_index >= 0, combine(get(acc, prev_index), value)
            ).otherwise(value)

        return transform(acc, combine_at)

    steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(steps, values, scan_step)


def _overlap_group_offsets(spans: Column, max_ends: Column) -> Column:
    """Return the indices of spans that overlap no earlier span, followed by the span count."""

    def is_group_start(index: Column) -> Column:
        return ~is_true(get(spans, index)["start"] < get(max_ends, index - 1))

    return F.filter(sequence(lit(0), size(spans)), is_group_start)


def _mask_spans(data: Column) -> Column:
    """Mask each group of overlapping spans. Slices bytes because, unlike text, seeking is O(1)."""
    spans = col("spans")
    max_ends = col("reach")
    group_offsets = col("firsts")

    def mask_group(group_start: Column, group_index: Column) -> Column:
        start = zeroifnull(get(max_ends, group_start - 1))
        end = coalesce(get(spans, group_start)["start"], F.length(data))
        span_indices = sequence(group_start, get(group_offsets, group_index + 1) - 1)
        is_live = exists(span_indices, lambda index: get(spans, index)[LIVE])
        mask = when(is_live, "<SECRET>").when(~is_live, "<EXAMPLE>").otherwise("")
        return concat(substring(data, start + 1, end - start).cast("string"), mask)

    return array_join(transform(group_offsets, mask_group), "")
