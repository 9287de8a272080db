"""Hourly error log counts, with sample messages or grouped by learned message template."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

from signalyard.functions import named_columns
from signalyard.functions.records import IS_ERROR_LOG
from signalyard.operators.latency import with_hour_bucket
from signalyard.scaling.ranking import top_n_per_group
from signalyard.scaling.skew import join_lookup_table
from signalyard.scratch import materialize

LOG_ERRORS_KEY = ("bucket_start", "service_name", "severity_text")
SAMPLE_SIZE = 10
WILDCARD = "<*>"

# Each key has one row per unmerged write, so collect_list only holds a few sample arrays.
LOG_ERRORS_MERGE_AGGS = {
    "error_count": "sum(error_count)",
    "sample_messages": (
        f"slice(flatten(sort_array(collect_list(sample_messages))), 1, {SAMPLE_SIZE})"
    ),
}

# Matches an alphanumeric token containing a digit, such as a number or an ID. Possessive
# quantifiers prevent backtracking, keeping matching linear on long log bodies.
_NUMBER_OR_ID_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"

# Matches the rest of a partially masked address, date or UUID, including letter-only hex groups.
_ID_FRAGMENT_PATTERN = (
    r"\b[a-fA-F]{4,}+-(?=<\*>)|(?<=<\*>)(?:[-.:,]<\*>|-[a-fA-F]{4,}+\b)++"
)


def count_hourly_log_errors(logs: DataFrame) -> DataFrame:
    """Count error logs per hour, service and severity text, and keep the first ten bodies."""
    errors = with_hour_bucket(logs.filter(IS_ERROR_LOG))
    counts = errors.groupBy(*LOG_ERRORS_KEY).agg(*named_columns(error_count="count(*)"))
    samples = (
        top_n_per_group(errors, LOG_ERRORS_KEY, ["time_unix_nano", "body"], SAMPLE_SIZE)
        .groupBy(*LOG_ERRORS_KEY)
        .agg(
            *named_columns(
                sample_messages="sort_array(collect_list(struct(place, body))).body"
            )
        )
    )
    return counts.join(samples, list(LOG_ERRORS_KEY))


def count_hourly_error_templates(logs: DataFrame, min_variants: int = 5) -> DataFrame:
    """Count error logs per hour, service and message template, with one example each.

    A template is a log body with variable tokens masked as ``<*>``. Numbers and IDs are always
    masked; other tokens are masked when at least ``min_variants`` distinct values occur in the
    same context. Consecutive lines that are identical after masking are collapsed, so stack
    traces of any depth share a template.
    """
    masked_body = regexp_replace("body", _NUMBER_OR_ID_PATTERN, WILDCARD)
    masked_body = regexp_replace(masked_body, _ID_FRAGMENT_PATTERN, "")
    normalized_body = regexp_replace(masked_body, r"[^\S\n]+", " ").alias("shape")
    group_keys = ("bucket_start", "service_name")

    message_counts = materialize(
        with_hour_bucket(logs.filter(IS_ERROR_LOG))
        .groupBy(*group_keys, normalized_body)
        .agg(*named_columns(error_count="count(*)", example_message="min(body)"))
    )
    templates = learn_templates(message_counts.select("shape").distinct(), min_variants)
    return (
        join_lookup_table(message_counts, templates, ["shape"], "inner")
        .groupBy(*group_keys, "template")
        .agg(
            *named_columns(
                error_count="sum(error_count)", example_message="min(example_message)"
            )
        )
    )


def learn_templates(normalized_df: DataFrame, min_variants: int) -> DataFrame:
    """Map each distinct normalized message (``shape``) to its ``template``.

    A token's context (``place``) is a hash of its position, its neighbors, and its line's token
    count and first token. Counting distinct tokens per context avoids pairwise comparison of
    messages.
    """
    context_hash = """if(size(line) = 1, NULL, xxhash64(
        size(line), i, if(i > 0, line[0], ''), get(line, i - 1), get(line, i + 1)
    ))"""
    tokenized_lines = f"""transform(
        transform(split(shape, '\\n'), text -> split(trim(text), ' ')),
        line -> transform(line, (text, i) -> named_struct('text', text, 'place', {context_hash}))
    )"""
    messages = normalized_df.select(
        "shape", *named_columns(shape_id="md5(shape)", lines=tokenized_lines)
    )
    tokens = messages.selectExpr("shape_id", "inline(flatten(lines))").filter(
        "place IS NOT NULL"
    )
    variable_contexts = (
        tokens.groupBy("place")
        .agg(*named_columns(variants="count(DISTINCT text)"))
        .filter(f"variants >= {min_variants:d}")
    )
    contexts_to_mask = (
        join_lookup_table(tokens, variable_contexts, ["place"], "left_semi")
        .groupBy("shape_id")
        .agg(*named_columns(places="collect_set(place)"))
    )
    masked_token = f"if(array_contains(places, word.place), '{WILDCARD}', word.text)"
    masked_lines = f"transform(lines, line -> array_join(transform(line, word -> {masked_token}), ' '))"
    deduplicated_lines = (
        "filter(blanked, (line, i) -> NOT line <=> get(blanked, i - 1))"
    )
    return (
        messages.join(contexts_to_mask, "shape_id", "left")
        .select("shape", *named_columns(blanked=masked_lines))
        .select(
            "shape", *named_columns(template=f"array_join({deduplicated_lines}, '\\n')")
        )
    )
