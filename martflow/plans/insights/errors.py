"""Group error messages by cause, defined as the message with its variable parts masked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.plans.audit.results import UNKNOWN_ERROR

_WORD_CHAR = r"[\p{L}\p{M}\p{N}_]"
_TOKEN_START = rf"(?<!{_WORD_CHAR})"

# Applied in order. Messages that differ only in these parts have the same cause.
_MASKS = (
    # Indented stack trace lines: prefixed with an arrow or a bar, or in Java or Python format.
    (r"""(?m)^[ \t]++(?:[\p{S}|#]|at |File "|\.\.\. ).*+""", ""),
    # Quoted values. An apostrophe inside a word is not treated as an opening quote.
    (
        rf"""{_TOKEN_START}'[^'\n]*+'|"[^"\n]*+"|`[^`\n]*+`|«[^«»\n]*+»|“[^“”\n]*+”""",
        "<value>",
    ),
    # URLs, Windows paths and absolute paths.
    (r"(?<!\S)(?:\w++://|[A-Za-z]:\\|/(?=\w))\S*+", "<path>"),
    (r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b", "<id>"),
    (rf"{_TOKEN_START}\d++(?:[.,:-]\d++)*+(?!{_WORD_CHAR})", "<n>"),
    # Qualified names, and identifiers with an underscore.
    (rf"{_TOKEN_START}{_WORD_CHAR}++(?:\.{_WORD_CHAR}++)++", "<name>"),
    (rf"{_TOKEN_START}[\p{{L}}\p{{M}}\p{{N}}]*+_{_WORD_CHAR}*+", "<name>"),
    # Digits within codes such as E4103.
    (r"\d++", "<n>"),
    (r"\s++", " "),
)


def normalize_error_message(message: Column) -> Column:
    """Strip stack traces from the message and mask values, paths, numbers and names."""
    for pattern, placeholder in _MASKS:
        message = F.regexp_replace(message, pattern, placeholder)
    trimmed = F.trim(F.coalesce(message, F.lit("")))
    return F.regexp_replace(trimmed, r"\A\z", UNKNOWN_ERROR)


def group_by_cause(results: DataFrame) -> DataFrame:
    """Return each cause with a stable id, its error, run and model counts, and shortest message."""
    errors = results.filter("status = 'error'").dropDuplicates(["run_id", "result_no"])
    shortest_message = (
        "min(struct(length(message), message)) FILTER (WHERE message != '')"
    )
    return (
        errors.groupBy(normalize_error_message(F.col("message")).alias("cause"))
        .agg(
            F.expr("count(*) AS error_count"),
            F.expr("count(DISTINCT run_id) AS run_count"),
            F.expr("count(DISTINCT model_name) AS model_count"),
            F.expr(shortest_message)["message"].alias("example_message"),
        )
        .selectExpr("left(sha2(cause, 256), 16) AS cause_id", "*")
    )
