"""Match user-supplied regular expressions against text of any length."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

UNIX_LINES_FLAG = "(?d)"
MAX_RECURSIVE_LENGTH = 256

_REPEATED_GROUP = re.compile(r"\)[*+{]")
_END_ANCHOR_OR_LITERAL = re.compile(r"\$|(\\.|\[(?:\\.|[^\]\\])*\])", re.DOTALL)


def has_match(text: Column, regex: str) -> Column:
    """Check whether the text contains a match for the Java regex. Return null for null input.

    Java recurses once per repetition of a group, and a stack overflow kills the executor. For patterns with
    repeated groups only, long strings use a non-recursive engine: RE2, or Python's ``re`` if RE2 rejects the syntax.
    """
    if not _REPEATED_GROUP.search(regex):
        return text.rlike(UNIX_LINES_FLAG + regex)
    # In Java, but not in RE2, the end anchor also matches before a trailing newline.
    re2_regex = _END_ANCHOR_OR_LITERAL.sub(lambda match: match[1] or r"(?:\n?$)", regex)

    @F.arrow_udf("boolean")
    def search_long_texts(texts: pa.Array) -> pa.Array:
        try:
            return pc.match_substring_regex(texts, re2_regex)
        except pa.ArrowInvalid:
            return pa.array(
                [s and bool(re.search(regex, s, re.ASCII)) for s in texts.to_pylist()],
                pa.bool_(),
            )

    is_long = F.length(text) > MAX_RECURSIVE_LENGTH
    short_text_match = F.when(~is_long, text).rlike(UNIX_LINES_FLAG + regex)
    return F.coalesce(short_text_match, search_long_texts(F.when(is_long, text)))
