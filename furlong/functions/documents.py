"""JSON document parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    md5,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from furlong.functions.text import Text, blank_to_null


def parse_json_object(body: Text) -> Column:
    """Parse exactly one JSON object as a variant; return null otherwise. A null or empty body parses as ``{}``.

    Spark's parser ignores trailing content after the first value, so the body is wrapped in an array and
    accepted only if the second element is the sentinel appended to it. The sentinel is the body's own MD5 hash,
    which the body cannot contain.
    """
    text = coalesce(blank_to_null(body), lit("{}"))
    sentinel = md5(text)
    wrapped = when(
        text.rlike(r"\A[ \t\r\n]*\{"),
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
    )

    def extract_object(parsed: Column) -> Column:
        has_sentinel = try_variant_get(parsed, "$[1]", "string") == sentinel
        return when(has_sentinel, try_variant_get(parsed, "$[0]", "variant"))

    return get(transform(array(try_parse_json(wrapped)), extract_object), 0)
