"""String expressions for identifiers, display names, URL encoding and JSON parsing."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# If the schema includes this field, it holds the raw record when any part fails to parse.
CORRUPT_RECORD_COLUMN = "_flawed_text"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# Each UUID group's prefix (including any version or variant digit) and number of hash digits.
_UUID_GROUPS = (("", 8), ("-", 4), ("-8", 3), ("-8", 3), ("-", 12))


def content_uuid(*cols: Column) -> Column:
    """Return a deterministic UUIDv8 from the columns' string values, or null if any is null.

    Values are length-prefixed before hashing, so moving text between columns changes the ID.
    """
    values = [col.cast("string") for col in cols]
    prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    digest = F.sha2(F.concat(*prefixed), 256)
    segments, start = [], 1
    for prefix, digit_count in _UUID_GROUPS:
        segments += [F.lit(prefix), F.substring(digest, start, digit_count)]
        start += digit_count
    return F.concat(*segments)


def display_name(name: Column) -> Column:
    """Replace underscores with spaces and apply title case: no_5min_GAPS becomes No 5Min Gaps."""
    spaced = F.translate(name, "_", " ")
    tokens = F.regexp_extract_all(spaced, F.lit(r"\p{L}[\p{L}\p{M}]*|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def normalize_symbol(symbol: Column) -> Column:
    """Trim surrounding spaces and convert ASCII letters to uppercase."""
    return F.translate(F.trim(symbol), string.ascii_lowercase, string.ascii_uppercase)


def url_escaped(text: Column) -> Column:
    """Percent-encode all but letters, digits and ``-._~``, for use in any URL component."""
    escaped = F.url_encode(text)
    # Spark uses HTML form encoding, which treats three characters differently.
    for form_encoded, url_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        escaped = F.replace(escaped, F.lit(form_encoded), F.lit(url_encoded))
    return escaped


def query_string(parameters: Column) -> Column:
    """Encode a map of strings as a URL query string."""

    def encode_entry(entry: Column) -> Column:
        return F.concat(
            url_escaped(entry["key"]), F.lit("="), url_escaped(entry["value"])
        )

    return F.array_join(F.transform(F.map_entries(parameters), encode_entry), "&")


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON permissively: a type mismatch nulls that field, and malformed JSON nulls all."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def has_malformed_string(text: Column) -> Column:
    """Return whether JSON text has an unterminated or badly escaped string. False for null."""
    return text.rlike(rf'\A(?:[^"]++|{_JSON_STRING})*+\z').eqNullSafe(False)


def parse_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields``, or null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content and can't distinguish malformed JSON from an object with
    missing fields. To detect both, the text is parsed as the first element of an array, followed by
    a sentinel object. The sentinel holds the hash of the input, so the input can't forge it.
    """
    checksum = F.hash(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), checksum.cast("string"), F.lit("}]")
    )
    parsed = F.array(parse_json(wrapped, f"array<struct<{fields}, _seal int>>"))
    verified = F.filter(
        parsed, lambda arr: (F.size(arr) == 2) & (F.get(arr, 1)["_seal"] == checksum)
    )
    return F.get(F.get(verified, 0), 0)


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is a single well-formed JSON object."""
    return parse_object(text, "ignored string").isNotNull()
