"""Column expressions for object keys, storage paths, review URLs and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    startswith,
    substring_index,
    try_element_at,
    url_decode,
    url_encode,
)

# Bucket layout: review files and their summaries are stored under separate prefixes.
SCHEME = "s3://"
REVIEW_FOLDER = "raw-reviews/"
SUMMARY_FOLDER = "summaries/"
EXTENSION = ".json"

# File systems limit names to 255 bytes, so longer names are split across subfolders.
_MAX_FILE_NAME_LENGTH = 240
_CONTINUATION_MARKER = "~/~"
_SAFE_NAME_PATTERN = rf"\A(?!\.)[-.\p{{Alnum}}]{{1,{_MAX_FILE_NAME_LENGTH}}}\z"


def percent_decode(text: Column | str) -> Column:
    """Decode ``%XX`` escapes as UTF-8. A lone ``%`` is kept and invalid bytes become U+FFFD."""
    well_formed = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    # Unicode specifies one U+FFFD per byte of an encoded surrogate; Java would emit only one.
    no_surrogates = regexp_replace(well_formed, "(?i)%ED(?=%[AB])", "%FF")
    return url_decode(replace(no_surrogates, lit("+"), lit("%2B")))


def decode_key(key: Column | str) -> Column:
    """Decode a percent-encoded object key from a notification, treating ``+`` as a space."""
    return percent_decode(replace(key, lit("+"), lit(" ")))


def is_review_key(key: Column | str) -> Column:
    """Check whether an object is under the review prefix and therefore needs a summary."""
    return startswith(key, lit(REVIEW_FOLDER))


def build_object_path(bucket: Column | str, key: Column | str) -> Column:
    """Build an object's full path from its bucket and key."""
    return concat(lit(SCHEME), bucket, lit("/"), key)


def extract_bucket(path: Column | str) -> Column:
    """Extract the bucket name from a full object path."""
    return get(split(path, "/"), 2)


def product_from_path(path: Column | str) -> Column:
    """Return the file name without its last extension. Leading dots don't start an extension."""
    return regexp_replace(
        substring_index(path, "/", -1), r"(?s)\A(\.*+.+)\.[^.]*+\z", "$1"
    )


def summary_path(input_path: Column | str) -> Column:
    """Return a review file's summary path, under the summary prefix of the same bucket."""
    key = concat(lit(SUMMARY_FOLDER), product_from_path(input_path), lit(EXTENSION))
    return build_object_path(extract_bucket(input_path), key)


def extract_url_segment(url: Column | str, from_end: int) -> Column:
    """Return the n-th URL segment from the end, ignoring outer slashes; null if out of range."""
    return try_element_at(split(btrim(url, lit("/")), "/"), lit(-from_end))


def escape_name(name: Column | str) -> Column:
    """Escape a non-empty file name to prevent path traversal, hidden files and glob expansion."""
    encoded = replace(url_encode(name), lit("+"), lit("%20"))
    encoded = replace(encoded, lit("*"), lit("%2A"))
    sanitized = regexp_replace(
        regexp_replace(encoded, r"\A\.|\.(?=_)", "%2E"), r"\A_", "%5F"
    )
    escaped = regexp_replace(
        sanitized, rf"\G.{{{_MAX_FILE_NAME_LENGTH}}}(?=.)", "$0" + _CONTINUATION_MARKER
    )
    return coalesce(regexp_substr(name, lit(_SAFE_NAME_PATTERN)), escaped)


def build_product_path(folder: str, product_name: Column | str) -> Column:
    """Build the relative path of a product's file in ``folder``."""
    return concat(lit(folder), escape_name(product_name), lit(EXTENSION))


def unescape_name(escaped: Column | str) -> Column:
    """Decode a name produced by :func:`escape_name`."""
    return percent_decode(rejoin_split_names(escaped))


def rejoin_split_names(path: Column | str) -> Column:
    """Remove continuation markers from a path to rejoin long escaped names."""
    return replace(path, lit(_CONTINUATION_MARKER), lit(""))


def product_from_file(path: Column | str) -> Column:
    """Extract the product name from a path built by :func:`build_product_path`."""
    file_name = substring_index(rejoin_split_names(path), "/", -1)
    return percent_decode(left(file_name, length(file_name) - len(EXTENSION)))
