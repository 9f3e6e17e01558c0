"""LLM prompt templates and response parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    replace,
    size,
    split,
    upper,
    when,
)

from starsift.functions.ratings import NEGATIVE, POSITIVE
from starsift.functions.text import strip

# Maps each summary category to its sentiment. Neutral keywords are never summarised.
PROS, CONS = "Pros", "Cons"
CATEGORY_TO_SENTIMENT = {PROS: POSITIVE, CONS: NEGATIVE}

# The exact prompt template (placeholders: category, keywords, uppercase category), the
# keyword separator, and the error line stored when a model call fails.
PROMPT_TEMPLATE = (
    "\n"
    "    You are a helpful assistant who summarizes customer feedback.\n"
    "    Based on the following highly relevant keywords extracted from many customer reviews,"
    " generate a bulleted list of the main %s.\n"
    "    The summary should be concise, easy to read, and written in a natural tone.\n"
    "\n"
    "    KEYWORDS:\n"
    "    ---\n"
    "    %s\n"
    "    ---\n"
    "    \n"
    "    SUMMARY OF %s:\n"
    "    "
)
KEYWORD_SEPARATOR = ", "
ERROR_PREFIX = "Could not generate summary due to an API error: "
NO_REPLY = "no reply"

# Prompt for merging partial summaries (placeholders: category, partial lists, uppercase category).
MERGE_TEMPLATE = (
    "\n"
    "    The lists below each cover a part of the %s that buyers name for one product.\n"
    "    Merge them into one concise bulleted list, dropping repeats. Earlier lists matter more.\n"
    "\n"
    "    LISTS:\n"
    "    ---\n"
    "    %s\n"
    "    ---\n"
    "\n"
    "    SUMMARY OF %s:\n"
    "    "
)


def sentiment_to_category(sentiment: Column) -> Column:
    """Map a sentiment to its summary category, or null for neutral."""
    return when(sentiment == POSITIVE, PROS).when(sentiment == NEGATIVE, CONS)


def join_keywords(keywords: Column | str) -> Column:
    """Join a keyword array into one string for a prompt; a null array yields ''."""
    return concat_ws(KEYWORD_SEPARATOR, keywords)


def build_prompt(category: Column | str, keywords: Column | str) -> Column:
    """Build the prompt for a category from its joined keyword string."""
    return format_string(PROMPT_TEMPLATE, category, keywords, upper(category))


def build_merge_prompt(
    category: Column | str, partial_summaries: Column | str
) -> Column:
    """Build the prompt for merging an array of partial summaries."""
    joined_summaries = array_join(partial_summaries, "\n\n")
    return format_string(MERGE_TEMPLATE, category, joined_summaries, upper(category))


def parse_reply_lines(
    response_text: Column | str, error_message: Column | str
) -> Column:
    """Split a response into lines with asterisks removed; a null response yields one error line."""
    lines = split(strip(replace(response_text, lit("*"), lit(""))), "\n")
    error_line = concat(lit(ERROR_PREFIX), coalesce(error_message, lit(NO_REPLY)))
    return coalesce(lines, array(error_line))


def is_error_line(line: Column) -> Column:
    """Check whether a summary line records a failed model call."""
    return line.startswith(ERROR_PREFIX)


def has_failed(lines: Column | str) -> Column:
    """Check whether a list of pros or cons consists of a single error line."""
    return (size(lines) == 1) & is_error_line(get(lines, 0))


def join_lines(lines: Column | str) -> Column:
    """Join summary lines with newlines, or return null if there are none."""
    return when(size(lines) > 0, array_join(lines, "\n"))
