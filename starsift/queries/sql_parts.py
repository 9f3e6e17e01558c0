"""Shared CTEs and expressions used to build the ``*_SQL`` reference queries."""

from starsift.functions.prompts import ERROR_PREFIX
from starsift.functions.text import STOP_WORDS

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
_STOP_LIST = ", ".join(f"'{word}'" for word in STOP_WORDS)


def strip_sql(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def to_utc_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def product_name_sql(path: str) -> str:
    """Return SQL that extracts a path's file name without its extension."""
    file_name = f"string_split({path}, '/')[-1]"
    return rf"regexp_replace({file_name}, '(?s)^(\.*[^.].*)\.[^.]*$', '\1')"


def rated_cte(source: str) -> str:
    """Build the ``rated`` CTE: reviews from ``source`` with rating, sentiment and cleaned text."""
    return rf"""
rated AS (
    SELECT *,
        try_cast(regexp_extract(
            star_rating::VARCHAR, '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]*)?[\t-\r ]*$', 1
        ) AS INTEGER) AS rating,
        CASE WHEN rating > 3 THEN 'positive' WHEN rating = 3 THEN 'neutral' ELSE 'negative' END
            AS sentiment,
        lower(regexp_replace(review_text, '[^A-Za-z\t-\r ]', '', 'g')) AS clean_text
    FROM {source})"""


def word_counts_cte(source: str, key: str) -> str:
    """Build the CTEs ``rated``, ``tokens``, ``words`` and ``counts`` (per ``key`` and sentiment)."""
    return f"""{rated_cte(source)},
tokens AS (
    SELECT * EXCLUDE (review_text, clean_text, pieces),
        unnest(pieces) AS word, generate_subscripts(pieces, 1)::INTEGER AS position
    FROM (SELECT *, string_split(clean_text, ' ') AS pieces FROM rated)),
words AS (SELECT * FROM tokens WHERE word NOT IN ('', {_STOP_LIST})),
counts AS (SELECT {key}, sentiment, word, count(*) AS n FROM words GROUP BY ALL)"""


def keyword_lists_cte(source: str, key: str) -> str:
    """Build the ``subjects`` CTE: product ``name`` and keyword lists per ``key`` in ``source``."""
    keyword_cols = ", ".join(
        f"coalesce((SELECT keywords FROM lists l WHERE l.{key} = s.{key} AND sentiment = '{sentiment}'),"
        f" '') AS {sentiment}_keywords"
        for sentiment in ("positive", "negative", "neutral")
    )
    return f"""{word_counts_cte(source, key)},
lists AS (
    SELECT {key}, sentiment, string_agg(word, ', ' ORDER BY word) AS keywords
    FROM counts WHERE n <= 10 GROUP BY ALL),
subjects AS (
    SELECT s.*, {keyword_cols}
    FROM (
        SELECT {key}, min(product_name) AS name, count(*) AS n_reviews FROM rated GROUP BY 1) s)"""


def summaries_cte(source: str, key: str) -> str:
    """Build the ``summaries`` CTE: one row per ``key`` in ``source``, using logged responses."""
    return f"""{keyword_lists_cte(source, key)}, {ANSWERS},
summaries AS (
    SELECT s.* EXCLUDE (name),
        if(positive_keywords = '', NULL, coalesce(p.text, '{ERROR_PREFIX}no reply')) AS pros,
        if(negative_keywords = '', NULL, coalesce(c.text, '{ERROR_PREFIX}no reply')) AS cons
    FROM subjects s
    LEFT JOIN answers p ON p.product_name = name AND p.category = 'Pros'
    LEFT JOIN answers c ON c.product_name = name AND c.category = 'Cons')"""


WORDS = word_counts_cte("raw_reviews", "product_name")

RANKED = f"""{WORDS},
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY product_name, sentiment ORDER BY n DESC, word)::INTEGER
            AS rank
    FROM counts)"""

CATEGORY = "CASE sentiment WHEN 'positive' THEN 'Pros' WHEN 'negative' THEN 'Cons' END"

PROMPT_WORDS = f"""{WORDS},
prompt_words AS (
    SELECT product_name, {CATEGORY} AS category, word, n
    FROM counts WHERE n <= 10 AND sentiment <> 'neutral')"""

REPLIES = f"""
replies AS (
    SELECT DISTINCT *, response_text IS NULL AS failed,
        coalesce(
            {strip_sql("replace(response_text, '*', '')")},
            '{ERROR_PREFIX}' || coalesce(error_message, 'no reply')) AS text,
        if(failed, [text], string_split(text, chr(10))) AS lines
    FROM model_replies)"""

ANSWERS = f"""{REPLIES},
answers AS (
    SELECT * FROM replies
    QUALIFY row_number() OVER (
        PARTITION BY product_name, category ORDER BY called_at DESC, call_id DESC) = 1)"""

RUNS = f"""
runs AS (
    SELECT run_id, started_at, string_split(trim(url, '/'), '/') AS pieces,
        len(pieces) < 2 AS is_fallback,
        coalesce(pieces[-2], 'unknown-product-' || strftime({to_utc_sql("started_at")}, '%Y%m%d%H%M%S'))
            AS product_name,
        nullif(pieces[-3], '') AS shop
    FROM scrape_runs)"""

# Handles only the marketplace's markup; the library itself parses any well-formed HTML.
_PLAIN_TEXT = "regexp_replace(regexp_replace(content, '<br/?>', chr(10), 'g'), '<[^>]*>', '', 'g')"
_DECODED = (
    f"{_PLAIN_TEXT}.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '\"')"
    ".replace('&#x27;', '''').replace('&nbsp;', chr(160)).replace('&amp;', '&')"
)

PAGES = f"""
seen_pages AS (
    SELECT DISTINCT *, coalesce(regexp_extract_all(html,
        '(?s)<article[^>]* class="(?:[^"]* )?css-15m2bcr(?: [^"]*)?".*?</article>'), []) AS articles
    FROM review_pages),
containers AS (
    SELECT run_id, page_no, position,
        regexp_extract_all(article, '(?s)<p[^>]* data-unify="Typography"[^>]*>'
            || '<span[^>]* data-testid="lblItemUlasan"[^>]*>(.*?)</span></p>', 1)[1] AS content,
        regexp_extract_all(article, '<div[^>]* data-testid="icnStarRating"[^>]*>')[1] AS rating_tag,
        try_cast(regexp_extract(rating_tag, 'aria-label="[^"0-9]*([0-9]+)', 1) AS INTEGER)
            AS star_rating,
        {strip_sql(_DECODED)} AS review_text
    FROM (
        SELECT run_id, page_no, unnest(articles) AS article,
            generate_subscripts(articles, 1)::INTEGER AS position
        FROM seen_pages)),
shown AS (
    SELECT run_id, page_no, position, star_rating, review_text
    FROM containers WHERE content IS NOT NULL AND rating_tag IS NOT NULL),
first_shown AS (
    SELECT * FROM shown
    QUALIFY row_number() OVER (PARTITION BY run_id, review_text ORDER BY page_no, position) = 1)"""

COLLECTED = f"""{RUNS}, {PAGES},
suppliers AS (
    SELECT run_id, product_name FROM runs
    WHERE product_name <> '' AND run_id IN (SELECT run_id FROM shown)
    QUALIFY row_number() OVER (
        PARTITION BY product_name ORDER BY started_at DESC, run_id DESC) = 1),
collected AS (
    SELECT product_name,
        row_number() OVER (PARTITION BY run_id ORDER BY page_no, position)::INTEGER AS review_no,
        run_id, star_rating, review_text
    FROM first_shown JOIN suppliers USING (run_id))"""

OBJECTS = f"""
objects AS (
    SELECT *, 's3://' || bucket_name || '/' || object_key AS input_path,
        {product_name_sql("input_path")} AS product_name,
        's3://' || string_split(input_path, '/')[3] || '/summaries/' || product_name || '.json'
            AS summary_path
    FROM raw_files)"""

UPLOADS = rf"""{OBJECTS},
bodies AS (
    SELECT *, if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), NULL) AS elements
    FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM objects)),
uploads AS (
    SELECT * EXCLUDE (body, document, elements),
        if([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT'] = [], elements, NULL)
            AS items,
        CASE WHEN NOT starts_with(object_key, 'raw-reviews/') THEN 'skipped'
             WHEN product_name = '' THEN 'unnamed'
             WHEN len(items) = 0 OR regexp_full_match(body, '[ \t\n\r]*') THEN 'empty'
             WHEN items IS NULL THEN 'corrupt' ELSE 'ok' END AS status
    FROM bodies),
records AS (
    SELECT * EXCLUDE (item),
        item ->> 'star_rating' AS star_rating, item ->> 'review_text' AS review_text
    FROM (
        SELECT * EXCLUDE (items), unnest(items) AS item,
            generate_subscripts(items, 1)::INTEGER AS record_no
        FROM uploads)),
usable AS (SELECT * EXCLUDE (items) FROM uploads WHERE status = 'ok'),
usable_records AS (SELECT * FROM records WHERE status = 'ok'),
newest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY summary_path ORDER BY uploaded_at DESC, upload_id DESC) = 1)"""

# Decode object keys one character at a time so that invalid bytes corrupt only that character.
_CONTINUATION_BYTE_PATTERN = "(?:%[89AB][0-9A-F])"
_CHARACTER_PATTERN = f"(?is)%[CD][0-9A-F]{_CONTINUATION_BYTE_PATTERN}|%E[0-9A-F]{_CONTINUATION_BYTE_PATTERN}{{1,2}}|%F[0-4]{_CONTINUATION_BYTE_PATTERN}{{1,3}}|%[0-9A-F]{{2}}|."
_DECODED_KEY = f"""array_to_string([
    if(length(c) = 1, c, coalesce(try(decode(unhex(replace(c, '%', '')))), chr(65533)))
    FOR c IN regexp_extract_all(replace(raw_key, '+', ' '), '{_CHARACTER_PATTERN}')], '')"""

DELIVERIES = f"""
payloads AS (
    SELECT *, if(json_type(document) = 'OBJECT', document, NULL) AS event,
        if(json_type(event, '$.Records') = 'ARRAY', json_extract(event, '$.Records[*]'), [])
            AS elements
    FROM (
        SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS document FROM notifications)),
announced AS (
    SELECT delivery_id, record_no, element ->> '$.s3.bucket.name' AS bucket_name,
        element ->> '$.s3.object.key' AS raw_key,
        {_DECODED_KEY} AS object_key
    FROM (
        SELECT delivery_id, unnest(elements) AS element,
            generate_subscripts(elements, 1)::INTEGER AS record_no
        FROM payloads)),
deliveries AS (
    SELECT p.delivery_id, received_at, payload,
        CASE WHEN event IS NULL THEN 'not_json' WHEN len(elements) = 0 THEN 'no_records'
             WHEN a.bucket_name IS NULL THEN 'no_bucket' WHEN raw_key IS NULL THEN 'no_key'
        END AS reason,
        CASE WHEN reason IS NOT NULL THEN 'rejected'
             WHEN starts_with(a.object_key, 'raw-reviews/') THEN 'started' ELSE 'skipped'
        END AS outcome,
        if(reason IS NULL, a.bucket_name, NULL) AS bucket_name,
        if(reason IS NULL, a.object_key, NULL) AS object_key,
        if(outcome = 'started', 's3://' || a.bucket_name || '/' || a.object_key, NULL) AS input_path
    FROM payloads p LEFT JOIN announced a ON a.delivery_id = p.delivery_id AND record_no = 1),
started AS (SELECT * FROM deliveries WHERE outcome = 'started')"""

STORED = r"""
stored AS (
    SELECT summary_path, product_name, last_updated_utc,
        generation_inputs.positive_keywords, generation_inputs.negative_keywords,
        generation_inputs.neutral_keywords, summary.pros, summary.cons,
        if(regexp_full_match(
                last_updated_utc, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?'),
            try_cast(last_updated_utc || 'Z' AS TIMESTAMPTZ), NULL) AS summarized_at
    FROM stored_summaries)"""


def drop_nulls_sql(list_expr: str) -> str:
    """Return SQL that removes nulls from a list, yielding an empty list for null input."""
    return f"coalesce([e FOR e IN {list_expr} IF e IS NOT NULL], [])"
