"""An offline stub text generator for dry runs and job sizing.

Instead of generating prose, it lists an evenly spaced sample of the input keywords (or of the lists
being merged) and represents the rest with a count and a checksum. The response stays short but
still depends on every keyword. It can be replaced by any ``generate(prompt) -> str`` callable.
"""

import itertools
import re
import zlib

from starsift.functions.prompts import KEYWORD_SEPARATOR

NAMED_KEYWORDS = 20
KEYWORDS_PER_BULLET = 4


def list_keywords(prompt: str) -> str:
    """Return a short bulleted list of keywords for a summary or merge prompt."""
    header, body = prompt.rpartition("---")[0].split("---", 1)
    keyword_lists, n_already_omitted = [body], 0
    if "KEYWORDS:" not in header:
        keyword_lists = re.findall(r"Buyers mention: (.*)", body)
        n_already_omitted = sum(map(int, re.findall(r"And (\d+) more", body)))
    entries = KEYWORD_SEPARATOR.join(keyword_lists).split(KEYWORD_SEPARATOR)
    words = [" ".join(entry.split()) for entry in entries if entry.strip()]
    sample_size = min(len(words), NAMED_KEYWORDS)
    sample = [
        words[i * (len(words) - 1) // max(sample_size - 1, 1)]
        for i in range(sample_size)
    ]
    groups = itertools.batched(sample, KEYWORDS_PER_BULLET)
    bullets = [f"* Buyers mention: {KEYWORD_SEPARATOR.join(group)}" for group in groups]
    if n_omitted := n_already_omitted + len(words) - sample_size:
        bullets.append(
            f"* And {n_omitted} more (checksum {zlib.crc32(body.encode()):08x})"
        )
    return "\n".join(bullets) or "* Buyers mention nothing specific"
