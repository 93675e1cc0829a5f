"""Summary tokenization. The source text has no spaces between words, so terms are letter bigrams."""

from reelmill.functions.expressions import quoted

_LETTER_BIGRAMS = r"(?=(\p{L}\p{L}))"

SUMMARY_TERMS = f"array_distinct(regexp_extract_all(coalesce(summary, ''), {quoted(_LETTER_BIGRAMS)}, 1))"
# Number of feature hashing buckets. Models hash their terms, so they need no vocabulary.
TERM_FEATURES = 2**14
