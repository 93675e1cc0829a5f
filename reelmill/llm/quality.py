"""Text quality scoring with interpretable rules over text statistics.

The rules are fitted on a bounded sample of labelled documents. Statistics and rules are both column
expressions, so scoring is a single scan inside the JVM, without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from reelmill.functions.expressions import named, quoted
from reelmill.llm.rules import RuleEnsemble, fit_rules
from reelmill.llm.words import WHITE_SPACE, select_texts
from reelmill.sources.tables import ensure_min_partitions


def _split_text(separators: str) -> str:
    return f"array_remove(split(text, {quoted(separators)}), '')"


def _count_characters(char_class: str) -> str:
    """Return SQL that counts the characters in a regex class. The class must not overlap `_PLAIN_RUN`."""
    return f"length(regexp_replace(marks, {quoted(f'[^{char_class}]+')}, ''))"


_PLAIN_RUN = r"[a-z \p{Ll}\p{Lo}\p{M}]+"
# Only these expressions scan the full text. `marks` is the short remainder after removing `_PLAIN_RUN` matches.
_PARTS = {
    "chars": "length(text)",
    "words": _split_text(f"[{WHITE_SPACE}]"),
    "lines": _split_text("\n"),
    "marks": f"regexp_replace(text, {quoted(_PLAIN_RUN)}, '')",
}
_COUNTS = {
    "chars": "chars",
    "words": "size(words)",
    "distinct_words": "size(array_distinct(words))",
    "lines": "size(lines)",
    "distinct_lines": "size(array_distinct(lines))",
    "capitals": _count_characters(r"\p{Lu}"),
    "digits": _count_characters(r"\p{N}"),
    "sentence_ends": _count_characters(".!?。！？"),
    "commas": _count_characters(",;:，；：、"),
    "symbols": _count_characters(r"\p{S}\p{P}&&[^.,。，]"),
}
STATISTICS = {
    "n_words": "double(words)",
    "word_length": "chars / greatest(words, 1)",
    "line_words": "words / greatest(lines, 1)",
    "repeated_word_share": "(words - distinct_words) / greatest(words, 1)",
    "vocabulary_growth": "ln(distinct_words + 2) / ln(words + 2)",
    "repeated_line_share": "(lines - distinct_lines) / greatest(lines, 1)",
    "capital_share": "capitals / greatest(chars, 1)",
    "digit_share": "digits / greatest(chars, 1)",
    "symbols_per_word": "symbols / greatest(words, 1)",
    "sentence_ends_per_word": "sentence_ends / greatest(words, 1)",
    "commas_per_word": "commas / greatest(words, 1)",
}


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the `STATISTICS` of each full text. Null text counts as empty; statistics are never null."""
    df = select_texts(documents)
    for expressions in (_PARTS, _COUNTS, STATISTICS):
        df = df.select("doc_id", *named(**expressions))
    return df


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble to the `quality` (0 or 1) in `labels`, using at most `sample_rows` labelled documents.

    Sampling is by a hash of `doc_id`. Other label values and labels for unknown documents are ignored;
    a document labelled twice counts twice. With no labels, every score is 0.5.
    """
    valid_labels = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.orderBy(
        xxhash64("doc_id"), "doc_id", "quality"
    ).limit(sample_rows)
    # Filter to the sampled documents before computing statistics.
    texts = select_texts(documents).join(
        broadcast(sampled_labels.select("doc_id")), "doc_id", "left_semi"
    )
    training_data = text_statistics(texts).join(broadcast(sampled_labels), "doc_id")
    sample = training_data.orderBy(*training_data.columns).limit(sample_rows).toArrow()
    statistics = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rules(statistics, sample["quality"].to_numpy(), trees, depth, penalty)


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return `doc_id` and `score`, the probability of good quality (0 to 1), for each input row."""
    return text_statistics(
        ensure_min_partitions(documents.select("doc_id", "text"))
    ).select("doc_id", model.probability().alias("score"))
