"""Document quality scoring with weak supervision, in pure Spark SQL.

Cheap heuristic rules vote on each document or abstain. Each rule's accuracy is estimated without labels from the
agreement between rules across the corpus. Documents are filtered on their posterior probability of being good, so
failing a single rule does not necessarily drop a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.llm.frames import (
    WORD_PATTERN,
    compute_once,
    exclude_columns,
    quoted,
    store,
    workspace,
)
from peerlens.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model

REPEAT_WINDOW = 8
# Vote patterns are counted on the cluster and fitted on the driver, so their number, 3 ** rules, must be bounded.
MAX_RULES = 12
FAILS_BASE_RULES = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
# Number of slots in the bitmap of rejected texts. With 64 slots per row of two longs, it takes at most 8 MB.
MARK_SLOTS = 1 << 25

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *(
        "the",
        "of",
        "and",
        "to",
        "a",
        "in",
        "is",
        "that",
        "for",
        "it",
        "with",
        "as",
        "was",
        "on",
    ),
    *(
        "der",
        "die",
        "und",
        "den",
        "von",
        "zu",
        "das",
        "mit",
        "sich",
        "des",
        "auf",
        "ist",
        "nicht",
        "ein",
    ),
    *(
        "de",
        "la",
        "le",
        "et",
        "les",
        "en",
        "un",
        "du",
        "une",
        "que",
        "est",
        "pour",
        "dans",
    ),
    *("el", "y", "los", "del", "se", "las", "por", "con", "una", "para"),
)


@dataclass(frozen=True)
class QualityRule:
    """A labelling function defined by two SQL predicates on a document's statistics.

    It votes bad if `bad_if` holds, otherwise good if `good_if` holds, and otherwise abstains.
    """

    name: str
    bad_if: str
    good_if: str


RULES = (
    QualityRule("length", "n_words < 20", "n_words >= 50"),
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "letters",
        "n_non_letters > 0.12 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    QualityRule(
        "capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.15 * word_chars"
    ),
    QualityRule(
        "word_length",
        "word_chars < 2.5 * n_words OR word_chars > 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    QualityRule(
        "stop_words",
        "n_words >= 20 AND n_stop_words < 0.04 * n_words",
        "n_stop_words > 0.1 * n_words",
    ),
    QualityRule(
        "sentence_ends",
        "n_ended_lines < 0.3 * n_lines",
        "n_ended_lines > 0.9 * n_lines",
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines > 1 AND n_dup_lines = 0",
    ),
    QualityRule(
        "repeated_words",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return each row's `keep` columns (all by default), followed by its `text_statistics` and scoring columns.

    The scoring columns are `votes` (1, 0 or -1 per rule), `quality_probability`, `base_failed` and `kept`. A text with
    under 20 words, or with over 30% of its words in repeated windows, is `base_failed` and is rejected regardless of
    the votes. The input is read once and stored with its statistics, so only the vote pattern counts are shuffled.

    Null text is treated as empty: every statistic is 0 and it fails. Long texts are not truncated. Ids may be null or
    duplicated, and duplicate rows are each counted and preserved. The `min_probability` threshold is inclusive. Empty
    input returns an empty DataFrame. Added columns replace input columns of the same name.
    """
    votes = _votes_sql(rules)
    passthrough_aliases = {
        name: f"carried_{i}"
        for i, name in enumerate(docs.columns if keep is None else keep)
    }
    passthrough_exprs = {
        alias: quoted(name) for name, alias in passthrough_aliases.items()
    }
    stats_df = store(
        text_statistics(
            docs.select(*aliased_columns(**passthrough_exprs, text=quoted(text_col)))
        )
    )
    votes_df = stats_df.select("*", *aliased_columns(votes=votes))
    scored_df = votes_df.select(
        "*",
        *aliased_columns(
            quality_probability=_fit_posterior_sql(votes_df, rules),
            base_failed=FAILS_BASE_RULES,
        ),
    )
    result_df = scored_df.select(
        "*",
        *aliased_columns(kept=_keep_condition("quality_probability", min_probability)),
    )
    added_cols = exclude_columns(result_df.columns, passthrough_exprs)
    return result_df.selectExpr(
        *(
            f"{passthrough_aliases[name]} AS {quoted(name)}"
            for name in exclude_columns(passthrough_aliases, added_cols)
        ),
        *added_cols,
    )


def drop_low_quality_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all columns unchanged regardless of their names.

    No text is shuffled or copied. The pass that fits the model records the hashes of rejected texts in a fixed-size
    bitmap. Rows whose bit is unset are known to pass, and the rest are rescored within their partitions. A fuller
    bitmap gives more false positives, so more good texts are scored twice, but the result is the same.

    Null and empty texts are dropped, and long texts are not truncated. Duplicate rows are either all kept or all
    dropped. Empty input returns an empty DataFrame.
    """
    rule_exprs = {"votes": _votes_sql(rules), "base_failed": FAILS_BASE_RULES}
    passthrough_cols = [f"carried_{i}" for i in range(len(docs.columns))]
    texts = docs.select("*", quoted(text_col)).toDF(*passthrough_cols, "text")
    texts = texts.select(
        "*", *aliased_columns(slot=f"pmod(xxhash64(text), {MARK_SLOTS})")
    )
    with workspace() as store_result:
        votes_df = store(text_statistics(texts.select("slot", "text"))).select(
            "slot", *aliased_columns(**rule_exprs)
        )
        is_kept = _keep_condition(_fit_posterior_sql(votes_df, rules), min_probability)
        rejected = votes_df.where(f"NOT ({is_kept})").groupBy(
            *aliased_columns(mark_row="slot DIV 64")
        )
        bitmap_df = store_result(
            rejected.agg(
                *aliased_columns(marks="bit_or(shiftleft(1L, int(slot % 64)))")
            )
        )
    joined_df = texts.join(
        F.broadcast(bitmap_df), F.expr("slot DIV 64 = mark_row"), "left"
    )
    is_flagged = F.expr("getbit(coalesce(marks, 0L), int(slot % 64)) = 1")
    flagged_df = text_statistics(
        joined_df.where(is_flagged).select(*passthrough_cols, "text")
    )
    false_positives_df = compute_once(flagged_df, **rule_exprs).where(is_kept)
    return (
        joined_df.where(~is_flagged)
        .select(*passthrough_cols)
        .union(false_positives_df.select(*passthrough_cols))
        .toDF(*docs.columns)
    )


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with the counts used by the quality rules. Blank lines are not counted."""
    other_cols = [quoted(name) for name in exclude_columns(texts.columns, ["text"])]
    tokenized_df = compute_once(
        texts.selectExpr(*other_cols, "coalesce(text, '') AS text"),
        words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)",
        lines=f"filter(split(text, {literal(chr(10))}), line -> btrim(line, {literal(' \t\v\f\r')}) != '')",
    )
    window_starts = f"slice(words, 1, greatest(size(words) - {REPEAT_WINDOW - 1}, 0))"
    window_tail = ", ".join(
        f"words[i + {offset}]" for offset in range(1, REPEAT_WINDOW)
    )
    windowed_df = compute_once(
        tokenized_df,
        windows=f"transform({window_starts}, (word, i) -> concat_ws(' ', word, {window_tail}))",
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": _char_count_sql("[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(array_distinct(windows)) = size(windows), 0, {_words_in_repeated_windows()})",
        "n_lines": "size(lines)",
        "n_ended_lines": f"size(filter(lines, line -> right(rtrim(line), 2) RLIKE {literal('[.!?。]')}))",
        "n_non_letters": _char_count_sql(r"[^a-z\s\p{L}\p{M}]"),
        "n_capitals": _char_count_sql(r"\p{Lu}"),
        "n_stop_words": f"size(filter(words, word -> word IN ({', '.join(map(literal, STOP_WORDS))})))",
    }
    return windowed_df.select(
        *other_cols,
        *aliased_columns(**{name: f"bigint({sql})" for name, sql in counts.items()}),
    )


def _votes_sql(rules: Sequence[QualityRule]) -> str:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    vote_exprs = (
        f"CASE WHEN {r.bad_if} THEN {BAD} WHEN {r.good_if} THEN {GOOD} ELSE {ABSTAIN} END"
        for r in rules
    )
    return f"array({', '.join(vote_exprs)})"


def _fit_posterior_sql(votes_df: DataFrame, rules: Sequence[QualityRule]) -> str:
    """Fit the label model on all rows' `votes` and return SQL for the posterior probability that a row is good."""
    return fit_label_model(
        sorted(votes_df.groupBy("votes").count().collect()), len(rules)
    ).posterior_sql("votes")


def _keep_condition(probability: str, min_probability: float) -> str:
    return f"NOT base_failed AND ({probability}) >= {literal(min_probability)}"


def _char_count_sql(character_class: str) -> str:
    return f"regexp_count(text, {literal(character_class)})"


def _words_in_repeated_windows() -> str:
    """Build SQL that counts the words covered by repeated windows.

    Sorting makes equal windows adjacent. Each repeated window counts its words only up to the start of the next one,
    so overlaps are not double-counted.
    """
    sorted_windows = (
        "sort_array(transform(windows, (content, start) -> struct(content, start)))"
    )
    repeated = "filter(sorted, (w, i) -> w.content IN (get(sorted, i - 1).content, get(sorted, i + 1).content))"
    starts = (
        f"transform(array({sorted_windows}), sorted -> sort_array({repeated}.start))"
    )
    covered_lengths = f"transform(starts, (start, i) -> least(get(starts, i + 1) - start, {REPEAT_WINDOW}))"
    return f"transform({starts}, starts -> aggregate({covered_lengths}, 0, (total, reach) -> total + reach))[0]"
