"""Build a corpus vocabulary and map each likely misspelling to its much more frequent canonical form."""

from pyspark.sql import DataFrame

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.llm.frames import fast_ascii_lower, quoted, store, workspace
from peerlens.llm.spelling.near_words import find_single_edit_pairs
from peerlens.llm.spelling.signatures import PartEnum
from peerlens.operators.combine import union_all

# The ASCII letters and the upper quarter of Latin-1.
LATIN_LETTER = r"[A-Za-zÀ-ÿ]"


def count_words(
    docs: DataFrame,
    min_letters: int = 7,
    min_count: int = 2,
    char_class: str = LATIN_LETTER,
    text_col: str = "text",
) -> DataFrame:
    """Return each `word` with at least `min_letters` code points and `min_count` occurrences, and its count `n`.

    A word is a maximal run of characters matching `char_class`, with A to Z lowercased. Null and empty texts yield no
    words, long texts and words are not truncated, and duplicate rows are all counted. Empty input gives an empty
    result, and other columns are ignored.
    """
    tokens_sql = f"explode(regexp_extract_all({quoted(text_col)}, {literal(f'{char_class}{{{max(min_letters, 1)},}}')}, 0))"
    words = docs.select(*aliased_columns(spelled=tokens_sql)).select(
        *aliased_columns(word=fast_ascii_lower("spelled"))
    )
    return (
        words.groupBy("word")
        .agg(*aliased_columns(n="count(*)"))
        .where(f"n >= {min_count}")
    )


def group_spellings(
    counts: DataFrame,
    min_ratio: int = 10,
    scheme: PartEnum = PartEnum(),
    max_bucket_size: int = 64,
) -> DataFrame:
    """Return each `word` of a `count_words`-style table with its `form`, `root`, `n`, `n_near` and `form_n`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near` counts a
    word's neighbours. Its `form` is its most frequent neighbour, with ties going to the first in code-point order,
    provided that the neighbour's count `form_n` is at least `min_ratio` times the word's own. Otherwise both are null.
    `root` is the end of the chain of `form` links, or the word itself if it has no form.

    Rows with a null or empty word, or without a positive count, are dropped. Counts of duplicate words are summed.
    Words may be of any length. Empty input gives an empty result, and other columns are ignored.
    """
    if min_ratio < 2:
        raise ValueError("A form must be at least twice as frequent as its variants.")
    with workspace() as store_result:
        words = store(
            counts.where("word != '' AND n > 0")
            .groupBy("word")
            .agg(*aliased_columns(n="bigint(sum(n))"))
        )
        pairs = find_single_edit_pairs(words.select("word"), scheme, max_bucket_size)
        # A word has at most two neighbours per position and alphabet letter, so there are no hot keys below.
        neighbours = (
            pairs.selectExpr("stack(2, one, other, other, one) AS (word, near)")
            .join(words.toDF("near", "near_n").hint("merge"), "near")
            .groupBy("word")
            .agg(
                *aliased_columns(
                    n_near="count(*)", best="min(struct(-near_n AS rank, near, near_n))"
                )
            )
        )
        matched = words.join(neighbours.hint("merge"), "word", "left").selectExpr(
            "word",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"if(best.near_n div {min_ratio} >= n, best, NULL) AS best",
        )
        word_forms = store(
            matched.selectExpr(
                "word", "best.near AS form", "n", "n_near", "best.near_n AS form_n"
            )
        )
        return store_result(
            _propagate_roots(word_forms).select(
                "word", "form", "root", "n", "n_near", "form_n"
            )
        )


def _propagate_roots(word_forms: DataFrame) -> DataFrame:
    """Propagate roots to their variants breadth-first. Counts shrink geometrically, so there are few levels."""
    levels = [word_forms.where("form IS NULL").selectExpr("*", "word AS root")]
    while True:
        parents = levels[-1].where("n_near > 0").selectExpr("word AS form", "root")
        children = store(word_forms.join(parents.hint("merge"), "form"))
        if children.isEmpty():
            return union_all(levels)
        levels.append(children)
